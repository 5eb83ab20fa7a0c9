"""Reference SQL (DuckDB dialect) for the metric-store jobs in ``store.py``.  For tests only."""

from .platform_sql import PLATFORM_LOGS_CTE

FROM_METRIC_ROWS_CTE = """
metrics AS (
  SELECT CASE WHEN regexp_full_match(key, 'api_log_filter_times_perminute_[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'peak_per_minute'
              WHEN regexp_full_match(key, 'api_log_filter_usetime_[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'total_use_time'
              WHEN regexp_full_match(key, 'api_log_filter_times_[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'calls' END AS metric,
         right(key, 10) AS day, field AS name, TRY_CAST(trim(value) AS BIGINT) AS value
  FROM metric_store
  WHERE regexp_full_match(key, 'api_log_filter_(times|usetime|times_perminute)_[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
pivoted AS (
  SELECT day, name AS endpoint,
         MAX(value) FILTER (WHERE metric = 'calls') AS calls,
         MAX(value) FILTER (WHERE metric = 'total_use_time') AS total_use_time,
         MAX(value) FILTER (WHERE metric = 'peak_per_minute') AS peak_per_minute
  FROM metrics GROUP BY day, name
),
merged AS (
  SELECT r.report_date, r.requrl, coalesce(p.calls, r.times) AS times, coalesce(p.total_use_time, r.usetime) AS usetime,
         coalesce(p.peak_per_minute, r.times_perminute) AS times_perminute
  FROM daily_api_report r LEFT JOIN pivoted p ON r.report_date = p.day AND r.requrl = p.endpoint
  UNION ALL
  SELECT p.day, p.endpoint, p.calls, p.total_use_time, p.peak_per_minute
  FROM pivoted p ANTI JOIN daily_api_report r ON r.report_date = p.day AND r.requrl = p.endpoint
)"""

FROM_METRIC_ROWS_SQL = "WITH " + FROM_METRIC_ROWS_CTE.strip() + "\nSELECT * FROM metrics\n"
DAILY_REPORT_PIVOT_SQL = "WITH " + FROM_METRIC_ROWS_CTE.strip() + "\nSELECT * FROM pivoted\n"
MERGE_REPORT_SQL = "WITH " + FROM_METRIC_ROWS_CTE.strip() + "\nSELECT * FROM merged\n"
EXPORT_METRICS_TO_REPORT_SQL = MERGE_REPORT_SQL
UPSERT_REPORT_JDBC_SQL = MERGE_REPORT_SQL

SCAN_METRIC_KEYS_SQL = "SELECT key, field, value FROM metric_store WHERE starts_with(key, 'api_log_filter')\n"

COMPUTED_ROWS_CTE = PLATFORM_LOGS_CTE.rstrip() + """,
report AS (
  SELECT day, endpoint, CAST(SUM(n) AS BIGINT) AS calls, CAST(SUM(t) AS BIGINT) AS total_use_time,
         MAX(n) AS peak_per_minute
  FROM (SELECT day, endpoint, minute, COUNT(*) AS n, SUM(use_time) AS t FROM requests GROUP BY ALL)
  GROUP BY day, endpoint
),
hits AS (
  SELECT event_day AS day, module, COUNT(*) AS hits FROM platform_logs
  WHERE module IS NOT NULL AND module NOT IN ('', 'null') GROUP BY ALL
),
computed AS (
  SELECT 'api_log_filter_times_' || day AS key, endpoint AS field, calls AS value, day FROM report
  UNION ALL SELECT 'api_log_filter_usetime_' || day, endpoint, total_use_time, day FROM report
  UNION ALL SELECT 'api_log_filter_times_perminute_' || day, endpoint, peak_per_minute, day FROM report
  UNION ALL SELECT 'ht:log:module:' || replace(day, '-', ''), module, hits, day FROM hits
)"""

TO_METRIC_ROWS_SQL = "WITH " + COMPUTED_ROWS_CTE.strip() + "\nSELECT key, field, value FROM computed\n"

ADD_COUNTER_DELTAS_SQL = "WITH " + COMPUTED_ROWS_CTE.strip() + """
SELECT key, field, CAST(SUM(value) AS BIGINT) AS value FROM (
  SELECT key, field, TRY_CAST(trim(value) AS BIGINT) AS value FROM metric_store
  WHERE regexp_full_match(key, 'api_log_filter_(times|usetime)_[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL
  SELECT key, field, value FROM computed
  WHERE regexp_full_match(key, 'api_log_filter_(times|usetime)_[0-9]{4}-[0-9]{2}-[0-9]{2}')
) GROUP BY key, field
"""

KEEP_MAX_COUNTERS_SQL = "WITH " + COMPUTED_ROWS_CTE.strip() + """
SELECT key, field, MAX(value) AS value FROM (
  SELECT key, field, TRY_CAST(trim(value) AS BIGINT) AS value FROM metric_store
  WHERE regexp_full_match(key, 'api_log_filter_times_perminute_[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL
  SELECT key, field, value FROM computed
  WHERE regexp_full_match(key, 'api_log_filter_times_perminute_[0-9]{4}-[0-9]{2}-[0-9]{2}')
) GROUP BY key, field
"""

BACKFILL_DAILY_METRICS_SQL = "WITH " + COMPUTED_ROWS_CTE.strip() + """,
days(d) AS (VALUES ('2024-03-10'), ('2024-03-11'), ('2024-03-12')),
replaced AS (
  SELECT p || d AS key FROM days, (VALUES ('api_log_filter_times_'), ('api_log_filter_usetime_'),
                                          ('api_log_filter_times_perminute_')) f(p)
  UNION ALL SELECT 'ht:log:module:' || replace(d, '-', '') FROM days
)
SELECT key, field, value FROM metric_store WHERE key NOT IN (SELECT key FROM replaced)
UNION ALL
SELECT key, field, CAST(value AS VARCHAR) FROM computed WHERE day IN (SELECT d FROM days)
"""
