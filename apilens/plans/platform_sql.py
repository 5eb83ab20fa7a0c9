"""Reference SQL (DuckDB dialect) for the platform-log jobs.

Each constant states, over the raw ``api_messages`` table, what the matching
job in ``platform.py`` returns.  The SQL reads the JSON with DuckDB's own
parser, so a test that compares the two cannot share a parsing bug.  They are
for testing; the jobs themselves never run this SQL.
"""

# Valid platform messages, one row per (msg_partition, msg_offset), with the
# parsed fields the jobs use.  ct = createTime in epoch ms; dur = duration.
PLATFORM_LOGS_CTE = """
msgs AS (
  SELECT DISTINCT msg_partition, msg_offset, value, msg_ts
  FROM api_messages WHERE topic = 'svc-platform-log'
),
json_msgs AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS top_type FROM msgs
),
typed AS (
  SELECT msg_partition, msg_offset, msg_ts, value,
         json_type(value, '$.createTime') AS ct_type,
         json_extract_string(value, '$.createTime') AS ct_text,
         json_type(value, '$.responseTimeLength') AS rt_type,
         json_extract_string(value, '$.responseTimeLength') AS rt_text,
         json_extract_string(value, '$.logSource') AS log_source,
         json_extract_string(value, '$.url') AS url,
         json_extract_string(value, '$.modular') AS module,
         json_extract_string(value, '$.requestMethod') AS method,
         json_extract_string(value, '$.ip') AS ip
  FROM json_msgs WHERE top_type = 'OBJECT'
),
numbers AS (
  SELECT *,
    CASE WHEN ct_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ct_text AS BIGINT)
         WHEN ct_type = 'VARCHAR' AND regexp_full_match(ct_text, '[0-9]+') THEN TRY_CAST(ct_text AS BIGINT)
    END AS ct,
    CASE WHEN rt_type IS NULL OR rt_type = 'NULL' THEN 0
         WHEN rt_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rt_text AS BIGINT)
         WHEN rt_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(rt_text AS DOUBLE)) AS BIGINT)
         WHEN rt_type = 'VARCHAR' AND regexp_full_match(rt_text, '[0-9]+') THEN TRY_CAST(rt_text AS BIGINT)
    END AS dur
  FROM typed
),
platform_logs AS (
  SELECT msg_partition, msg_offset, msg_ts, log_source, url, module, method, ip, dur AS duration, ct,
         make_timestamp(ct * 1000) AS event_ts,
         strftime(make_timestamp(ct * 1000), '%Y-%m-%d') AS event_day,
         strftime(CAST(timezone('UTC', msg_ts) AS TIMESTAMP), '%Y-%m-%d') AS arrival_day,
         (ct - ((ct % 60000) + 60000) % 60000) // 60000 AS minute
  FROM numbers WHERE ct IS NOT NULL AND dur IS NOT NULL
),
requests AS (
  SELECT msg_partition, msg_offset, event_ts AS request_ts, event_day AS day, method, url AS endpoint, ip,
         duration AS use_time, minute, msg_ts, arrival_day
  FROM platform_logs WHERE log_source = 'openAPI' AND url IS NOT NULL AND url <> ''
)"""


def _with(body: str) -> str:
    return "WITH " + PLATFORM_LOGS_CTE.strip() + "\n" + body.strip() + "\n"


DAILY_CALLS_SQL = _with("""
SELECT day, endpoint, COUNT(*) AS calls FROM requests GROUP BY day, endpoint
""")

DAILY_USE_TIME_SQL = _with("""
SELECT day, endpoint, CAST(SUM(use_time) AS BIGINT) AS total_use_time FROM requests GROUP BY day, endpoint
""")

DAILY_PEAK_PER_MINUTE_SQL = _with("""
SELECT day, endpoint, MAX(n) AS peak_per_minute
FROM (SELECT day, endpoint, minute, COUNT(*) AS n FROM requests GROUP BY day, endpoint, minute)
GROUP BY day, endpoint
""")

DAILY_ENDPOINT_REPORT_SQL = _with("""
SELECT day, endpoint, CAST(SUM(n) AS BIGINT) AS calls, CAST(SUM(t) AS BIGINT) AS total_use_time,
       MAX(n) AS peak_per_minute
FROM (SELECT day, endpoint, minute, COUNT(*) AS n, SUM(use_time) AS t FROM requests GROUP BY day, endpoint, minute)
GROUP BY day, endpoint
""")

DAILY_MODULE_HITS_SQL = _with("""
SELECT event_day AS day, module, COUNT(*) AS hits
FROM platform_logs WHERE module IS NOT NULL AND module NOT IN ('', 'null')
GROUP BY event_day, module
""")

MODULE_HITS_ARRIVAL_DAY_SQL = _with("""
SELECT arrival_day AS day, module, COUNT(*) AS hits
FROM platform_logs WHERE module IS NOT NULL AND module NOT IN ('', 'null')
GROUP BY arrival_day, module
""")

LATE_ARRIVAL_MATRIX_SQL = _with("""
SELECT day AS event_day, arrival_day, COUNT(*) AS requests FROM requests GROUP BY day, arrival_day
""")

ARRIVAL_CLOCK_DAILY_PEAK_SQL = _with("""
SELECT arrival_day AS day, endpoint, MAX(n) AS peak_per_minute
FROM (SELECT arrival_day, endpoint, epoch_ms(msg_ts) // 60000 AS arrival_minute, COUNT(*) AS n
      FROM requests GROUP BY ALL)
GROUP BY arrival_day, endpoint
""")

FILTER_OPEN_API_SQL = _with("""
SELECT msg_partition, msg_offset, log_source, url FROM platform_logs WHERE log_source = 'openAPI'
""")

FILTER_NAMED_MODULES_SQL = _with("""
SELECT msg_partition, msg_offset, module FROM platform_logs
WHERE module IS NOT NULL AND module NOT IN ('', 'null')
""")

CONFORM_PLATFORM_REQUESTS_SQL = _with("""
SELECT msg_partition, msg_offset, request_ts, day, method, endpoint, ip, use_time FROM requests
""")

ASSIGN_REPORT_DAY_SQL = _with("""
SELECT msg_partition, msg_offset, event_day, arrival_day, replace(event_day, '-', '') AS module_day
FROM platform_logs
""")

SPLIT_MALFORMED_SQL = _with("""
SELECT m.msg_partition, m.msg_offset, m.value, CAST(timezone('UTC', m.msg_ts) AS TIMESTAMP) AS msg_ts
FROM msgs m ANTI JOIN platform_logs p USING (msg_partition, msg_offset)
""")


def _template(method: str, url: str) -> str:
    from .access_sql import template_sql
    return template_sql(method, url)


DAILY_TEMPLATE_REPORT_SQL = _with(f"""
SELECT day, endpoint, CAST(SUM(n) AS BIGINT) AS calls, CAST(SUM(t) AS BIGINT) AS total_use_time,
       MAX(n) AS peak_per_minute
FROM (SELECT day, {_template('method', 'endpoint')} AS endpoint, minute, COUNT(*) AS n, SUM(use_time) AS t
      FROM requests GROUP BY ALL)
WHERE endpoint IS NOT NULL
GROUP BY day, endpoint
""")

TEMPLATE_ENDPOINTS_SQL = _with(f"""
SELECT method, url, {_template('method', 'url')} AS endpoint
FROM (SELECT DISTINCT method, url FROM platform_logs)
""")

APPROX_TOP_ENDPOINTS_PER_DAY_SQL = _with("""
SELECT c.day, c.endpoint, CAST(c.n AS DOUBLE) AS calls_estimate
FROM (SELECT day, endpoint, COUNT(*) AS n FROM requests GROUP BY ALL) c
JOIN (SELECT day, COUNT(*) AS total FROM requests GROUP BY day) t USING (day)
WHERE c.n >= t.total * 0.01
""")

STREAM_DAILY_TOTALS_SQL = _with("""
SELECT day, endpoint, COUNT(*) AS calls, CAST(SUM(use_time) AS BIGINT) AS total_use_time
FROM requests GROUP BY day, endpoint
""")

STREAM_MINUTE_COUNTS_SQL = _with("""
SELECT make_timestamp(minute * 60000000) AS window_start, make_timestamp((minute + 1) * 60000000) AS window_end,
       endpoint, COUNT(*) AS calls
FROM requests GROUP BY minute, endpoint
""")

MINUTE_COUNTERS_SQL = _with("""
SELECT day, endpoint, make_timestamp(minute * 60000000) AS minute_start, COUNT(*) AS calls,
       CAST(SUM(use_time) AS BIGINT) AS total_use_time
FROM requests GROUP BY day, endpoint, minute
""")
