"""Reference SQL (DuckDB dialect) for the access-log window reports in ``access.py``.

Extraction uses the same field patterns; the endpoint template is written
with list functions instead of the look-behind the Spark code uses, so the
two formulations check each other.  For tests only.
"""


def template_sql(method: str, url: str) -> str:
    """DuckDB expression for the endpoint template of (method, url)."""
    trimmed = f"regexp_replace({url}, '/+$', '')"
    rest = f"substr({trimmed}, strpos({trimmed}, '/') + 1)"
    segments = (f"list_transform(string_split({rest}, '/'), "
                f"lambda s, i: CASE WHEN i > 1 AND regexp_matches(s, '[0-9]') THEN '{{id}}' ELSE s END)")
    return (f"CASE WHEN strpos({trimmed}, '/') > 0 THEN "
            f"coalesce({method}, 'null') || '/' || array_to_string({segments}, '/') END")


EXTRACTED_CTE = f"""
fields AS (
  SELECT file_name, line_no,
         regexp_extract(value, 'method":"([A-Z]+)', 1) AS method,
         regexp_extract(value, 'reqUrl":"(/[A-Za-z0-9./]*)', 1) AS path,
         regexp_extract(value, 'requestTime":([0-9]+)', 1) AS rt,
         regexp_extract(value, 'srcIP":"([0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+)"', 1) AS ip,
         regexp_extract(value, 'useTime":([0-9]+)', 1) AS ut
  FROM access_lines
),
requests AS (
  SELECT file_name, line_no, method, path, {template_sql('method', 'path')} AS endpoint,
         make_timestamp(CAST(rt AS BIGINT) * 1000) AS request_ts, ip, CAST(ut AS BIGINT) AS use_time,
         CAST(rt AS BIGINT) AS ms
  FROM fields
  WHERE method <> '' AND path <> '' AND rt <> '' AND ip <> '' AND ut <> ''
    AND {template_sql('method', 'path')} IS NOT NULL
),
bucketed AS (
  SELECT *, (ms - ((ms % 3600000) + 3600000) % 3600000) // 3600000 AS hour,
            (ms - ((ms % 60000) + 60000) % 60000) // 60000 AS minute
  FROM requests
),
hour_endpoint AS (
  SELECT make_timestamp(hour * 3600000000) AS window_start, make_timestamp((hour + 1) * 3600000000) AS window_end,
         endpoint, COUNT(*) AS calls FROM bucketed GROUP BY hour, endpoint
),
hour_ip AS (
  SELECT make_timestamp(hour * 3600000000) AS window_start, make_timestamp((hour + 1) * 3600000000) AS window_end,
         ip, COUNT(*) AS calls FROM bucketed GROUP BY hour, ip
),
minute_endpoint AS (
  SELECT make_timestamp(minute * 60000000) AS window_start, make_timestamp((minute + 1) * 60000000) AS window_end,
         endpoint, COUNT(*) AS calls FROM bucketed GROUP BY minute, endpoint
),
busiest_hour AS (
  SELECT c.* FROM hour_endpoint c
  JOIN (SELECT window_start, MAX(calls) AS m FROM hour_endpoint GROUP BY window_start) t
    ON c.window_start = t.window_start AND c.calls = t.m
),
busiest_minute AS (
  SELECT c.* FROM minute_endpoint c
  JOIN (SELECT window_start, MAX(calls) AS m FROM minute_endpoint GROUP BY window_start) t
    ON c.window_start = t.window_start AND c.calls = t.m
),
reports AS (
  SELECT 'busiest_hour' AS report, window_start, window_end, endpoint AS name, calls FROM busiest_hour
  UNION ALL SELECT 'ip_hour', window_start, window_end, ip, calls FROM hour_ip
  UNION ALL SELECT 'busiest_minute', window_start, window_end, endpoint, calls FROM busiest_minute
),
ordered AS (
  SELECT report, ROW_NUMBER() OVER (PARTITION BY report ORDER BY window_start, calls DESC, name COLLATE "binary")
           AS position, window_start, window_end, name, calls
  FROM reports
)"""


def _with(body: str) -> str:
    return "WITH " + EXTRACTED_CTE.strip() + "\n" + body.strip() + "\n"


EXTRACT_REQUESTS_SQL = _with(
    "SELECT file_name, line_no, method, path, endpoint, request_ts, ip, use_time FROM requests")
HOURLY_ENDPOINT_COUNTS_SQL = _with("SELECT * FROM hour_endpoint")
HOURLY_IP_COUNTS_SQL = _with("SELECT * FROM hour_ip")
MINUTE_ENDPOINT_COUNTS_SQL = _with("SELECT * FROM minute_endpoint")
WINDOW_MAX_COUNT_SQL = _with(
    "SELECT window_start, window_end, MAX(calls) AS max_calls FROM hour_endpoint GROUP BY window_start, window_end")
BUSIEST_ENDPOINT_PER_HOUR_SQL = _with("SELECT * FROM busiest_hour")
BUSIEST_ENDPOINT_PER_MINUTE_SQL = _with("SELECT * FROM busiest_minute")
OFFLINE_LOG_REPORTS_SQL = _with("SELECT * FROM reports")
ORDER_REPORTS_SQL = _with("SELECT * FROM ordered")
PREVIEW_REPORTS_SQL = _with("SELECT * FROM ordered WHERE position <= 100")

SCAN_LOG_FILES_SQL = """
SELECT file_name, line_no, value FROM access_lines
WHERE file_name LIKE '%.2024-03-05' OR file_name LIKE '%.2024-03-06'
"""

APPROX_HOURLY_DISTINCT_IPS_SQL = _with("""
SELECT make_timestamp(hour * 3600000000) AS window_start, make_timestamp((hour + 1) * 3600000000) AS window_end,
       CAST(COUNT(DISTINCT ip) AS DOUBLE) AS distinct_ips
FROM bucketed GROUP BY hour
""")

LAND_ACCESS_LINES_SQL = _with("""
SELECT file_name, line_no, strftime(request_ts, '%Y-%m-%d') AS day, method, path, endpoint, request_ts, ip, use_time
FROM requests
""")

READ_LANDING_LINES_SQL = "SELECT file_name, line_no, value FROM access_lines\n"
