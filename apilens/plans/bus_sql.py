"""Reference SQL (DuckDB dialect) for the offset jobs in ``bus.py``.  For tests only."""

from .platform_sql import PLATFORM_LOGS_CTE

BOUNDS_CTE = """
bounds AS (
  SELECT topic, msg_partition, MIN(msg_offset) AS earliest_offset, MAX(msg_offset) + 1 AS end_offset
  FROM api_messages GROUP BY topic, msg_partition
)"""

CONSUMER_LAG_SQL = "WITH " + BOUNDS_CTE.strip() + """,
decided AS (
  SELECT o.group_id, o.topic, o.msg_partition, o.committed_offset, b.earliest_offset, b.end_offset,
         CASE WHEN o.committed_offset < 0 OR o.committed_offset < b.earliest_offset THEN b.earliest_offset
              ELSE o.committed_offset END AS start_offset,
         CASE WHEN o.committed_offset >= 0 AND o.committed_offset < b.earliest_offset
              THEN b.earliest_offset - o.committed_offset ELSE 0 END AS lost
  FROM (SELECT DISTINCT group_id, topic, msg_partition, committed_offset FROM consumer_offsets) o
  LEFT JOIN bounds b USING (topic, msg_partition)
)
SELECT d.group_id, d.topic, d.msg_partition, d.committed_offset, d.earliest_offset, d.end_offset, d.start_offset,
       (SELECT COUNT(DISTINCT m.msg_offset) FROM api_messages m
        WHERE m.topic = d.topic AND m.msg_partition = d.msg_partition AND m.msg_offset >= d.start_offset) AS unread,
       d.lost
FROM decided d
"""

RESUME_START_OFFSETS_SQL = "WITH " + BOUNDS_CTE.strip() + """
SELECT b.topic, b.msg_partition,
       CASE WHEN o.committed_offset IS NULL OR o.committed_offset = -1 OR o.committed_offset < b.earliest_offset
            THEN b.earliest_offset ELSE o.committed_offset END AS start_offset,
       b.end_offset,
       CASE WHEN o.committed_offset IS NULL OR o.committed_offset = -1 THEN 'new'
            WHEN o.committed_offset < b.earliest_offset THEN 'expired' ELSE 'committed' END AS reason
FROM bounds b
LEFT JOIN (SELECT DISTINCT topic, msg_partition, committed_offset FROM consumer_offsets
           WHERE group_id = 'apilog-legacy') o USING (topic, msg_partition)
"""

RESUME_PLATFORM_STREAM_SQL = "WITH " + BOUNDS_CTE.strip() + ",\n" + PLATFORM_LOGS_CTE.strip() + """,
starts AS (
  SELECT b.topic, b.msg_partition,
         CASE WHEN o.committed_offset IS NULL OR o.committed_offset < b.earliest_offset THEN b.earliest_offset
              ELSE o.committed_offset END AS start_offset
  FROM bounds b LEFT JOIN (SELECT DISTINCT topic, msg_partition, committed_offset FROM consumer_offsets
                           WHERE group_id = 'apilog-metrics') o USING (topic, msg_partition)
  WHERE b.topic = 'svc-platform-log'
),
unread AS (
  SELECT r.* FROM requests r JOIN starts s USING (msg_partition) WHERE r.msg_offset >= s.start_offset
)
SELECT day, endpoint, CAST(SUM(n) AS BIGINT) AS calls, CAST(SUM(t) AS BIGINT) AS total_use_time,
       MAX(n) AS peak_per_minute
FROM (SELECT day, endpoint, minute, COUNT(*) AS n, SUM(use_time) AS t FROM unread GROUP BY ALL)
GROUP BY day, endpoint
"""

READ_BUS_MESSAGES_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, value,
       CAST(timezone('UTC', msg_ts) AS TIMESTAMP) AS msg_ts
FROM api_messages WHERE topic = 'svc-platform-log'
"""
