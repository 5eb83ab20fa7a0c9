"""Daily endpoint and module metrics.

Every metric is an aggregate with a map-side partial step, so a hot endpoint
or module (one key holding a large share of the rows) is collapsed inside each
map task before the shuffle and never lands whole on one reducer.

The peak per minute is computed in two levels: count per (day, endpoint,
calendar minute), then take the maximum per (day, endpoint).  Calls and
response-time totals ride along in the same two aggregates, so the full daily
report needs one scan and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import MICROS_PER_MINUTE, index_to_ts, minute_index, utc_day
from ..functions.endpoints import template_endpoint
from ..functions.jsonnum import whole_sum
from ..sinks.tables import stored
from .filters import filter_named_modules

MESSAGE_KEY = ["msg_partition", "msg_offset"]


def distinct_messages(df: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message key; repeated landings of a message are exact copies.

    Apply it after projecting to the narrowest columns a job needs (the key
    included), so the de-duplication shuffle moves as few bytes as possible.
    Because copies are identical, a whole-row ``distinct`` equals keeping one
    row per key, and it plans as a hash aggregate with a map-side step instead
    of the sort that ``first()`` over string columns would need.  The key is
    unique per message, so the shuffle is even however skewed the other
    columns are.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_messages needs the message key columns {missing}")
    return df.distinct()


def minute_counts(requests: DataFrame, time_col: str = "request_ts", keys: Sequence[str] = ("day", "endpoint"),
                  ) -> DataFrame:
    """Calls and response-time sums per key and UTC calendar minute of ``time_col``.

    Output: ``keys``, ``minute`` (minutes since the epoch), ``calls``, ``total_use_time``.
    """
    return (requests
            .groupBy(*keys, minute_index(time_col).alias("minute"))
            .agg(F.count(F.lit(1)).alias("calls"), whole_sum("use_time").alias("total_use_time")))


def rollup_minutes(minutes: DataFrame, keys: Sequence[str] = ("day", "endpoint")) -> DataFrame:
    """Day-level calls, response time and peak calls per minute from minute counts."""
    return (minutes.groupBy(*keys)
            .agg(F.sum("calls").cast("bigint").alias("calls"),
                 whole_sum("total_use_time").alias("total_use_time"),
                 F.max("calls").cast("bigint").alias("peak_per_minute")))


def daily_endpoint_report(requests: DataFrame) -> DataFrame:
    """Per (day, endpoint): calls, total response time and peak calls in one minute."""
    return rollup_minutes(minute_counts(requests))


def daily_calls(requests: DataFrame) -> DataFrame:
    """Per (day, endpoint): number of requests, no de-duplication of equal requests."""
    return requests.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("calls"))


def daily_use_time(requests: DataFrame) -> DataFrame:
    """Per (day, endpoint): sum of response time as a 64-bit integer."""
    return requests.groupBy("day", "endpoint").agg(whole_sum("use_time").alias("total_use_time"))


def daily_peak_per_minute(requests: DataFrame, time_col: str = "request_ts") -> DataFrame:
    """Per (day, endpoint): the largest number of requests in one UTC calendar minute."""
    per_minute = requests.groupBy("day", "endpoint", minute_index(time_col).alias("minute")).count()
    return per_minute.groupBy("day", "endpoint").agg(F.max("count").cast("bigint").alias("peak_per_minute"))


def arrival_clock_daily_peak(requests: DataFrame) -> DataFrame:
    """Peak calls per minute measured on arrival minutes and arrival days (``msg_ts``)."""
    return daily_peak_per_minute(requests.withColumn("day", utc_day("msg_ts")), time_col="msg_ts")


def daily_template_report(requests: DataFrame) -> DataFrame:
    """Daily report per endpoint template of (method, raw URL); rows without a template are dropped."""
    templated = (requests.withColumn("endpoint", template_endpoint("method", "endpoint"))
                 .where(F.col("endpoint").isNotNull()))
    return daily_endpoint_report(templated)


def daily_module_hits(logs: DataFrame, day_col: str = "event_ts") -> DataFrame:
    """Hits per (UTC day of ``day_col``, named module) over every log source."""
    return (filter_named_modules(logs)
            .groupBy(utc_day(day_col).alias("day"), "module")
            .agg(F.count(F.lit(1)).alias("hits")))


def late_arrival_matrix(requests: DataFrame) -> DataFrame:
    """Requests per (event day, arrival day): how far the two day clocks drift apart."""
    return (requests.groupBy(F.col("day").alias("event_day"), utc_day("msg_ts").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("requests")))


def endpoint_templates(logs: DataFrame) -> DataFrame:
    """Distinct (method, url) pairs, nulls included, with their endpoint template.

    The distinct runs first, so the template regex is evaluated once per pair.
    """
    pairs = logs.select("method", "url").distinct()
    return pairs.select("method", "url", template_endpoint("method", "url").alias("endpoint"))


def report_and_module_hits(logs: DataFrame, days: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily endpoint report and daily module hits from one parse and one de-duplication.

    ``logs`` are parsed platform logs (not de-duplicated) with ``event_ts``,
    ``log_source``, ``url``, ``duration`` and ``module``.  Each message is
    reduced to one narrow row carrying its endpoint (when it is an open-API
    request) and its module (when named); one ``distinct`` removes repeated
    landings.  Both results are sums of one written table of counts, so the
    messages are scanned and parsed once.
    """
    from .filters import OPEN_API_SOURCE, UNNAMED_MODULES
    url, module = F.col("url"), F.col("module")
    is_request = (F.col("log_source") == F.lit(OPEN_API_SOURCE)) & url.isNotNull() & (url != "")
    is_named = module.isNotNull() & ~module.isin(*UNNAMED_MODULES)
    narrow = logs.select("msg_partition", "msg_offset", utc_day("event_ts").alias("day"),
                         F.when(is_request, url).alias("endpoint"),
                         minute_index("event_ts").alias("minute"),
                         F.col("duration").alias("use_time"),
                         F.when(is_named, module).alias("module"))
    narrow = narrow.where(F.col("endpoint").isNotNull() | F.col("module").isNotNull())
    if days is not None:
        narrow = narrow.where(F.col("day").isin(list(days)))
    counts = stored(narrow.distinct().groupBy("day", "endpoint", "minute", "module")
                    .agg(F.count(F.lit(1)).alias("calls"), whole_sum("use_time").alias("total_use_time")), "message-counts")
    minutes = (counts.where(F.col("endpoint").isNotNull()).groupBy("day", "endpoint", "minute")
               .agg(F.sum("calls").alias("calls"), whole_sum("total_use_time").alias("total_use_time")))
    hits = (counts.where(F.col("module").isNotNull()).groupBy("day", "module").agg(F.sum("calls").alias("hits")))
    return rollup_minutes(minutes), hits


def minutes_to_windows(minutes: DataFrame) -> DataFrame:
    """Replace a ``minute`` index with ``window_start``/``window_end`` timestamps."""
    return (minutes.withColumn("window_start", index_to_ts("minute", MICROS_PER_MINUTE))
            .withColumn("window_end", index_to_ts(F.col("minute") + 1, MICROS_PER_MINUTE))
            .drop("minute"))
