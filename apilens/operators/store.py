"""The metric store's layout and the daily report table.

The metric store holds one hash per metric and day: ``key`` names the metric
family and day, ``field`` is the endpoint (or module) and ``value`` the
number.  Here the store is a long table ``(key, field, value)`` instead of a
map per key, so one day's hash can span many partitions.

- ``to_metric_rows`` / ``from_metric_rows`` convert between daily metrics and
  that layout (one is the inverse of the other for the endpoint families).
- ``daily_report_pivot`` turns stored metrics into one wide row per day and
  endpoint; ``merge_report`` upserts such rows into the report table.
- ``add_counters`` and ``keep_max`` merge new values into stored ones: sums
  for counters, maxima for peaks.  Both are one ``groupBy`` over a union, so a
  hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonnum import whole_sum

# Key prefixes of the metric families, as the store names them.
CALLS_PREFIX = "api_log_filter_times_"
USE_TIME_PREFIX = "api_log_filter_usetime_"
PEAK_PREFIX = "api_log_filter_times_perminute_"
MODULE_PREFIX = "ht:log:module:"
ENDPOINT_METRIC_PREFIX = "api_log_filter"

# Metric column of the daily report -> key prefix in the store.
ENDPOINT_FAMILIES = {
    "calls": CALLS_PREFIX,
    "total_use_time": USE_TIME_PREFIX,
    "peak_per_minute": PEAK_PREFIX,
}
METRICS = tuple(ENDPOINT_FAMILIES)

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DAY = "[0-9]{8}"


def family_key_pattern(prefixes: Sequence[str]) -> str:
    """Anchored pattern matching ``<prefix><yyyy-MM-dd>`` for any of ``prefixes``; group 1 is the day."""
    alts = "|".join(p.replace(":", "\\:") for p in sorted(prefixes, key=len, reverse=True))
    return rf"\A(?:{alts})({_DAY})\z"


def to_metric_rows(report: DataFrame | None, module_hits: DataFrame | None = None,
                   metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot daily endpoint metrics and module hits into (key, field, value) rows.

    ``report`` has ``day, endpoint`` and metric columns; each non-null metric
    gives key ``<family prefix><day>``.  ``module_hits`` has ``day, module,
    hits`` and gives key ``ht:log:module:<yyyyMMdd>``.
    """
    parts = []
    if report is not None:
        long = report.unpivot(["day", "endpoint"], list(metrics), "metric", "value")
        prefix = F.lit(None).cast("string")
        for m in metrics:
            prefix = F.when(F.col("metric") == m, F.lit(ENDPOINT_FAMILIES[m])).otherwise(prefix)
        parts.append(long.where(F.col("value").isNotNull()).select(
            F.concat(prefix, F.col("day")).alias("key"), F.col("endpoint").alias("field"),
            F.col("value").cast("bigint").alias("value")))
    if module_hits is not None:
        parts.append(module_hits.where(F.col("hits").isNotNull()).select(
            F.concat(F.lit(MODULE_PREFIX), F.regexp_replace("day", "-", "")).alias("key"),
            F.col("module").alias("field"), F.col("hits").cast("bigint").alias("value")))
    if not parts:
        raise ValueError("to_metric_rows needs a report or module hits")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def from_metric_rows(kv: DataFrame) -> DataFrame:
    """Classify store rows into endpoint metrics by whole-key match and read off the day.

    Keeps rows whose whole key is ``api_log_filter_times_``,
    ``api_log_filter_usetime_`` or ``api_log_filter_times_perminute_``
    followed by ``dddd-dd-dd`` (case-sensitive, no calendar check).  Output:
    ``metric`` (calls, total_use_time, peak_per_minute), ``day``, ``name``
    (the field, unchanged) and ``value`` (the stored text as an integer).
    Every other key, near matches included, is skipped.
    """
    family = F.regexp_extract("key", rf"\Aapi_log_filter_(times|usetime|times_perminute)_({_DAY})\z", 1)
    metric = (F.when(family == "times", F.lit("calls"))
               .when(family == "usetime", F.lit("total_use_time"))
               .when(family == "times_perminute", F.lit("peak_per_minute")))
    return (kv.where(F.col("key").rlike(rf"\Aapi_log_filter_(times|usetime|times_perminute)_{_DAY}\z"))
            .select(metric.alias("metric"), F.substring("key", -10, 10).alias("day"),
                    F.col("field").alias("name"), F.trim(F.col("value")).try_cast("bigint").alias("value")))


def daily_report_pivot(metrics: DataFrame) -> DataFrame:
    """One row per (day, endpoint) with calls, total_use_time and peak_per_minute (null when not stored)."""
    wide = (metrics.groupBy("day", "name").pivot("metric", list(METRICS))
            .agg(F.max("value")))
    return wide.select("day", F.col("name").alias("endpoint"),
                       *[F.col(m).cast("bigint").alias(m) for m in METRICS])


REPORT_COLUMNS = ["report_date", "requrl", "times", "usetime", "times_perminute"]
# Report-table column -> daily metric.
REPORT_METRICS = {"times": "calls", "usetime": "total_use_time", "times_perminute": "peak_per_minute"}


def merge_report(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert daily metrics into the report table.

    Keys ``(report_date, requrl)`` and ``(day, endpoint)`` match exactly.  An
    incoming non-null metric overwrites; a null one keeps the old value.
    Every existing row is kept (rows sharing a key are all updated and stay
    separate); each incoming key with no existing row is added once, so
    merging the same incoming twice gives the same table.

    Written as a left join (existing rows keep their multiplicity; adaptive
    execution can split a key that many existing rows share) plus an anti
    join of the incoming keys against the distinct existing keys, rather
    than a full outer join, which cannot be split.
    """
    inc = incoming.select(F.col("day").alias("report_date"), F.col("endpoint").alias("requrl"),
                          *[F.col(m).alias("_" + m) for m in METRICS])
    old = existing.select(*REPORT_COLUMNS)
    updated = old.join(inc, ["report_date", "requrl"], "left").select(
        "report_date", "requrl",
        *[F.coalesce(F.col("_" + m), F.col(c)).cast("bigint").alias(c) for c, m in REPORT_METRICS.items()])
    added = inc.join(old.select("report_date", "requrl").distinct(), ["report_date", "requrl"], "left_anti").select(
        "report_date", "requrl", *[F.col("_" + m).cast("bigint").alias(c) for c, m in REPORT_METRICS.items()])
    return updated.unionByName(added)


def add_counters(stored: DataFrame, deltas: DataFrame, keys: Sequence[str] = ("key", "field")) -> DataFrame:
    """stored + delta per key; an absent side counts as 0."""
    return (stored.select(*keys, "value").unionByName(deltas.select(*keys, "value"))
            .groupBy(*keys).agg(whole_sum("value").alias("value")))


def keep_max(stored: DataFrame, candidates: DataFrame, keys: Sequence[str] = ("key", "field")) -> DataFrame:
    """The larger of stored and candidate per key, or the one that exists."""
    return (stored.select(*keys, "value").unionByName(candidates.select(*keys, "value"))
            .groupBy(*keys).agg(F.max("value").cast("bigint").alias("value")))


def changed_values(before: DataFrame, now: DataFrame) -> DataFrame:
    """(key, field, value) of what differs between two tables of such rows: the new value, or null where there is none any more."""
    sides = before.select("key", "field", F.col("value").alias("old"), F.lit(None).cast("bigint").alias("value")).unionByName(
        now.select("key", "field", F.lit(None).cast("bigint").alias("old"), "value"))
    return (sides.groupBy("key", "field").agg(F.max("old").alias("old"), F.max("value").alias("value"))
            .where(~F.col("old").eqNullSafe(F.col("value"))).drop("old"))


def store_corrections(kv: DataFrame, recount: DataFrame) -> DataFrame:
    """What to do with each field of a metric store to bring it in line with a recount: (key, field, change, value).

    ``change`` is ``set`` where the recount has a number that the store doesn't
    hold, ``deleted`` where only the store has the field, and ``kept``
    otherwise; ``value`` is the text held afterwards.  Only metrics of days that the recount
    has are deleted: the messages of other days may be gone.
    """
    days = recount.select(metric_day().alias("_day")).distinct().withColumn("_recounted_day", F.lit(True))  # one row per day
    number = F.when(F.col("held").rlike(r"\A-?[0-9]+\z"), F.col("held").try_cast("bigint"))
    rows = (kv.select("key", "field", F.col("value").alias("held"), F.lit(None).cast("bigint").alias("counted"))
            .unionByName(recount.select("key", "field", F.lit(None).cast("string").alias("held"), F.col("value").alias("counted")))
            .groupBy("key", "field").agg(F.max("held").alias("held"), F.max("counted").alias("counted"))
            .withColumn("_day", metric_day()).join(F.broadcast(days), "_day", "left"))
    change = (F.when(F.col("counted").isNotNull(), F.when(number.eqNullSafe(F.col("counted")), "kept").otherwise("set"))
              .when(F.col("_recounted_day"), "deleted").otherwise("kept"))
    return rows.withColumn("change", change).select(
        "key", "field", "change", F.when(F.col("change") == "set", F.col("counted").cast("string"))
        .when(F.col("change") == "kept", F.col("held")).alias("value"))


def scan_metric_keys(kv: DataFrame, prefix: str = ENDPOINT_METRIC_PREFIX) -> DataFrame:
    """Rows whose key starts with ``prefix`` (case-sensitive), copied unchanged.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    """
    return kv.where(F.col("key").startswith(prefix)).select("key", "field", "value")


def metric_day(key_col: str = "key"):
    """The day of a store row of the four metric families as ``yyyy-MM-dd``, else ``other``.

    Used as the partition of a day-partitioned store, so overwriting a day's
    partition replaces exactly that day's metrics and never a near-match or
    unrelated key.
    """
    k = F.col(key_col)
    endpoint_day = F.regexp_extract(k, rf"\Aapi_log_filter_(?:times|usetime|times_perminute)_({_DAY})\z", 1)
    module_day = F.regexp_extract(k, rf"\A{MODULE_PREFIX}({_COMPACT_DAY})\z", 1)
    module_iso = F.concat_ws("-", F.substring(module_day, 1, 4), F.substring(module_day, 5, 2),
                             F.substring(module_day, 7, 2))
    return (F.when(endpoint_day != "", endpoint_day)
             .when(module_day != "", module_iso)
             .otherwise(F.lit("other")))


def explode_hashes(dump: DataFrame) -> DataFrame:
    """Long (key, field, value) rows from a map-shaped dump with one row per hash (``key``, ``fields`` map)."""
    return dump.select("key", F.explode("fields").alias("field", "value")).select(
        "key", "field", F.col("value").cast("string").alias("value"))


def family_rows(kv: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Rows whose whole key is one of ``prefixes`` plus ``dddd-dd-dd``, value as an integer."""
    return (kv.where(F.col("key").rlike(family_key_pattern(prefixes)))
            .select("key", "field", F.trim(F.col("value").cast("string")).try_cast("bigint").alias("value")))


def module_key_pattern() -> str:
    return rf"\A{MODULE_PREFIX}{_COMPACT_DAY}\z"
