"""Jobs over the metric store and the daily report table.

The store dump (``metric_store``) and the report table (``daily_api_report``)
are read as tables; metrics computed from bus messages are laid out as store
rows with ``to_metric_rows``.  Writers that persist the results live in
``apilens.sinks``; these functions return the DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, store
from . import platform
from ..sources.tables import read_daily_report, read_metric_store

# Days the backfill example recomputes.
EXAMPLE_BACKFILL_DAYS = ("2024-03-10", "2024-03-11", "2024-03-12")


def scan_metric_keys(spark: SparkSession, base: str, prefix: str = store.ENDPOINT_METRIC_PREFIX) -> DataFrame:
    return store.scan_metric_keys(read_metric_store(spark, base), prefix)


def from_metric_rows(spark: SparkSession, base: str) -> DataFrame:
    return store.from_metric_rows(read_metric_store(spark, base))


def daily_report_pivot(spark: SparkSession, base: str) -> DataFrame:
    return store.daily_report_pivot(store.from_metric_rows(read_metric_store(spark, base)))


def computed_metric_rows(spark: SparkSession, base: str, days: Iterable[str] | None = None,
                         endpoint_metrics: Iterable[str] = store.METRICS, modules: bool = True) -> DataFrame:
    """Store rows computed from bus messages: endpoint metrics and (optionally) module hits.

    With ``days`` only those event days are computed; the day filter runs
    right after parsing, before any shuffle.  With modules, one parse and
    one aggregate feed both families.
    """
    endpoint_metrics = list(endpoint_metrics)
    if modules:
        logs = platform.platform_logs(spark, base, columns=["event_ts", "log_source", "url", "duration", "module"],
                                      distinct=False)
        report, hits = metrics.report_and_module_hits(logs, days=list(days) if days is not None else None)
        return store.to_metric_rows(report.select("day", "endpoint", *endpoint_metrics) if endpoint_metrics
                                    else None, hits, metrics=endpoint_metrics)
    reqs = platform.platform_requests(spark, base, ["day", "endpoint", "request_ts", "use_time"])
    if days is not None:
        reqs = reqs.where(F.col("day").isin(list(days)))
    report = metrics.daily_endpoint_report(reqs).select("day", "endpoint", *endpoint_metrics)
    return store.to_metric_rows(report, None, metrics=endpoint_metrics)


def to_metric_rows(spark: SparkSession, base: str) -> DataFrame:
    return computed_metric_rows(spark, base)


def merge_report(spark: SparkSession, base: str) -> DataFrame:
    incoming = store.daily_report_pivot(store.from_metric_rows(read_metric_store(spark, base)))
    return store.merge_report(read_daily_report(spark, base), incoming)


def export_metrics_to_report(spark: SparkSession, base: str) -> DataFrame:
    """The export job's result: the report table after upserting the store's endpoint metrics.

    The store is first narrowed by key prefix (a pushed-down scan filter),
    then classified by whole-key pattern, pivoted and merged.
    """
    kv = store.scan_metric_keys(read_metric_store(spark, base), store.ENDPOINT_METRIC_PREFIX)
    incoming = store.daily_report_pivot(store.from_metric_rows(kv))
    return store.merge_report(read_daily_report(spark, base), incoming)


def add_counter_deltas(spark: SparkSession, base: str) -> DataFrame:
    families = [store.CALLS_PREFIX, store.USE_TIME_PREFIX]
    stored = store.family_rows(read_metric_store(spark, base), families)
    deltas = computed_metric_rows(spark, base, endpoint_metrics=["calls", "total_use_time"], modules=False)
    return store.add_counters(stored, deltas)


def keep_max_counters(spark: SparkSession, base: str) -> DataFrame:
    stored = store.family_rows(read_metric_store(spark, base), [store.PEAK_PREFIX])
    candidates = computed_metric_rows(spark, base, endpoint_metrics=["peak_per_minute"], modules=False)
    return store.keep_max(stored, candidates)


def backfill_daily_metrics(spark: SparkSession, base: str,
                           days: Iterable[str] = EXAMPLE_BACKFILL_DAYS) -> DataFrame:
    """The store after recomputing ``days`` from bus messages (value as text).

    Rows of the four metric families for a backfilled day are replaced by the
    recomputed rows; every other row (other days, near-match and unrelated
    keys) is kept unchanged.  Running it twice gives the same store.
    """
    days = list(days)
    kv = read_metric_store(spark, base)
    replaced_keys = ([p + d for p in store.ENDPOINT_FAMILIES.values() for d in days]
                     + [store.MODULE_PREFIX + d.replace("-", "") for d in days])
    kept = kv.where(~F.col("key").isin(replaced_keys))
    fresh = computed_metric_rows(spark, base, days=days).select(
        "key", "field", F.col("value").cast("string").alias("value"))
    return kept.unionByName(fresh)


def store_day(key_col: str = "key"):
    """Partition value of a store row (see ``operators.store.metric_day``)."""
    return store.metric_day(key_col)


def write_store(kv: DataFrame, root: str) -> None:
    """Write store rows as a table partitioned by metric day (see ``store_day``)."""
    from ..sinks.tables import write_partitions
    write_partitions(kv.select("key", "field", F.col("value").cast("string").alias("value"),
                               store_day().alias("day")), root, ["day"])


def read_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select("key", "field", "value")


def _clear_day_partitions(spark: SparkSession, root: str, days: list[str]) -> None:
    """Empty the given day partitions of the store table at ``root``.

    A static ``INSERT OVERWRITE ... PARTITION (day=...)`` of no rows, through a
    temporary external table over the folder (dropping it keeps the data).
    Day values are checked to be ``yyyy-MM-dd`` before they enter SQL text.
    """
    import re
    import uuid
    bad = [d for d in days if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d)]
    if bad:
        raise ValueError(f"not a yyyy-MM-dd day: {bad}")
    name = f"apilens_store_{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], "key STRING, field STRING, value STRING").createOrReplaceTempView(f"{name}_none")
    location = root.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (key STRING, field STRING, value STRING, day STRING) USING parquet "
              f"PARTITIONED BY (day) LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (day='{d}') SELECT key, field, value FROM {name}_none")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_none")


def backfill_store(spark: SparkSession, base: str, root: str, days: Iterable[str]) -> None:
    """Recompute ``days`` from bus messages and overwrite only those days' partitions of the store.

    Days with recomputed rows are replaced by dynamic partition overwrite;
    a chosen day without any message is emptied by a static overwrite.
    Other days, near-match and unrelated keys are never touched.
    """
    from pyspark import StorageLevel

    from ..sinks.tables import write_partitions
    days = list(days)
    fresh = (computed_metric_rows(spark, base, days=days)
             .select("key", "field", F.col("value").cast("string").alias("value"))
             .withColumn("day", store_day()).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_partitions(fresh, root, ["day"])
        present = {r[0] for r in fresh.select("day").distinct().collect()}
    finally:
        fresh.unpersist()
    missing = [d for d in days if d not in present]
    if missing:
        _clear_day_partitions(spark, root, missing)


def backfill_daily_metrics_job(spark: SparkSession, base: str,
                               days: Iterable[str] = EXAMPLE_BACKFILL_DAYS) -> DataFrame:
    """Store the folder's metric store as a day-partitioned table, backfill ``days``, read it back."""
    from ..session import scratch_dir
    root = scratch_dir(spark, "metric-store")
    write_store(read_metric_store(spark, base), root)
    backfill_store(spark, base, root, days)
    return read_store(spark, root)
