"""Jobs over bus messages of the platform-log topic: daily endpoint metrics and module hits.

Each job reads the ``api_messages`` table under ``base``, parses only the JSON
fields it needs, projects to the narrowest columns, removes repeated landings
of a message, and aggregates.  Plan shape of the daily report: Parquet scan
(topic filter pushed down, four columns read) -> JSON parse -> verdict ->
narrow projection -> de-duplication (hash aggregate on the narrow row) ->
partial aggregate per minute -> shuffle -> partial aggregate per day ->
shuffle -> final.  The later shuffles carry partial aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import filters, metrics, parse
from ..sources.tables import read_messages

_NEEDED = ("topic", "msg_partition", "msg_offset", "value", "msg_ts")


def platform_logs(spark: SparkSession, base: str, columns: Sequence[str] | None = None,
                  distinct: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Valid platform-log messages, parsed with the declared schema."""
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC, columns=_NEEDED)
    return parse.parse_platform_logs(msgs, distinct=distinct, columns=columns, carry=carry)


def platform_requests(spark: SparkSession, base: str, columns: Sequence[str] | None = None,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Open-API requests (raw URL as endpoint), one per message, projected to ``columns``.

    De-duplication runs after the projection, so it shuffles only the
    columns the calling job uses.
    """
    parsed_cols = ["event_ts", "log_source", "url", "method", "ip", "duration"]
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC, columns=_NEEDED)
    logs = parse.parse_platform_logs(msgs, distinct=False, columns=parsed_cols, carry=extra)
    reqs = filters.conform_platform_requests(logs, extra=extra)
    cols = list(columns) if columns else list(filters.REQUEST_COLUMNS)
    keep = list(dict.fromkeys(["msg_partition", "msg_offset", *cols, *extra]))
    return metrics.distinct_messages(reqs.select(*keep))


def conform_platform_requests(spark: SparkSession, base: str) -> DataFrame:
    return platform_requests(spark, base)


def daily_calls(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_calls(platform_requests(spark, base, ["day", "endpoint"]))


def daily_use_time(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_use_time(platform_requests(spark, base, ["day", "endpoint", "use_time"]))


def daily_peak_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_peak_per_minute(platform_requests(spark, base, ["day", "endpoint", "request_ts"]))


def daily_endpoint_report(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_endpoint_report(
        platform_requests(spark, base, ["day", "endpoint", "request_ts", "use_time"]))


def daily_template_report(spark: SparkSession, base: str) -> DataFrame:
    reqs = platform_requests(spark, base, ["day", "endpoint", "method", "request_ts", "use_time"])
    return metrics.daily_template_report(reqs)


def daily_module_hits(spark: SparkSession, base: str) -> DataFrame:
    logs = platform_logs(spark, base, columns=["event_ts", "module"], distinct=False)
    logs = filters.filter_named_modules(logs)
    return metrics.daily_module_hits(metrics.distinct_messages(logs))


def parse_platform_logs(spark: SparkSession, base: str) -> DataFrame:
    return platform_logs(spark, base)


def split_malformed(spark: SparkSession, base: str) -> DataFrame:
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC, columns=_NEEDED)
    return parse.split_malformed(msgs).drop("reject_reason")


def quarantine_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected platform messages (with a reason) to a quarantine table and read it back."""
    from ..session import scratch_dir
    path = scratch_dir(spark, "quarantine")
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC, columns=_NEEDED)
    parse.split_malformed(msgs).write.parquet(path)
    return spark.read.parquet(path).select("msg_partition", "msg_offset", "value", "msg_ts")


def filter_open_api(spark: SparkSession, base: str) -> DataFrame:
    logs = platform_logs(spark, base, columns=["log_source", "url"], distinct=False)
    return metrics.distinct_messages(filters.filter_open_api(logs))


def filter_named_modules(spark: SparkSession, base: str) -> DataFrame:
    logs = platform_logs(spark, base, columns=["module"], distinct=False)
    return metrics.distinct_messages(filters.filter_named_modules(logs))


def assign_report_day(spark: SparkSession, base: str) -> DataFrame:
    logs = platform_logs(spark, base, columns=["event_ts"], distinct=False, carry=["msg_ts"])
    return metrics.distinct_messages(filters.assign_report_day(logs))


def template_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (method, url) pairs of valid platform messages with their endpoint template."""
    logs = platform_logs(spark, base, columns=["method", "url"], distinct=False)
    return metrics.endpoint_templates(logs)


def module_hits_arrival_day(spark: SparkSession, base: str) -> DataFrame:
    logs = platform_logs(spark, base, columns=["module"], distinct=False, carry=["msg_ts"])
    logs = metrics.distinct_messages(filters.filter_named_modules(logs))
    return metrics.daily_module_hits(logs, day_col="msg_ts")


def late_arrival_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.late_arrival_matrix(platform_requests(spark, base, ["day"], extra=["msg_ts"]))


def arrival_clock_daily_peak(spark: SparkSession, base: str) -> DataFrame:
    return metrics.arrival_clock_daily_peak(platform_requests(spark, base, ["endpoint"], extra=["msg_ts"]))


def approx_use_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.sketches import approx_use_time_quantiles as estimate
    return estimate(platform_requests(spark, base, ["day", "endpoint", "use_time"]))


def approx_top_endpoints_per_day(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.sketches import heavy_hitters_per_day
    return heavy_hitters_per_day(platform_requests(spark, base, ["day", "endpoint"]))
