"""Jobs on API use: failures, tenants, traffic shifts and an audit of the metric store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters, metrics, usage
from ..operators.parse import PLATFORM_TOPIC, assess_platform_logs, select_by_verdict
from ..sources.tables import read_messages, read_metric_store
from .access import offline_requests
from .platform import platform_logs
from .store import computed_metric_rows


def _requests(spark: SparkSession, base: str, columns: list[str], extra: list[str]) -> DataFrame:
    """Open-API requests, one per message, with further fields of the message."""
    logs = platform_logs(spark, base, ["event_ts", "log_source", "url", "method", "ip", "duration", *extra], distinct=False)
    requests = filters.conform_platform_requests(logs, extra=extra)
    return metrics.distinct_messages(requests.select("msg_partition", "msg_offset", *columns, *extra))


def daily_failure_report(spark: SparkSession, base: str) -> DataFrame:
    return usage.daily_failures(_requests(spark, base, ["day", "method", "endpoint"], ["success", "failure_desc"]))


def tenant_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return usage.tenant_usage(_requests(spark, base, ["day", "use_time"], ["tenant_id", "operator_id", "success"]))


def producer_retry_impact(spark: SparkSession, base: str) -> DataFrame:
    """Daily metrics as reported and with every request counted once, where producers sent some again."""
    key = F.coalesce(F.concat(F.length("msg_key"), F.lit(":"), "msg_key"), F.lit("-"))
    msgs = (read_messages(spark, base, PLATFORM_TOPIC, ["topic", "msg_partition", "msg_offset", "msg_key", "value", "msg_ts"])
            .withColumn("request", F.unhex(F.sha2(F.concat(key, F.lit(" "), "value"), 256))))
    place, fields = ["msg_partition", "msg_offset", "request"], ["event_ts", "log_source", "url", "method", "ip", "duration"]
    logs = select_by_verdict(assess_platform_logs(msgs, fields, keep=place), [*place, *fields])
    requests = filters.conform_platform_requests(logs, extra=["request"])
    return usage.retry_impact(metrics.distinct_messages(
        requests.select("msg_partition", "msg_offset", "day", "endpoint", "request_ts", "use_time", "request")))


def endpoint_recovery_times(spark: SparkSession, base: str) -> DataFrame:
    return usage.recovery_times(_requests(spark, base, ["method", "endpoint", "request_ts"], ["success", "tenant_id"]))


def hourly_traffic_shift(spark: SparkSession, base: str) -> DataFrame:
    return usage.traffic_shift(offline_requests(spark, base))


def audit_metric_store(spark: SparkSession, base: str) -> DataFrame:
    return usage.audit_store(read_metric_store(spark, base), computed_metric_rows(spark, base))
