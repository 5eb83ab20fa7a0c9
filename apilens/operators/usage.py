"""Reports on who uses the API, what fails, where traffic shifts, and whether the stored metrics are right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import MICROS_PER_HOUR, minute_index
from ..functions.endpoints import template_endpoint
from ..functions.jsonnum import whole_sum
from ..sinks.tables import stored
from .parse import assess_access_logs
from .store import ENDPOINT_FAMILIES, family_key_pattern, module_key_pattern
from .windows import bucket, with_window_bounds


def failed() -> Column:
    return F.col("success") == 0


def daily_failures(requests: DataFrame) -> DataFrame:
    """Failures, failure rate and most frequent reason per (day, endpoint template) with at least one failure.

    Requests have ``day, method, endpoint`` (raw URL), ``success`` and
    ``failure_desc``.  Only ``success`` 0 is a failure.  Counts go by reason
    first, so a hot endpoint is combined within the tasks.  Of reasons that
    are equally frequent, the first in code point order is named.
    """
    reason = F.when(failed() & (F.col("failure_desc") != ""), F.col("failure_desc"))
    by_reason = (requests.select("day", template_endpoint("method", "endpoint").alias("endpoint"), "success",
                                 reason.alias("reason")).where(F.col("endpoint").isNotNull())
                 .groupBy("day", "endpoint", "reason")
                 .agg(F.count(F.lit(1)).alias("calls"), F.count(F.when(failed(), 1)).alias("failures")))
    ranked = F.when(F.col("reason").isNotNull(), F.struct((-F.col("failures")).alias("order"), "reason"))
    return (by_reason.groupBy("day", "endpoint")
            .agg(F.sum("calls").alias("calls"), F.sum("failures").alias("failures"), F.min(ranked).alias("top"))
            .where("failures > 0")
            .select("day", "endpoint", "calls", "failures", (F.col("failures") / F.col("calls")).alias("failure_rate"),
                    F.col("top.reason").alias("top_reason"),
                    F.coalesce(-F.col("top.order"), F.lit(0)).cast("bigint").alias("top_reason_failures")))


def tenant_usage(requests: DataFrame) -> DataFrame:
    """Calls, failed calls, response time and active operators per (day, tenant_id); a null tenant is a row of its own."""
    by_operator = (requests.groupBy("day", "tenant_id", "operator_id")
                   .agg(F.count(F.lit(1)).alias("calls"), F.count(F.when(failed(), 1)).alias("failed_calls"),
                        whole_sum("use_time").alias("total_use_time")))
    return (by_operator.groupBy("day", "tenant_id")
            .agg(F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls"),
                 whole_sum("total_use_time").alias("total_use_time"), F.count("operator_id").alias("operators")))


def traffic_shift(requests: DataFrame, days: int = 7) -> DataFrame:
    """Each endpoint's calls per hour against its average for that hour over the ``days`` days before.

    Every hourly count also adds to the same hour of the following days, so
    one sum gives both numbers, and an endpoint that fell silent still has
    rows.  Nothing is reported after the last hour with any request.
    """
    counts = stored(requests.groupBy(bucket("request_ts", MICROS_PER_HOUR).alias("w"), "endpoint")
                    .agg(F.count(F.lit(1)).alias("n")), "hourly-counts")
    last = counts.agg(F.max("w")).first()[0]
    spread_out = counts.select(F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"), "w", "endpoint", "n")
    both = (spread_out.groupBy((F.col("w") + 24 * F.col("later")).alias("w"), "endpoint")
            .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("calls"),
                 (F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)) / F.lit(days)).alias("usual_calls"))
            .where(F.col("w") <= F.lit(last)))
    return (with_window_bounds(both, MICROS_PER_HOUR)
            .select("window_start", "endpoint", "calls", "usual_calls", (F.col("calls") - F.col("usual_calls")).alias("change")))


def retry_impact(requests: DataFrame) -> DataFrame:
    """What producer retries add to the daily metrics, per (day, endpoint) with at least one retry.

    Requests have ``day, endpoint, request_ts, use_time`` and ``request``, which
    is equal where one request was sent several times.  The copies of a request are
    combined first, so one that is sent over and over moves as one row per task.
    """
    one_each = (requests.groupBy("day", "endpoint", minute_index("request_ts").alias("minute"), "request")
                .agg(F.count(F.lit(1)).alias("calls"), whole_sum("use_time").alias("total"), F.min("use_time").alias("once")))
    minutes = one_each.groupBy("day", "endpoint", "minute").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("requests"), whole_sum("total").alias("total"), whole_sum("once").alias("once"))
    return (minutes.groupBy("day", "endpoint")
            .agg(F.sum("calls").alias("calls"), (F.sum("calls") - F.sum("requests")).alias("retries"),
                 whole_sum("total").alias("total_use_time"), whole_sum("once").alias("true_use_time"),
                 F.max("calls").alias("peak_per_minute"), F.max("requests").alias("true_peak_per_minute"))
            .where("retries > 0"))


def recovery_times(requests: DataFrame) -> DataFrame:
    """Each spell of failed calls per endpoint template, from its first failure to the next successful call.

    Requests have ``method, endpoint`` (raw URL), ``request_ts, success`` and ``tenant_id``; calls
    without ``success`` or template play no part.  At equal times failures come first.  Failures belong
    together if the same success ends them.  It is looked for in the hour of the failure, then
    among the first successes of later hours, so the calls of a busy endpoint are sorted hour by hour in many tasks.
    """
    calls = (requests.where("success is not null")
             .select(template_endpoint("method", "endpoint").alias("endpoint"), "request_ts", "tenant_id", failed().alias("failed"),
                     bucket("request_ts", MICROS_PER_HOUR).alias("hour"), F.when(~failed(), F.col("request_ts")).alias("worked"))
             .where("endpoint is not null"))
    later = Window.partitionBy("endpoint").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = (calls.groupBy("endpoint", "hour").agg(F.min("worked").alias("worked"))
             .select("endpoint", "hour", F.min("worked").over(later).alias("worked_later")))
    # By time and backwards, rows of the same time together: the successes from a failure's own time on.
    onwards = Window.partitionBy("endpoint", "hour").orderBy(F.col("request_ts").desc())
    failures = calls.withColumn("worked", F.min("worked").over(onwards)).where("failed")
    spells = (failures.join(hours, ["endpoint", "hour"]).withColumn("recovered_at", F.coalesce("worked", "worked_later"))
              .groupBy("endpoint", "recovered_at")
              .agg(F.min("request_ts").alias("started_at"), F.count(F.lit(1)).alias("failures"), F.count_distinct("tenant_id").alias("tenants")))
    return spells.select("endpoint", "started_at", "recovered_at",
                         (F.unix_millis("recovered_at") - F.unix_millis("started_at")).alias("down_ms"), "failures", "tenants")


#: Lines of a log file that are put in order together; a file of more lines is dealt to several tasks.
LINES_TOGETHER = 100_000


def messages_in_context(lines: DataFrame) -> DataFrame:
    """Stack traces, warnings and damaged lines of log files, each run of them with the request logged last before it.

    ``lines`` are numbered (file_name, line_no, value).  A line that holds no request and is not blank is a
    message; messages without a request between them are one run, blank lines or not.  The last request
    is looked for among the lines put in order together, then in those before them.
    """
    judged = assess_access_logs(lines, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", "value", F.floor(F.col("line_no") / LINES_TOGETHER).alias("part"),
        F.when(F.col("reject_reason").isNull(), F.struct(F.col("line_no").alias("line"), "endpoint", "request_ts")).alias("request"))
    before = Window.partitionBy("file_name", "part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (judged.groupBy("file_name", "part").agg(F.max("request").alias("newest"))
             .select("file_name", "part", F.max("newest").over(parts_before).alias("earlier")))
    messages = (judged.withColumn("last", F.max("request").over(before))
                .where(F.col("request").isNull() & F.col("value").rlike(r"[^ \t]")))
    runs = (messages.join(parts, ["file_name", "part"]).withColumn("last", F.coalesce("last", "earlier"))
            .groupBy("file_name", "last").agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("run")))
    return runs.select("file_name", F.col("run")[0]["line_no"].alias("first_line"), F.element_at("run", -1)["line_no"].alias("last_line"),
                       F.array_join("run.value", "\n").alias("text"), F.col("last.line").alias("request_line"),
                       "last.endpoint", "last.request_ts")


def audit_store(kv: DataFrame, recount: DataFrame) -> DataFrame:
    """Counters on which the metric store and a recount disagree: (key, field, status, stored, recounted).

    ``status`` is ``missing`` (only recounted), ``extra`` (only stored),
    ``different`` or ``unreadable`` (the stored text is no 64-bit integer).
    Keys outside the metric families are left alone.
    """
    ours = F.col("key").rlike(family_key_pattern(list(ENDPOINT_FAMILIES.values()))) | F.col("key").rlike(module_key_pattern())
    number = F.when(F.col("value").rlike(r"\A-?[0-9]+\z"), F.col("value").try_cast("bigint"))
    held = kv.where(ours).select("key", "field", F.lit(True).alias("held"), number.alias("stored"),
                                 F.lit(None).cast("bigint").alias("recounted"))
    counted = recount.select("key", "field", F.lit(None).cast("boolean").alias("held"),
                             F.lit(None).cast("bigint").alias("stored"), F.col("value").alias("recounted"))
    status = (F.when(F.col("held").isNull(), "missing").when(F.col("stored").isNull(), "unreadable")
              .when(F.col("recounted").isNull(), "extra").when(F.col("stored") != F.col("recounted"), "different"))
    return (held.unionByName(counted).groupBy("key", "field")
            .agg(*(F.max(c).alias(c) for c in ("held", "stored", "recounted")))
            .select("key", "field", status.alias("status"), "stored", "recounted").where(F.col("status").isNotNull()))
