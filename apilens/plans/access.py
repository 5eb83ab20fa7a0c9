"""Jobs over gateway access-log lines: offline window reports and the legacy parser.

Each job reads the ``access_lines`` table under ``base`` (file name, line
number, text), extracts request fields in the JVM and aggregates by
tumbling windows.  The offline report job counts every report from one
parse of each line.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse, windows
from ..session import scratch_dir
from ..sources.files import scan_log_files as _select_files
from ..sources.tables import read_access_lines

# The days the file-scan example reads.
EXAMPLE_DAYS = ("2024-03-05", "2024-03-06")


def offline_requests(spark: SparkSession, base: str, days: Iterable[str] | None = None) -> DataFrame:
    """Requests extracted from the lines of the chosen days' files (all files by default)."""
    return parse.extract_requests(_select_files(read_access_lines(spark, base), days))


def scan_log_files(spark: SparkSession, base: str, days: Iterable[str] = EXAMPLE_DAYS) -> DataFrame:
    return _select_files(read_access_lines(spark, base), days)


def extract_requests(spark: SparkSession, base: str) -> DataFrame:
    return offline_requests(spark, base)


def parse_access_logs(spark: SparkSession, base: str) -> DataFrame:
    return parse.parse_access_logs(read_access_lines(spark, base))


def hourly_endpoint_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.hourly_endpoint_counts(offline_requests(spark, base))


def hourly_ip_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.hourly_ip_counts(offline_requests(spark, base))


def minute_endpoint_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.minute_endpoint_counts(offline_requests(spark, base))


def window_max_count(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_max_count(windows.hourly_endpoint_counts(offline_requests(spark, base)))


def busiest_endpoint_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return windows.busiest_endpoint_per_hour(offline_requests(spark, base))


def busiest_endpoint_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return windows.busiest_endpoint_per_minute(offline_requests(spark, base))


def offline_log_reports(spark: SparkSession, base: str, days: Iterable[str] | None = None) -> DataFrame:
    """The three offline reports, stacked, over the files of ``days`` (every day by default)."""
    return windows.offline_reports(offline_requests(spark, base, days))


def order_reports(spark: SparkSession, base: str) -> DataFrame:
    return windows.order_reports(offline_log_reports(spark, base))


def preview_reports(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return windows.preview_reports(offline_log_reports(spark, base), n)


def approx_hourly_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.sketches import approx_hourly_distinct_ips as estimate
    return estimate(offline_requests(spark, base))


def access_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls, response time and peak per minute per templated endpoint from access-log lines.

    The batch twin of the pushed-lines streaming job: lines parsed as the
    legacy stream format (day from the dated prefix), every line counted.
    """
    from ..operators import metrics
    reqs = parse.parse_access_logs(read_access_lines(spark, base))
    return metrics.daily_endpoint_report(reqs)


def bus_access_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """The same daily report over access-log lines carried by the bus, one per message."""
    from ..operators import metrics
    from ..sources.tables import read_messages
    msgs = (read_messages(spark, base, topic=parse.ACCESS_TOPIC, columns=("topic", "msg_partition", "msg_offset",
                                                                          "value")).drop("topic").distinct())
    reqs = parse.parse_access_logs(msgs, keep=("msg_partition", "msg_offset"))
    return metrics.daily_endpoint_report(reqs)


def run_offline_reports(spark: SparkSession, lines: DataFrame, out_root: str,
                        days: Iterable[str] | None = None, n: int = 100) -> dict:
    """The offline report job: parse the chosen days' lines once, write each full report, print previews.

    ``lines`` has ``file_name`` and ``value``, as ``read_log_files`` gives them
    for plain text files.  Each report is written in full to ``<out_root>/<report>``; then the
    first ``n`` rows of each, in report order, are printed untruncated.
    """
    reports = windows.offline_reports(parse.extract_requests(_select_files(lines, days)))
    paths = {}
    for name in windows.REPORT_ORDER:
        path = f"{out_root.rstrip('/')}/{name}"
        reports.where(F.col("report") == name).drop("report").write.mode("overwrite").parquet(path)
        paths[name] = path
    preview = windows.preview_reports(written_reports(spark, paths), n)
    for name in windows.REPORT_ORDER:
        print(f"== {name}")
        (preview.where(F.col("report") == name).orderBy("position")
         .drop("report").show(n, truncate=False))
    return paths


def written_reports(spark: SparkSession, paths: dict) -> DataFrame:
    """The reports that ``run_offline_reports`` wrote, stacked."""
    parts = [spark.read.parquet(path).select(F.lit(name).alias("report"), "window_start", "window_end", "name", "calls")
             for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def offline_log_reports_job(spark: SparkSession, base: str, days: Iterable[str] | None = None) -> DataFrame:
    """Run the offline report job into a fresh folder and return the three written reports, stacked."""
    paths = run_offline_reports(spark, read_access_lines(spark, base), scratch_dir(spark, "offline-reports"), days)
    return written_reports(spark, paths)
