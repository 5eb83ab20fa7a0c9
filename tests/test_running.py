"""Metrics in Spark's own state equal the batch jobs, after restarts and repeated batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apilens.operators import filters, metrics, parse
from apilens.plans import streams
from apilens.sinks.tables import remove
from apilens.streaming import running
from apilens.streaming.sources import message_stream
from tests.helpers import MESSAGE_DDL, rows

ONCE = {"availableNow": True}
T0 = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)


def made_up_messages(spark, days=0):
    """240 messages, one every 17 seconds; some report requests of up to 25 minutes before, one of a year ahead."""
    out = []
    for i in range(240):
        at = T0 + dt.timedelta(seconds=17 * i, days=days)
        request = at - dt.timedelta(minutes=[0, 0, 3, 12, 25][i % 5], seconds=i % 3)
        if i == 100:
            request += dt.timedelta(days=366)
        value = '{"createTime":%d,"url":"/%s","logSource":"%s","modular":"%s","responseTimeLength":%d}' % (
            request.timestamp() * 1000, "abc"[i % 3], "web" if i % 11 == 0 else "openAPI", ["user", "", "order"][i % 3], i)
        out.append(("svc-platform-log", i % 2, 500 + 240 * days + i // 2, None, "broken" if i % 37 == 0 else value, at))
    return out


def land(spark, data, folder):
    spark.createDataFrame(data, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(folder)


def run_again(spark, checkpoint):
    """Forget the last batch's commit, as after a crash just before it."""
    last = max(int(r.path.rsplit("/", 1)[1]) for r in spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path").collect()
               if r.path.rsplit("/", 1)[1].isdigit())
    for name in (str(last), f".{last}.crc"):
        remove(spark, f"{checkpoint}/commits/{name}")


def start_all(spark, root, landing, checkpoint="land"):
    running.land_logs(message_stream(spark, landing, max_files_per_trigger=1), f"{root}/l", f"{root}/{checkpoint}", ONCE).awaitTermination()
    tables = {}
    for name, table, job in (("totals", running.totals_table, running.running_totals),
                             ("modules", running.module_table, running.running_module_hits),
                             ("minutes", running.minute_table, running.closed_minute_counts),
                             ("late", running.late_table, running.late_requests)):
        tables[name] = table(spark, f"{root}/{name}")
        job(running.landed_logs(spark, f"{root}/l", 1), tables[name], f"{root}/{name}-state", ONCE).awaitTermination()
    return tables


def test_running_metrics_equal_batch(spark, tmp_dir):
    data, landing = made_up_messages(spark), f"{tmp_dir}/in"
    land(spark, data[:100], landing)
    start_all(spark, tmp_dir, landing)
    for name in ("land", "totals-state", "modules-state", "minutes-state", "late-state"):
        run_again(spark, f"{tmp_dir}/{name}")
    land(spark, data[80:170], landing)  # 20 messages are landed again
    start_all(spark, tmp_dir, landing)
    land(spark, data[170:], landing)
    tables = start_all(spark, tmp_dir, landing, "new-checkpoint")  # reads all files again

    logs = parse.parse_platform_logs(spark.createDataFrame(data, MESSAGE_DDL), carry=["msg_ts"])
    requests = filters.conform_platform_requests(logs, extra=["msg_ts"]).cache()
    daily = metrics.daily_calls(requests).join(metrics.daily_use_time(requests), ["day", "endpoint"])
    assert rows(tables["totals"].read()) == rows(daily)
    assert rows(tables["modules"].read()) == rows(metrics.daily_module_hits(logs))

    minute = F.date_trunc("minute", "request_ts")
    closes = minute + F.expr("INTERVAL 11 minutes")
    expected = (requests.where(closes <= F.lit(data[-1][5])).groupBy(minute.alias("window_start"), "endpoint")
                .agg(F.count(F.when(F.col("msg_ts") < closes, 1)), F.count(F.when(F.col("msg_ts") >= closes, 1))))
    got = running.final_minute_counts(tables["minutes"], tables["late"])
    assert rows(got.drop("window_end")) == rows(expected)
    assert 0 < got.agg(F.sum("late_calls")).first()[0] < got.agg(F.sum("calls")).first()[0]


def test_closed_minutes_leave_the_state(spark, tmp_dir):
    left = []
    for day in range(3):
        land(spark, made_up_messages(spark, day), f"{tmp_dir}/in")
        running.land_logs(message_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/l", f"{tmp_dir}/land", ONCE).awaitTermination()
        query = running.closed_minute_counts(running.landed_logs(spark, f"{tmp_dir}/l"), running.minute_table(spark, f"{tmp_dir}/m"),
                                             f"{tmp_dir}/state", ONCE)
        query.awaitTermination()
        left.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert left[2] - left[1] <= 1  # only requests of the year ahead stay
    assert max(left) < 60


def test_closed_days_give_their_peaks(spark, tmp_dir):
    days = [made_up_messages(spark, day) for day in (0, 1, 2, 24)]
    for data in days:
        land(spark, data, f"{tmp_dir}/in")
    running.land_logs(message_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/l", f"{tmp_dir}/land", ONCE).awaitTermination()
    peaks = running.peak_table(spark, f"{tmp_dir}/p")
    running.closed_day_peaks(running.landed_logs(spark, f"{tmp_dir}/l"), peaks, f"{tmp_dir}/state", ONCE).awaitTermination()
    logs = parse.parse_platform_logs(spark.createDataFrame(sum(days, []), MESSAGE_DDL))
    expected = metrics.daily_peak_per_minute(filters.conform_platform_requests(logs)).where("day <= '2024-03-07'")
    assert rows(peaks.read().where("endpoint is not null")) == rows(expected)


def _requests(spark, data):
    return filters.conform_platform_requests(parse.parse_platform_logs(spark.createDataFrame(data, MESSAGE_DDL), carry=["msg_ts"]), extra=["msg_ts"])


def _closed_day_peaks(spark, data):
    return metrics.daily_peak_per_minute(_requests(spark, data)).where("day <= '2024-03-07'")


def _daily_totals(spark, data):
    requests = _requests(spark, data)
    return metrics.daily_calls(requests).join(metrics.daily_use_time(requests), ["day", "endpoint"])


def _final_minute_counts(spark, data):
    minute = F.date_trunc("minute", "request_ts")
    closes, on_time = minute + F.expr("INTERVAL 11 minutes"), F.col("msg_ts") < minute + F.expr("INTERVAL 11 minutes")
    return (_requests(spark, data).where(closes <= F.lit(data[-1][5]))
            .groupBy(minute.alias("window_start"), (minute + F.expr("INTERVAL 1 minute")).alias("window_end"), "endpoint")
            .agg(F.count(F.when(on_time, 1)), F.count(F.when(~on_time, 1))))


def _module_hits(spark, data):
    return metrics.daily_module_hits(parse.parse_platform_logs(spark.createDataFrame(data, MESSAGE_DDL)))


@pytest.mark.parametrize("query, expected", [
    (streams.stream_closed_day_peaks, _closed_day_peaks),
    (streams.stream_daily_totals, _daily_totals),
    (streams.stream_final_minute_counts, _final_minute_counts),
    (streams.stream_module_hits, _module_hits),
])
def test_a_table_of_several_files(spark, tmp_dir, query, expected):
    data = sum((made_up_messages(spark, day) for day in (0, 1, 2, 24)), [])
    spark.createDataFrame(data, MESSAGE_DDL).repartition(3).write.parquet(f"{tmp_dir}/api_messages.parquet")
    assert rows(query(spark, tmp_dir)) == rows(expected(spark, data)) != []
