"""Streams equal batch over several files, and survive restarts, repeated batches and folding."""

import os
import shutil

import pytest

from apilens.operators import filters, metrics, parse, store
from apilens.operators.windows import minute_endpoint_counts
from apilens.plans import streams
from apilens.sinks.kv import hash_publisher
from apilens.streaming import jobs
from apilens.streaming.sources import line_stream, message_stream, text_line_stream
from tests.hash_store import FolderHashStore
from tests.helpers import MESSAGE_DDL, lines, messages, rows


def _messages(spark, n=240):
    # Made-up platform messages: one hot URL, late events, minutes split across files,
    # a repeated landing of the first 20 offsets and a few broken values.
    out = []
    for i in range(n):
        ts = 1534896000000 + (i * 13_000) % 3_600_000 - (86_400_000 if i % 17 == 0 else 0)
        url = "/1.1/auth/token" if i % 3 else f"/1.1/person/{i % 5}"
        mod = ["user", "null", "", "NULL"][i % 4]
        v = '{"createTime":%d,"url":"%s","logSource":"openAPI","modular":"%s","responseTimeLength":%d}' % (
            ts, url, mod, i % 7)
        if i % 41 == 0:
            v = v[:15]
        out.append(("svc-platform-log", i % 2, 1000 + i, None, v, None))
    out += out[:20]
    return spark.createDataFrame(out, MESSAGE_DDL).selectExpr(
        "topic", "msg_partition", "msg_offset", "msg_key", "value",
        "timestamp_millis(1534896000000 + msg_offset * 1000) AS msg_ts")


def _land(df, folder, files):
    df.repartition(files, "msg_offset").write.mode("append").parquet(folder)


def _batch_report(df):
    logs = parse.parse_platform_logs(df)
    return metrics.daily_endpoint_report(filters.conform_platform_requests(logs))


def _metric_rows(df):
    logs = parse.parse_platform_logs(df)
    return store.to_metric_rows(_batch_report(df), metrics.daily_module_hits(logs))


ONCE = {"availableNow": True}


def test_stream_equals_batch_after_restarts_and_publishes(spark, tmp_dir):
    msgs = _messages(spark)
    landing, out, kv = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/kv"
    # The third run has a checkpoint of its own and reads everything again.
    for part, checkpoint in ((0, "a"), (1, "a"), (2, "b")):
        if part < 2:
            _land(msgs.where(f"msg_offset % 2 = {part}"), landing, 3)
        jobs.stream_platform_metrics(message_stream(spark, landing, max_files_per_trigger=2), out, f"{tmp_dir}/{checkpoint}", ONCE,
                                     fold_every=2, publish=hash_publisher(FolderHashStore.factory(kv))).awaitTermination()
    kept = jobs.StreamStore(out)
    assert rows(kept.metric_rows(spark)) == rows(_metric_rows(msgs)) == rows(FolderHashStore.read(spark, kv))
    assert rows(kept.minute_counts(spark)) == rows(minute_endpoint_counts(filters.conform_platform_requests(parse.parse_platform_logs(msgs))))
    assert rows(kept.rejects(spark), "msg_partition", "msg_offset") == rows(parse.split_malformed(msgs), "msg_partition", "msg_offset")


@pytest.mark.parametrize("fold_every", [0, 1, 2])
def test_folding_changes_nothing(spark, tmp_dir, fold_every):
    msgs, kept = _messages(spark, 120), jobs.StreamStore(tmp_dir)
    deliveries = [("a", 0, 0), ("a", 1, 1), ("a", 1, 1), ("a", 2, 2), ("a", 0, 0), ("b", 0, 3), ("b", 0, 3)]
    for n, (run, batch_id, part) in enumerate(deliveries, 1):
        jobs.platform_batch(kept, run)(msgs.where(f"msg_offset % 4 = {part}"), batch_id)
        if fold_every and n % fold_every == 0:
            kept.fold(spark)
    assert rows(kept.metric_rows(spark)) == rows(_metric_rows(msgs))


@pytest.mark.parametrize("source, module", [("openAPI", "null"), ("web", "m"), ("web", "null")])
def test_a_stream_without_modules_or_requests(spark, tmp_dir, source, module):
    # Made-up messages that name no module, or are no open-API requests.
    made = messages(spark, ['{"createTime":1534896001000,"url":"/a","logSource":"%s","modular":"%s"}' % (source, module)] * 3)
    kept = jobs.StreamStore(tmp_dir)
    for batch_id in range(3):
        jobs.platform_batch(kept, "a")(made.where(f"msg_offset = {100 + batch_id}"), batch_id)
        kept.fold(spark)
    assert rows(kept.metric_rows(spark)) == rows(_metric_rows(made))


def test_text_files_to_published_metrics(spark, tmp_dir):
    # Made-up lines; a repeated line counts each time.
    line = '2018-05-15 10:00:%02d INFO {"method":"GET","reqUrl":"/1.1/a/%d","requestTime":15263784%02d000,"useTime":4}'
    landing, kv = f"{tmp_dir}/landing", f"{tmp_dir}/kv"
    for text in ([line % (1, 7, 1)] * 2 + ["noise", ""], [line % (2, 8, 2)]):
        spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.mode("append").text(landing)
        jobs.socket_line_metrics(text_line_stream(spark, landing, 1), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", ONCE,
                                 publish=hash_publisher(FolderHashStore.factory(kv))).awaitTermination()
    day, endpoint = "2018-05-15", "GET/1.1/a/{id}"
    assert rows(FolderHashStore.read(spark, kv)) == [
        (f"api_log_filter_times_{day}", endpoint, 3), (f"api_log_filter_times_perminute_{day}", endpoint, 3),
        (f"api_log_filter_usetime_{day}", endpoint, 12)]


def test_bus_lines_count_once_per_message(spark, tmp_dir):
    line = '2018-05-15 10:00:01 INFO {"method":"GET","reqUrl":"/1.1/a","requestTime":1526378401000,"useTime":4}'
    made, kept = messages(spark, [line, line, None], topic="svc-access-log"), jobs.StreamStore(tmp_dir)
    for batch_id in range(2):
        jobs.access_batch(kept, "a", from_bus=True)(made.union(made), batch_id)
    assert rows(kept.report(spark)) == [("2018-05-15", "GET/1.1/a", 2, 8, 2)]
    assert kept.rejects(spark).count() == 1


def test_landing_lines_exactly_once_across_restart(spark, tmp_dir):
    data = spark.createDataFrame([(f"/logs/h/api-access.log.2018-05-1{i % 3}", i, "" if i % 5 == 0 else f"line {i % 4}")
                                  for i in range(60)], "file_name STRING, line_no BIGINT, value STRING")
    landing, out, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    data.where("line_no < 30").repartition(3).write.parquet(landing)
    jobs.read_landing_lines(line_stream(spark, landing, 1), out, ckpt, {"availableNow": True}).awaitTermination()
    data.where("line_no >= 30").repartition(2).write.mode("append").parquet(landing)
    jobs.read_landing_lines(line_stream(spark, landing, 2), out, ckpt, {"availableNow": True}).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(data)


@pytest.mark.parametrize("files", [1, 3])
def test_lines_of_a_table_of_several_files(spark, tmp_dir, files):
    made = lines(spark, ["one", "", "one", "two"] * 5)
    made.repartition(files).write.parquet(f"{tmp_dir}/access_lines.parquet")
    assert rows(streams.read_landing_lines(spark, tmp_dir)) == rows(made)
    single = next(f for f in os.listdir(f"{tmp_dir}/access_lines.parquet") if f.startswith("part-"))
    os.makedirs(f"{tmp_dir}/single")
    shutil.copy(f"{tmp_dir}/access_lines.parquet/{single}", f"{tmp_dir}/single/access_lines.parquet")
    assert rows(streams.read_landing_lines(spark, f"{tmp_dir}/single")) == rows(spark.read.parquet(f"{tmp_dir}/single/access_lines.parquet"))
