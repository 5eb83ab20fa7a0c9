"""Sources: bus decoding and topic choice, log files chosen by day suffix, landing-folder streams."""

import datetime as dt
import os

from apilens.sources.bus import bus_messages, decode_kafka
from apilens.sources.files import read_log_files, scan_log_files
from apilens.streaming import jobs
from apilens.streaming.sources import text_line_stream
from tests.helpers import MESSAGE_DDL, rows


def test_decode_kafka_records(spark):
    # Made-up records in the Kafka source's shape.
    recs = spark.createDataFrame(
        [("svc-platform-log", 3, 17, bytearray(b"tn-1"), bytearray('{"url":"/文件"}'.encode()), dt.datetime(2024, 3, 5)),
         ("svc-platform-log", 3, 18, None, None, dt.datetime(2024, 3, 5))],
        "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP")
    got = rows(decode_kafka(recs), "msg_partition", "msg_offset", "msg_key", "value")
    assert got == [(3, 17, "tn-1", '{"url":"/文件"}'), (3, 18, None, None)]


def test_bus_messages_topics_and_start(spark):
    data = [("a", 0, 1, "k", "v", None), ("a", 0, 1, "k", "v", None), ("a", 0, 2, "k", "v", None),
            ("b", 0, 1, None, None, None)]
    landed = spark.createDataFrame(data, MESSAGE_DDL)
    assert rows(bus_messages(landed, ["a"]), "msg_offset") == [(1,), (2,)]
    assert bus_messages(landed, ["a", "b"], start="latest").count() == 0


def test_log_files_chosen_by_name_suffix(spark, tmp_dir):
    for host in ("h1", "h2"):
        os.makedirs(os.path.join(tmp_dir, host))
        for day in ("2024-03-05", "2024-03-06", "2024-03-07"):
            with open(os.path.join(tmp_dir, host, f"api-access.log.{day}"), "w") as f:
                f.write(f"{day} line one\n\n2024-03-05 written on {day}\n")
    got = read_log_files(spark, tmp_dir, days=["2024-03-05", "2024-03-06"])
    names = {os.path.basename(r["file_name"]) for r in got.collect()}
    assert names == {"api-access.log.2024-03-05", "api-access.log.2024-03-06"}
    assert got.count() == 2 * 2 * 3
    table = spark.createDataFrame([("/logs/h1/api-access.log.2024-03-05", 1, "x"),
                                   ("/logs/h1/api-access.log.2024-03-055", 1, "y"),
                                   ("/logs/h1/api-access.log.2024-03-07", 1, "2024-03-05")],
                                  "file_name STRING, line_no BIGINT, value STRING")
    assert rows(scan_log_files(table, ["2024-03-05"]), "value") == [("x",)]


def test_line_numbers_do_not_depend_on_splits(spark, tmp_dir):
    # Made-up files: one of many splits, one short, one empty.
    texts = {"a": [f"line {i % 7} {'x' * (i % 50)}" for i in range(3000)], "b": ["one", "", "one"], "c": []}
    os.makedirs(os.path.join(tmp_dir, "h1"))
    for name, lines in texts.items():
        with open(os.path.join(tmp_dir, "h1", f"api-access.log.{name}"), "w") as f:
            f.writelines(line + "\n" for line in lines)
    expected = sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("4096", "10007", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_log_files(spark, tmp_dir, numbered=True)
            assert sorted((r.file_name[-1], r.line_no, r.value) for r in got.collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.file_name[-1] for r in read_log_files(spark, tmp_dir, ["b"], "h1/api-access.log.{day}", numbered=True).collect()} == {"b"}


def test_text_landing_stream(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    with open(os.path.join(landing, "a.log"), "w") as f:
        f.write("one\n\none\n")
    q = jobs.read_landing_lines(text_line_stream(spark, landing, 1), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    with open(os.path.join(landing, "b.log"), "w") as f:
        f.write("two\n")
    jobs.read_landing_lines(text_line_stream(spark, landing, 1), out, ckpt, {"availableNow": True}).awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == ["", "one", "one", "two"]


def test_command_line_lists_jobs(capsys):
    from apilens.__main__ import main
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_endpoint_report" in names and "stream_platform_metrics" in names
