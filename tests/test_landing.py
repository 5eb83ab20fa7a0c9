"""Landing jobs: typed day-partitioned tables, rejects kept apart, reruns and increments without duplicates."""

import os

from pyspark.sql import functions as F

from apilens.operators import filters, parse
from apilens.operators.landed import offset_ranges
from apilens.plans import bus, landing, platform, store
from tests.helpers import lines, messages, rows

# Made-up messages: two valid, one broken, one with a non-numeric duration.
VALUES = ['{"createTime":1534896001000,"url":"/a","logSource":"openAPI","modular":"m"}',
          '{"createTime":1534982401000,"url":"/b","logSource":"web"}',
          '{"createTime":',
          '{"createTime":1534896001000,"responseTimeLength":"slow"}']


def test_platform_landing_incremental_and_rerun_safe(spark, tmp_dir):
    first = messages(spark, VALUES)
    landing.land_platform_messages(spark, first.union(first), tmp_dir)
    landing.land_platform_messages(spark, first, tmp_dir)
    got = landing.read_landed_platform(spark, tmp_dir)
    assert rows(got, "msg_offset", "day", "url") == [(100, "2018-08-22", "/a"), (101, "2018-08-23", "/b")]
    later = messages(spark, [VALUES[0]], start=104)
    landing.land_platform_messages(spark, first.union(later), tmp_dir)
    assert rows(landing.read_landed_platform(spark, tmp_dir), "msg_offset") == [(100,), (101,), (104,)]
    quarantine = spark.read.parquet(os.path.join(tmp_dir, "quarantine"))
    assert rows(quarantine, "msg_offset", "reject_reason") == [
        (102, "not a JSON object"), (103, "non-numeric responseTimeLength")]


def test_copies_are_dropped_before_anything_is_written(spark, tmp_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(landing, "offset_ranges", lambda df: kept.extend(rows(df, "msg_offset", "value")) or offset_ranges(df))
    first = messages(spark, VALUES)
    landing.land_platform_messages(spark, first.union(first), tmp_dir)
    assert kept == [(100, None), (101, None), (102, VALUES[2]), (103, VALUES[3])]


def test_odd_messages_land_as_they_came(spark, tmp_dir):
    # Made-up copies that arrived at two times, a null value, and different messages without an offset.
    first = messages(spark, [*VALUES[:3], None])
    later = first.withColumn("msg_ts", F.expr("msg_ts + INTERVAL 1 HOUR"))
    nameless = messages(spark, VALUES[:3]).withColumn("msg_offset", F.lit(None).cast("bigint"))
    landing.land_platform_messages(spark, first.union(later).union(nameless), tmp_dir)
    assert rows(landing.read_landed_platform(spark, tmp_dir), "msg_offset", "url") == [(None, "/a"), (None, "/b"), (100, "/a"), (101, "/b")]
    quarantine = spark.read.parquet(os.path.join(tmp_dir, "quarantine"))
    assert rows(quarantine, "msg_offset", "value") == [(None, VALUES[2]), (102, VALUES[2]), (102, VALUES[2]), (103, None), (103, None)]


def test_access_landing_rerun_replaces(spark, tmp_dir):
    # Made-up access lines: one good, one noise line.
    text = ['2018-05-15 10:00:01 INFO {"method":"GET","reqUrl":"/1.1/person/12","requestTime":1526378401000,'
            '"srcIP":"10.0.0.1","useTime":10}', 'noise']
    df = lines(spark, text)
    landing.land_access_lines(spark, df, tmp_dir)
    landing.land_access_lines(spark, df, tmp_dir)
    got = landing.read_landed_access(spark, tmp_dir)
    assert rows(got, "line_no", "day", "endpoint") == [(1, "2018-05-15", "GET/1.1/person/{id}")]
    assert rows(landing.read_rejected_access(spark, tmp_dir), "line_no", "value") == [(2, "noise")]


def test_a_late_lower_offset_is_landed(spark, tmp_dir):
    for offset in (100, 105, 103, 40_000, 103, 0, 7):
        landing.land_platform_messages(spark, messages(spark, [VALUES[0]], start=offset), tmp_dir)
    assert rows(landing.read_landed_platform(spark, tmp_dir), "msg_offset") == [(0,), (7,), (100,), (103,), (105,), (40_000,)]


def test_access_files_are_replaced_one_by_one(spark, tmp_dir):
    # Made-up lines of two hosts on the same day; then one file again with fewer lines, none of them good.
    text = ('2018-05-15 10:00:01 INFO {"method":"GET","reqUrl":"/1.1/a","requestTime":1526378401000,'
            '"srcIP":"10.0.0.1","useTime":10}')
    one, two = "/logs/h1/api-access.log.2018-05-15", "/logs/h2/api-access.log.2018-05-15"
    landing.land_access_lines(spark, lines(spark, [text] * 3, one), tmp_dir)
    landing.land_access_lines(spark, lines(spark, [text] * 2, two), tmp_dir)
    assert rows(landing.read_landed_access(spark, tmp_dir), "file_name", "line_no") == [(one, 1), (one, 2), (one, 3), (two, 1), (two, 2)]
    landing.land_access_lines(spark, lines(spark, ["noise"], one), tmp_dir)
    assert rows(landing.read_landed_access(spark, tmp_dir), "file_name", "line_no") == [(two, 1), (two, 2)]
    assert rows(landing.read_rejected_access(spark, tmp_dir), "file_name", "value") == [(one, "noise")]


def test_accepted_plus_rejected_is_the_input(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r["feed"]: r for r in bus.reject_counts(spark, folder).collect()}
    assert counts["platform"]["accepted"] == platform.parse_platform_logs(spark, folder).count()
    assert counts["platform"]["rejected"] == platform.split_malformed(spark, folder).count()
    for r in counts.values():
        assert r["accepted"] + r["rejected"] == r["total"]


def test_backfill_twice_is_the_same_store(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = os.path.join(tmp_dir, "store")
    store.write_store(store.read_metric_store(spark, folder), root)
    store.backfill_store(spark, folder, root, ["2024-03-10"])
    once = rows(store.read_store(spark, root))
    store.backfill_store(spark, folder, root, ["2024-03-10"])
    assert rows(store.read_store(spark, root)) == once
    assert rows(store.backfill_daily_metrics(spark, folder, ["2024-03-10"])) == once


def test_day_clocks(spark):
    msgs = messages(spark, [VALUES[0]])
    logs = parse.parse_platform_logs(msgs, carry=["msg_ts"])
    assert rows(filters.with_day(logs, "event"), "day") == [("2018-08-22",)]
    assert rows(filters.with_day(logs, "arrival", compact=True), "day") == [("20180822",)]
    assert filters.with_day(logs, "wall").first()["day"] is not None


def test_backfill_empties_a_chosen_day_without_messages(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = os.path.join(tmp_dir, "store")
    # Made-up stored rows for a day no message falls on, next to a near-match key of that day.
    old = spark.createDataFrame([("api_log_filter_times_2023-01-01", "/a", "5"),
                                 ("api_log_filter_other_2023-01-01", "/a", "7")], "key STRING, field STRING, value STRING")
    store.write_store(store.read_metric_store(spark, folder).unionByName(old), root)
    store.backfill_store(spark, folder, root, ["2023-01-01", "2024-03-10"])
    got = rows(store.read_store(spark, root))
    assert ("api_log_filter_times_2023-01-01", "/a", "5") not in got
    assert ("api_log_filter_other_2023-01-01", "/a", "7") in got
    assert got == rows(store.backfill_daily_metrics(spark, folder, ["2023-01-01", "2024-03-10"]).unionByName(
        old.where("key LIKE 'api_log_filter_other%'")))
