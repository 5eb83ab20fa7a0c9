"""Metric-store layout, report pivot and merge, counter merges, over rows built here."""

from apilens.operators import store
from tests.helpers import rows

KV = [("api_log_filter_times_2018-08-22", "/a", "3"),
      ("api_log_filter_times_perminute_2018-08-22", "/a", "2"),
      ("api_log_filter_usetime_2018-08-22", "/o'b", "7"),
      ("api_log_filter_other_2018-08-22", "/a", "9"),
      ("api_log_filter_times_2018-8-22", "/a", "9"),
      ("api_log_filter_times_2018-08-22_bak", "/a", "9"),
      ("API_LOG_FILTER_times_2018-08-22", "/a", "9"),
      ("api_log_filter_lock", "owner", "host-1"),
      ("api_log_filter_usetime_2018-08-22", "", "-4"),
      ("ht:log:module:20180822", "user", "2")]


def _kv(spark):
    return spark.createDataFrame(KV, "key STRING, field STRING, value STRING")


def test_from_metric_rows_whole_key_match(spark):
    got = rows(store.from_metric_rows(_kv(spark)))
    assert got == [("calls", "2018-08-22", "/a", 3), ("peak_per_minute", "2018-08-22", "/a", 2),
                   ("total_use_time", "2018-08-22", "", -4), ("total_use_time", "2018-08-22", "/o'b", 7)]


def test_pivot_leaves_missing_unset(spark):
    got = rows(store.daily_report_pivot(store.from_metric_rows(_kv(spark))))
    assert got == [("2018-08-22", "", None, -4, None), ("2018-08-22", "/a", 3, None, 2),
                   ("2018-08-22", "/o'b", None, 7, None)]


def test_merge_report(spark):
    existing = spark.createDataFrame(
        [("2018-08-22", "/a", 9, 50, 4), ("2018-08-22", "/c", 1, 1, 1), ("2018-08-22", "/a", 8, None, None)],
        "report_date STRING, requrl STRING, times BIGINT, usetime BIGINT, times_perminute BIGINT")
    incoming = store.daily_report_pivot(store.from_metric_rows(_kv(spark)))
    merged = store.merge_report(existing, incoming)
    want = [("2018-08-22", "", None, -4, None), ("2018-08-22", "/a", 3, None, 2), ("2018-08-22", "/a", 3, 50, 2),
            ("2018-08-22", "/c", 1, 1, 1), ("2018-08-22", "/o'b", None, 7, None)]
    assert rows(merged) == want
    assert rows(store.merge_report(merged, incoming)) == want


def test_round_trip_through_the_store_layout(spark):
    report = spark.createDataFrame([("2018-08-22", "/a|b", 3, 7, 2), ("2018-08-23", "", 1, 0, 1)],
                                   "day STRING, endpoint STRING, calls BIGINT, total_use_time BIGINT, "
                                   "peak_per_minute BIGINT")
    hits = spark.createDataFrame([("2018-08-22", "user", 5)], "day STRING, module STRING, hits BIGINT")
    kv = store.to_metric_rows(report, hits)
    assert ("ht:log:module:20180822", "user", 5) in rows(kv)
    back = store.daily_report_pivot(store.from_metric_rows(kv.selectExpr("key", "field", "CAST(value AS STRING) AS value")))
    assert rows(back) == rows(report)


def test_add_and_keep_max(spark):
    stored = spark.createDataFrame([("k", "f", 3), ("k", "g", 1)], "key STRING, field STRING, value BIGINT")
    new = spark.createDataFrame([("k", "f", 2), ("k", "h", 4)], "key STRING, field STRING, value BIGINT")
    assert rows(store.add_counters(stored, new)) == [("k", "f", 5), ("k", "g", 1), ("k", "h", 4)]
    assert rows(store.keep_max(stored, new)) == [("k", "f", 3), ("k", "g", 1), ("k", "h", 4)]
    assert rows(store.keep_max(store.keep_max(stored, new), new)) == rows(store.keep_max(stored, new))
    assert rows(store.add_counters(stored, new.limit(0))) == rows(stored)


def test_scan_metric_keys_prefix(spark):
    got = rows(store.scan_metric_keys(_kv(spark)), "key")
    assert len(got) == 8 and all(k.startswith("api_log_filter") for k, in got)
