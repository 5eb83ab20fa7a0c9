"""Inputs that once slipped through or stopped a job: each has a stated outcome."""

import pytest
from pyspark.sql import functions as F

from apilens.functions.clock import MAX_EPOCH_MS
from apilens.functions.endpoints import template_endpoint
from apilens.functions.jsonnum import whole_sum
from apilens.operators import metrics, parse, store, windows
from tests.helpers import lines, messages, rows

GOOD = '{"createTime":1534896001000,"url":"/a","logSource":"openAPI"}'


@pytest.mark.parametrize("value", [
    GOOD + GOOD, GOOD + " garbage", GOOD + "}", GOOD + "," + GOOD, GOOD + " {", f"[{GOOD}]",
    '{"createTime":"1534896001000\\n"}', '{"createTime":-9223372036854775808}', '{"createTime":9223372036854775807}',
])
def test_rejected(spark, value):
    made = messages(spark, [value, GOOD])
    assert parse.parse_platform_logs(made).count() == 1
    assert [r["value"] for r in parse.split_malformed(made).collect()] == [value]


@pytest.mark.parametrize("value", [
    GOOD + "  \n", '{"createTime":1534896001000,"extra":{"a":{"b":[1]}}}', '{"createTime":1534896001000,"url":"/a} b{c}"}',
    '{"createTime":%d}' % MAX_EPOCH_MS])
def test_accepted(spark, value):
    assert parse.parse_platform_logs(messages(spark, [value])).count() == 1


def test_window_at_the_end_of_time(spark):
    text = '2018-05-15 10:00:00 INFO {{"method":"GET","reqUrl":"/1.1/a","requestTime":{},"srcIP":"1.2.3.4","useTime":1}}'
    made = lines(spark, [text.format(ms) for ms in (9223372036854775, MAX_EPOCH_MS, 1526349600000)])
    assert windows.hourly_endpoint_counts(parse.extract_requests(made)).count() == 2


def test_sums_stop_at_the_largest_number(spark):
    big, small = (1 << 63) - 1, -(1 << 63)
    rows_ = [("a", big), ("a", 1), ("b", small), ("b", -5), ("c", -7), ("c", 3), ("c", None), ("d", big), ("d", small), ("e", None)]
    found = spark.createDataFrame(rows_, "k string, v bigint").groupBy("k").agg(whole_sum("v").alias("v"))
    assert dict(rows(found)) == {"a": big, "b": small, "c": -4, "d": -1, "e": None}
    requests = spark.createDataFrame([("d", "/a", big), ("d", "/a", 5)], "day string, endpoint string, use_time bigint")
    assert rows(metrics.daily_use_time(requests)) == [("d", "/a", big)]


def test_a_final_newline_is_part_of_the_text(spark):
    keys = ["api_log_filter_times_2024-03-05", "api_log_filter_times_2024-03-05\n"]
    kv = spark.createDataFrame([(k, "/a", "1") for k in keys], "key string, field string, value string")
    assert rows(store.from_metric_rows(kv)) == [("calls", "2024-03-05", "/a", 1)]
    assert [r[0] for r in kv.select(store.metric_day()).collect()] == ["2024-03-05", "other"]
    urls = spark.createDataFrame([("/a/b/\n",), ("/a/b//",)], "url string")
    assert [r[0] for r in urls.select(template_endpoint(F.lit("GET"), "url")).collect()] == ["GET/a/b/\n", "GET/a/b"]
