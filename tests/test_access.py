"""Access-log parsers and the offline window reports over lines built here."""

import datetime as dt

from apilens.operators import metrics, parse, windows
from tests.helpers import lines, rows

# Made-up access-log lines: ids, a hyphenated path, trailing slash, a query
# string, a root URL, an IPv6 client and a noise line.
SAMPLE = [
    '2018-05-15 10:00:01 INFO {"allowed":"true","date":"2018-05-15","method":"GET","reqUrl":"/1.1/person/12",'
    '"requestTime":1526378401000,"responseTime":1526378401010,"srcIP":"10.0.0.1","srcPort":5001,"useTime":10}',
    '2018-05-15 10:00:30 INFO {"method":"GET","reqUrl":"/1.1/person/34","requestTime":1526378430000,'
    '"srcIP":"10.0.0.1","useTime":20}',
    '2018-05-15 10:01:00 INFO {"method":"POST","reqUrl":"/1.1/device-list","requestTime":1526378460000,'
    '"srcIP":"10.0.0.2","useTime":30}',
    '2018-05-15 10:59:59 INFO {"method":"POST","reqUrl":"/1.1/device/","requestTime":1526381999999,'
    '"srcIP":"10.0.0.1","useTime":40}',
    '2018-05-15 11:00:00 INFO {"method":"GET","reqUrl":"/1.1/person?id=7","requestTime":1526382000000,'
    '"srcIP":"10.0.0.2","useTime":50}',
    '2018-05-15 11:00:01 INFO {"method":"GET","reqUrl":"/","requestTime":1526382001000,"srcIP":"10.0.0.2",'
    '"useTime":1}',
    '2018-05-15 11:00:02 INFO {"method":"GET","reqUrl":"/1.1/person","requestTime":1526382002000,"srcIP":"::1",'
    '"useTime":1}',
    '2018-05-15 11:00:03 WARN connection reset',
]


def utc(h, m):
    return dt.datetime(2018, 5, 15, h, m)


def _offline(spark):
    return parse.extract_requests(lines(spark, SAMPLE))


def _naive(rs):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r) for r in rs]


def test_extraction_rejects(spark):
    got = rows(_offline(spark), "line_no", "endpoint", "path")
    assert got == [(1, "GET/1.1/person/{id}", "/1.1/person/12"), (2, "GET/1.1/person/{id}", "/1.1/person/34"),
                   (3, "POST/1.1/device", "/1.1/device"), (4, "POST/1.1/device", "/1.1/device/"),
                   (5, "GET/1.1/person", "/1.1/person")]


def test_busiest_per_hour_keeps_ties(spark):
    got = _naive(rows(windows.busiest_endpoint_per_hour(_offline(spark)), "window_start", "endpoint", "calls"))
    assert got == [(utc(10, 0), "GET/1.1/person/{id}", 2), (utc(10, 0), "POST/1.1/device", 2),
                   (utc(11, 0), "GET/1.1/person", 1)]


def test_hourly_ip_counts(spark):
    got = _naive(rows(windows.hourly_ip_counts(_offline(spark)), "window_start", "ip", "calls"))
    assert got == [(utc(10, 0), "10.0.0.1", 3), (utc(10, 0), "10.0.0.2", 1), (utc(11, 0), "10.0.0.2", 1)]


def test_busiest_per_minute_and_window_edges(spark):
    got = _naive(rows(windows.busiest_endpoint_per_minute(_offline(spark)), "window_start", "window_end",
                      "endpoint", "calls"))
    assert got == [(utc(10, 0), utc(10, 1), "GET/1.1/person/{id}", 2), (utc(10, 1), utc(10, 2), "POST/1.1/device", 1),
                   (utc(10, 59), utc(11, 0), "POST/1.1/device", 1), (utc(11, 0), utc(11, 1), "GET/1.1/person", 1)]


def test_stacked_reports_equal_separate_ones(spark):
    reqs = _offline(spark)
    stacked = windows.offline_reports(reqs)
    assert sorted(rows(stacked.where("report = 'busiest_minute'"), "window_start", "name", "calls")) == \
        sorted(rows(windows.busiest_endpoint_per_minute(reqs), "window_start", "endpoint", "calls"))
    assert stacked.where("report = 'ip_hour'").count() == 3


def test_window_max_equals_busiest_calls(spark):
    reqs = _offline(spark)
    mx = {r["window_start"]: r["max_calls"] for r in windows.window_max_count(windows.hourly_endpoint_counts(reqs))
          .collect()}
    for r in windows.busiest_endpoint_per_hour(reqs).collect():
        assert r["calls"] == mx[r["window_start"]]


def test_order_positions_are_dense_and_repeatable(spark):
    reports = windows.offline_reports(_offline(spark))
    a = rows(windows.order_reports(reports, partitions=3), "report", "position", "name")
    b = rows(windows.order_reports(reports.repartition(5), partitions=2), "report", "position", "name")
    assert a == b
    for rep in ("busiest_hour", "ip_hour", "busiest_minute"):
        pos = [p for r, p, _ in a if r == rep]
        assert pos == list(range(1, len(pos) + 1))
    prev = rows(windows.preview_reports(reports, n=2), "report", "position", "name")
    assert prev == [r for r in a if r[1] <= 2]


def test_legacy_parser_differences(spark):
    got = {r["line_no"]: r for r in parse.parse_access_logs(lines(spark, SAMPLE)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7]
    assert got[3]["endpoint"] == "POST/1.1/device-list"
    assert got[5]["endpoint"] == "GET/1.1/{id}"
    assert got[7]["ip"] == "::1" and got[1]["day"] == "2018-05-15"


def test_legacy_parser_leniency(spark):
    # Made-up lines: trailing text, quoted numbers, missing use time, null method, truncated object.
    texts = ['2018-05-16 00:00:01 INFO {"method":"GET","reqUrl":"/a/1","requestTime":"1526428800000"} trailing',
             '2018-05-15 23:59:59 INFO {"reqUrl":"/a","requestTime":1526428800000,"useTime":"7"}',
             '2018-05-15 INFO {"method":"GET","reqUrl":"/a","useTime":3}',
             '2018-05-15 INFO {"method":"GET","reqUrl":"/a","requestTime":1526428800000,"useTime":"x"}',
             '2018-05-15 INFO {"method":"GET","reqUrl":"/a","requestTime":15264',
             '   ']
    got = rows(parse.parse_access_logs(lines(spark, texts)), "line_no", "day", "endpoint", "use_time")
    assert got == [(1, "2018-05-16", "GET/a/{id}", 0), (2, "2018-05-15", "null/a", 7)]
    report = rows(metrics.daily_endpoint_report(parse.parse_access_logs(lines(spark, texts))))
    assert report == [("2018-05-15", "null/a", 1, 7, 1), ("2018-05-16", "GET/a/{id}", 1, 0, 1)]


def test_extract_any_field_order_and_strict_shapes(spark):
    # Made-up lines: fields out of order, spaces after colons, quoted numbers, lower-case method.
    texts = ['x {"useTime":5,"srcIP":"1.2.3.4","requestTime":1526428800000,"reqUrl":"/v1/a-b","method":"PUT"}',
             'x {"method": "GET","reqUrl":"/a","requestTime":1526428800000,"srcIP":"1.2.3.4","useTime":1}',
             'x {"method":"GET","reqUrl":"/a","requestTime":"1526428800000","srcIP":"1.2.3.4","useTime":1}',
             'x {"method":"get","reqUrl":"/a","requestTime":1526428800000,"srcIP":"1.2.3.4","useTime":1}',
             'x {"method":"GET","reqUrl":"/a","requestTime":1526428800000,"srcIP":"1.2.3.4, 5.6.7.8","useTime":1}']
    got = rows(parse.extract_requests(lines(spark, texts)), "line_no", "method", "path", "endpoint")
    assert got == [(1, "PUT", "/v1/a", "PUT/v1/a")]
