"""Failure, tenant, traffic and audit reports on made-up rows with stated results."""

import datetime as dt
import random

from apilens.operators import usage
from tests.helpers import rows


def test_daily_failures(spark):
    made = [("d1", "GET", "/a/b/1", 0, "late"), ("d1", "GET", "/a/b/2", 0, "busy"), ("d1", "GET", "/a/b/3", 0, ""),
            ("d1", "GET", "/a/b/4", 1, "late"), ("d1", "GET", "/a/b/4", None, "late"), ("d1", "GET", "abc", 0, "x"),
            ("d1", "PUT", "/a/c", 0, None), ("d2", "GET", "/a/b/1", 1, None)]
    requests = spark.createDataFrame(made, "day string, method string, endpoint string, success int, failure_desc string")
    assert rows(usage.daily_failures(requests)) == [("d1", "GET/a/b/{id}", 5, 3, 0.6, "busy", 1), ("d1", "PUT/a/c", 1, 1, 1.0, None, 0)]


def test_tenant_usage(spark):
    made = [("d1", "t", "o1", 0, 5), ("d1", "t", "o1", 1, 6), ("d1", "t", "O1", None, 7), ("d1", "t", None, 1, 0), ("d1", None, "o1", 0, 1),
            ("d1", "", "o1", 1, 2)]
    requests = spark.createDataFrame(made, "day string, tenant_id string, operator_id string, success int, use_time bigint")
    assert rows(usage.tenant_usage(requests)) == [("d1", None, 1, 1, 1, 1), ("d1", "", 1, 0, 2, 1), ("d1", "t", 4, 1, 18, 2)]


def test_traffic_shift(spark):
    start = dt.datetime(2024, 3, 4, 10, 30, tzinfo=dt.timezone.utc)
    made = [(start, "/a")] * 7 + [(start + dt.timedelta(days=1), "/a")] * 2 + [(start + dt.timedelta(days=2), "/b")]
    found = usage.traffic_shift(spark.createDataFrame(made, "request_ts timestamp, endpoint string"))
    day = {(r["window_start"].day, r["endpoint"]): (r["calls"], round(r["usual_calls"], 6), round(r["change"], 6)) for r in found.collect()}
    assert day == {(4, "/a"): (7, 0.0, 7.0), (5, "/a"): (2, 1.0, 1.0), (6, "/a"): (0, round(9 / 7, 6), round(-9 / 7, 6)), (6, "/b"): (1, 0.0, 1.0)}


def test_retry_impact(spark):
    at = dt.datetime(2024, 3, 4, 10, 30, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(minutes=1)
    made = [("d1", "/a", at, 5, "r1")] * 3 + [("d1", "/a", at, 5, "r2"), ("d1", "/a", later, 7, "r3"), ("d1", "/a", later, 7, "r4"),
                                             ("d1", "/a", later, 7, "r5"), ("d1", "/b", at, 1, "r6")]
    requests = spark.createDataFrame(made, "day string, endpoint string, request_ts timestamp, use_time bigint, request string")
    assert rows(usage.retry_impact(requests)) == [("d1", "/a", 7, 2, 41, 31, 4, 3)]


def test_recovery_times_equal_a_walk_through_the_calls(spark):
    rng, start = random.Random(8), dt.datetime(2024, 3, 4, 22, tzinfo=dt.timezone.utc)
    made = [("GET", f"/a/{'bc'[i % 2]}", start + dt.timedelta(minutes=rng.randrange(0, 400, 4)), rng.choice([0, 0, 1, None]), rng.choice(["t", "u", None]))
            for i in range(300)] + [("GET", "abc", start, 0, "t")]
    expected = []
    for url in ("/a/b", "/a/c"):
        spell = []
        for _, _, at, success, tenant in sorted((c for c in made if c[1] == url and c[3] is not None), key=lambda c: (c[2], c[3])) + [(0, 0, None, 1, 0)]:
            if success == 0:
                spell.append((at, tenant))
            elif spell:
                first = spell[0][0]
                expected.append(("GET" + url, first, at, at and int((at - first).total_seconds() * 1000), len(spell), len({t for _, t in spell} - {None})))
                spell = []
    requests = spark.createDataFrame(made, "method string, endpoint string, request_ts timestamp, success int, tenant_id string")
    got = [(r[0], *(t and t.astimezone(dt.timezone.utc) for t in r[1:3]), *r[3:]) for r in usage.recovery_times(requests).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_messages_stand_with_the_request_before_them(spark, monkeypatch):
    # Made-up log lines.
    def request(path):
        return '2018-05-15 10:00:01 INFO {"method":"GET","reqUrl":"/1.1/%s","requestTime":1526378401000,"useTime":4}' % path

    files = {"f1": ["WARN early", "", request("a"), request("b"), "java.lang.Error", " \t", "  at x", request("c"), " ", request("d")],
             "f2": ["only", "trace"]}
    lines = spark.createDataFrame([(f, n, v) for f, values in files.items() for n, v in enumerate(values, 1)],
                                  "file_name string, line_no bigint, value string")
    for together in (100_000, 3, 1):
        monkeypatch.setattr(usage, "LINES_TOGETHER", together)
        assert rows(usage.messages_in_context(lines).drop("request_ts")) == [
            ("f1", 1, 1, "WARN early", None, None), ("f1", 5, 7, "java.lang.Error\n  at x", 4, "GET/1.1/b"), ("f2", 1, 2, "only\ntrace", None, None)]


def test_audit_store(spark):
    times, module = "api_log_filter_times_2024-03-05", "ht:log:module:20240305"
    kv = spark.createDataFrame([(times, "/same", "007"), (times, "/off", "8"), (times, "/gone", "1"), (module, "m", "x"), (module, "n", "+3"),
                                ("lock", "/a", "1"), (times + "_bak", "/a", "1"), (times, "/huge", "9" * 30)], "key string, field string, value string")
    recount = spark.createDataFrame([(times, "/same", 7), (times, "/off", 9), (times, "/new", 2), (module, "m", 1)],
                                    "key string, field string, value bigint")
    assert rows(usage.audit_store(kv, recount)) == [
        (times, "/gone", "extra", 1, None), (times, "/huge", "unreadable", None, None), (times, "/new", "missing", None, 2),
        (times, "/off", "different", 8, 9), (module, "m", "unreadable", None, 1), (module, "n", "unreadable", None, None)]
