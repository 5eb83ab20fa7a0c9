"""Platform-log parsing and the daily metrics over small rows built here."""


from apilens.operators import filters, metrics, parse
from tests.helpers import messages, rows

# Made-up platform messages: a minute boundary, a quoted number, a missing
# duration, an unknown field, a wrong-case source, a late record, broken JSON.
SAMPLE = [
    '{"tenantId":"t1","operatorId":"o1","ip":"10.0.0.1","url":"/1.1/person/1","createTime":1534896001000,'
    '"logSource":"openAPI","modular":"user","moduleFunction":"lookup","operateType":"read","referer":"",'
    '"success":1,"failureDesc":null,"queryString":"","responseTimeLength":10,"requestMethod":"GET"}',
    '{"url":"/1.1/person/1","createTime":1534896059999,"logSource":"openAPI","modular":"user","success":0,'
    '"responseTimeLength":20,"requestMethod":"POST"}',
    '{"url":"/1.1/person/1","createTime":1534896060000,"logSource":"openAPI","modular":"","responseTimeLength":"30"}',
    '{"url":"/1.1/person/2","createTime":1534896061000,"logSource":"openAPI","modular":"null","extra":true}',
    '{"url":"/1.1/person/1","createTime":1534896062000,"logSource":"openapi","modular":"NULL","responseTimeLength":99}',
    '{"url":"/1.1/person/1","createTime":1534895999999,"logSource":"openAPI","modular":null,"responseTimeLength":5}',
    '{"url":"/1.1/person/1","createTime":',
]


def _requests(logs):
    return filters.conform_platform_requests(logs)


def test_daily_report_golden(spark):
    logs = parse.parse_platform_logs(messages(spark, SAMPLE))
    report = metrics.daily_endpoint_report(_requests(logs))
    assert rows(report) == [
        ("2018-08-21", "/1.1/person/1", 1, 5, 1),
        ("2018-08-22", "/1.1/person/1", 3, 60, 2),
        ("2018-08-22", "/1.1/person/2", 1, 0, 1),
    ]


def test_module_hits_golden(spark):
    logs = parse.parse_platform_logs(messages(spark, SAMPLE))
    assert rows(metrics.daily_module_hits(logs)) == [("2018-08-22", "NULL", 1), ("2018-08-22", "user", 2)]


def test_rejects_and_accepted_add_up(spark):
    msgs = messages(spark, SAMPLE)
    good = parse.parse_platform_logs(msgs).count()
    bad = parse.split_malformed(msgs)
    assert good == 6 and bad.count() == 1
    assert bad.first()["value"].startswith('{"url"')


# Made-up messages covering each number shape.
EDGE = [
    ('{"createTime":"1534896001000","responseTimeLength":12.7,"url":"/a"}', (1534896001000, 12)),
    ('{"createTime":1534896001000,"responseTimeLength":-12.7,"url":"/a"}', (1534896001000, -12)),
    ('{"createTime":1534896001000,"responseTimeLength":"15","url":"/a"}', (1534896001000, 15)),
    ('{"createTime":1534896001000,"responseTimeLength":null,"url":"/a"}', (1534896001000, 0)),
    ('{"createTime":0,"url":"/a"}', (0, 0)),
    ('{"createTime":1534896001,"url":"/a"}', (1534896001, 0)),
    ('  {"createTime": 1534896001000 , "url": "/a", "extra": {"n": [1, {"q": 2}]}}', (1534896001000, 0)),
    ('{"createTime":1534896001000,"responseTimeLength":"x","url":"/a"}', None),
    ('{"createTime":"15348x","url":"/a"}', None),
    ('{"createTime":"-5","url":"/a"}', None),
    ('{"createTime":12.5,"url":"/a"}', None),
    ('{"createTime":null,"url":"/a"}', None),
    ('{"url":"/a"}', None),
    ('[]', None),
    ('', None),
    (None, None),
    ('not json', None),
    ('{"createTime":1534896001000,"url":"/a"', None),
]


def test_number_shapes(spark):
    msgs = messages(spark, [v for v, _ in EDGE])
    got = {r["msg_offset"]: r for r in parse.parse_platform_logs(msgs).collect()}
    for i, (_, want) in enumerate(EDGE):
        r = got.get(100 + i)
        if want is None:
            assert r is None, EDGE[i]
        else:
            ms = int(r["event_ts"].timestamp() * 1000 + 0.5) if r["event_ts"].timestamp() >= 0 else None
            assert (ms, r["duration"]) == want, EDGE[i]


def test_success_and_strings_unchanged(spark):
    msgs = messages(spark, ['{"createTime":1,"success":"1","modular":" User ","url":" /A?b=1 "}',
                            '{"createTime":1,"success":"yes","ip":123}'])
    got = rows(parse.parse_platform_logs(msgs), "msg_offset", "success", "module", "url", "ip")
    assert got == [(100, 1, " User ", " /A?b=1 ", None), (101, None, None, None, "123")]


def test_repeated_landing_counts_once_retry_counts_again(spark):
    v = SAMPLE[0]
    msgs = messages(spark, [v, v]).union(messages(spark, [v], start=100))  # offset 100 landed twice
    logs = parse.parse_platform_logs(msgs)
    assert logs.count() == 2
    assert rows(metrics.daily_calls(_requests(logs)), "calls") == [(2,)]


def test_filters_are_exact(spark):
    vals = ['{"createTime":1,"logSource":"%s","modular":%s,"url":"/a"}' % (s, m)
            for s, m in [("openAPI", '"x"'), ("openapi", '" "'), ("openAPI ", '"NULL"'), ("OpenAPI", '""'),
                         ("openAPI", '"null"'), ("openAPI", "null")]]
    logs = parse.parse_platform_logs(messages(spark, vals))
    assert filters.filter_open_api(logs).count() == 3
    assert rows(filters.filter_named_modules(logs), "module") == [(" ",), ("NULL",), ("x",)]
    assert filters.filter_open_api(filters.filter_open_api(logs)).count() == 3


def test_conform_drops_null_and_empty_urls(spark):
    vals = ['{"createTime":1,"logSource":"openAPI","url":%s}' % u for u in ['null', '""', '" "', '"/a"']]
    reqs = _requests(parse.parse_platform_logs(messages(spark, vals)))
    assert rows(reqs, "endpoint") == [(" ",), ("/a",)]


def test_days_are_utc_whatever_the_session_zone(spark):
    msgs = messages(spark, ['{"createTime":1534895999999,"url":"/a","logSource":"openAPI"}'])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        days = rows(filters.assign_report_day(parse.parse_platform_logs(msgs, columns=["event_ts"], carry=["msg_ts"])),
                    "event_day", "module_day")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [("2018-08-21", "20180821")]


def test_peak_is_within_calls_and_independent_of_partitioning(spark):
    vals = ['{"createTime":%d,"url":"/u%d","logSource":"openAPI"}' % (1534896000000 + i * 7000, i % 3)
            for i in range(200)]
    reqs = _requests(parse.parse_platform_logs(messages(spark, vals)))
    a = rows(metrics.daily_endpoint_report(reqs))
    b = rows(metrics.daily_endpoint_report(reqs.repartition(7)))
    assert a == b
    assert all(1 <= peak <= calls for _, _, calls, _, peak in a)


def test_no_python_in_parse_or_aggregate_plans(spark):
    reqs = _requests(parse.parse_platform_logs(messages(spark, SAMPLE)))
    plan = metrics.daily_endpoint_report(reqs)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
