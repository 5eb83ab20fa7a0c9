"""Plan properties that matter at scale: partial aggregation under skew."""

from apilens.operators import filters, metrics, parse, windows
from apilens.plans import bus
from tests.helpers import MESSAGE_DDL, T0, lines, messages, rows


def _skewed(spark):
    # Made-up messages: one URL holds a third of them, in one minute.
    vals = []
    for i in range(300):
        url = "/1.1/auth/token" if i % 3 == 0 else f"/1.1/person/{i}"
        ts = 1534896000000 + (0 if i % 3 == 0 else i * 1000)
        vals.append('{"createTime":%d,"url":"%s","logSource":"openAPI","responseTimeLength":1}' % (ts, url))
    return messages(spark, vals)


def test_hot_endpoint_is_combined_map_side(spark):
    reqs = filters.conform_platform_requests(parse.parse_platform_logs(_skewed(spark)))
    report = metrics.daily_endpoint_report(reqs)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_max" in plan
    hot = [r for r in rows(report) if r[1] == "/1.1/auth/token"]
    assert hot == [("2018-08-22", "/1.1/auth/token", 100, 100, 100)]


def test_many_copies_of_one_message_count_once(spark):
    # Made-up landing: one message copied 200 times next to 20 single messages.
    hot = '{"createTime":1534896000000,"url":"/hot","logSource":"openAPI"}'
    copies = spark.createDataFrame([("svc-platform-log", 0, 100, None, hot, T0)] * 200, MESSAGE_DDL)
    msgs = copies.union(messages(spark, ['{"createTime":1534896000000,"url":"/c","logSource":"openAPI"}'] * 20,
                                 start=500))
    reqs = filters.conform_platform_requests(parse.parse_platform_logs(msgs))
    assert rows(metrics.daily_calls(reqs)) == [("2018-08-22", "/c", 20), ("2018-08-22", "/hot", 1)]


def scans(df):
    """Parquet scans in the plan that ran, each counted once however often its result is used."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("FileScan parquet")


def test_each_input_is_read_once(spark, tmp_dir):
    # Made-up lines in several files, so that nothing hides a repeated read.
    text = '2018-05-15 10:00:%02d INFO {"method":"GET","reqUrl":"/1.1/a/%d","requestTime":15263496%02d000,"srcIP":"1.2.3.4","useTime":3}'
    made = lines(spark, [text % (i % 60, i, i % 60) for i in range(200)])
    made.repartition(12).write.parquet(f"{tmp_dir}/access_lines.parquet")
    messages(spark, ["{}"] * 30).repartition(12).write.parquet(f"{tmp_dir}/api_messages.parquet")
    assert scans(bus.reject_counts(spark, tmp_dir)) == 2  # messages and lines
    requests = parse.extract_requests(spark.read.parquet(f"{tmp_dir}/access_lines.parquet"))
    reports = windows.offline_reports(requests)
    assert "access_lines" not in "".join(reports.inputFiles())  # all three come from the written counts
    assert "access_lines" not in "".join(windows.preview_reports(reports).inputFiles())
    assert reports.where("report = 'ip_hour'").first()["calls"] == 200
