"""Jobs over the stored tables compared with the reference SQL next to them, and their plan shapes."""

import os

import pytest

from apilens.plans import access, access_sql, bus, bus_sql, platform, platform_sql, store, store_sql
from tests.compare import diff, duck_views

CASES = [
    (platform.daily_endpoint_report, platform_sql.DAILY_ENDPOINT_REPORT_SQL),
    (platform.daily_module_hits, platform_sql.DAILY_MODULE_HITS_SQL),
    (platform.daily_template_report, platform_sql.DAILY_TEMPLATE_REPORT_SQL),
    (platform.template_endpoints, platform_sql.TEMPLATE_ENDPOINTS_SQL),
    (platform.split_malformed, platform_sql.SPLIT_MALFORMED_SQL),
    (platform.late_arrival_matrix, platform_sql.LATE_ARRIVAL_MATRIX_SQL),
    (platform.approx_top_endpoints_per_day, platform_sql.APPROX_TOP_ENDPOINTS_PER_DAY_SQL),
    (access.extract_requests, access_sql.EXTRACT_REQUESTS_SQL),
    (access.offline_log_reports, access_sql.OFFLINE_LOG_REPORTS_SQL),
    (access.order_reports, access_sql.ORDER_REPORTS_SQL),
    (access.preview_reports, access_sql.PREVIEW_REPORTS_SQL),
    (access.approx_hourly_distinct_ips, access_sql.APPROX_HOURLY_DISTINCT_IPS_SQL),
    (store.export_metrics_to_report, store_sql.EXPORT_METRICS_TO_REPORT_SQL),
    (store.backfill_daily_metrics, store_sql.BACKFILL_DAILY_METRICS_SQL),
    (store.add_counter_deltas, store_sql.ADD_COUNTER_DELTAS_SQL),
    (bus.consumer_lag, bus_sql.CONSUMER_LAG_SQL),
    (bus.resume_platform_stream, bus_sql.RESUME_PLATFORM_STREAM_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert diff(job(spark, folder), duck_views(folder), sql) == ""


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_topic(spark, data_dir):
    plan = _plan(platform.daily_calls(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(topic,svc-platform-log)" in plan
    assert "msg_key" not in plan


def test_json_parsed_once_per_message(spark, data_dir):
    plan = _plan(platform.daily_endpoint_report(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("from_json(") == 1


def test_quantiles_are_values_of_the_group_with_bounded_rank(spark, data_dir):
    import math
    folder = os.path.join(data_dir, "sf0.001")
    got = platform.approx_use_time_quantiles(spark, folder).collect()
    values = {}
    for r in platform.platform_requests(spark, folder, ["day", "endpoint", "use_time"]).collect():
        values.setdefault((r.day, r.endpoint), []).append(r.use_time)
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.day, r.endpoint)])
        assert r.p50 <= r.p95 <= r.p99
        for q, v in zip((0.5, 0.95, 0.99), (r.p50, r.p95, r.p99)):
            target, tol = math.ceil(q * len(xs)), max(1, 0.01 * len(xs))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(xs) if x == v)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [platform.daily_endpoint_report, platform.daily_module_hits, platform.template_endpoints,
                                 platform.approx_use_time_quantiles, access.offline_log_reports,
                                 access.parse_access_logs, access.approx_hourly_distinct_ips, store.to_metric_rows,
                                 store.merge_report, bus.consumer_lag, bus.reject_counts],
                         ids=lambda f: f.__name__)
def test_no_python_evaluation_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_busiest_and_preview_limits_run_map_side(spark, data_dir):
    plan = _plan(access.preview_reports(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_access_streams_equal_their_batch_twins(spark, data_dir):
    from apilens.plans import streams
    from tests.helpers import rows
    folder = os.path.join(data_dir, "sf0.001")
    assert rows(streams.socket_line_metrics(spark, folder)) == rows(access.access_daily_report(spark, folder))
    assert rows(streams.stream_access_metrics(spark, folder)) == rows(access.bus_access_daily_report(spark, folder))


def test_access_daily_report_by_brute_force(spark, data_dir):
    """The batch twin recomputed in plain Python from the parsed lines."""
    from collections import Counter, defaultdict

    from tests.helpers import rows
    folder = os.path.join(data_dir, "sf0.001")
    calls, use, minutes = Counter(), Counter(), defaultdict(Counter)
    for r in access.parse_access_logs(spark, folder).collect():
        key = (r["day"], r["endpoint"])
        calls[key] += 1
        use[key] += r["use_time"]
        minutes[key][int(r["request_ts"].timestamp() // 60)] += 1
    want = sorted((d, e, calls[(d, e)], use[(d, e)], max(minutes[(d, e)].values())) for d, e in calls)
    assert rows(access.access_daily_report(spark, folder)) == want
