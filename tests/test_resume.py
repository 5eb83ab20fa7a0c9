"""Restarting after a stop: everything unread counts once, whatever happens in between."""

import pytest

from apilens.plans import bus
from apilens.sinks.tables import VersionedTable
from tests.helpers import messages, rows

# Made-up messages: one endpoint, one module, three in the same minute.
VALUE = '{"createTime":1534896001000,"url":"/a","logSource":"openAPI","modular":"m","responseTimeLength":5}'
DAY = "2018-08-22"
OFFSETS = "offsets:apilog-metrics:"


def store_with(spark, root, metrics, commits):
    table = VersionedTable(spark, root)
    held = spark.createDataFrame([*metrics, *commits], "key string, field string, value bigint")
    table.write(held)
    return table


def test_all_metrics_and_offsets_change_together(spark, tmp_dir):
    calls, peak = f"api_log_filter_times_{DAY}", f"api_log_filter_times_perminute_{DAY}"
    others = [(OFFSETS + "svc-access-log", "0", 77), ("offsets:apilog-legacy:svc-platform-log", "0", 5), (OFFSETS + "svc-platform-log", "9", 4)]
    state = store_with(spark, tmp_dir, [(calls, "/a", 10), (peak, "/a", 2)], [(OFFSETS + "svc-platform-log", "0", 101), *others])
    made = messages(spark, [VALUE] * 4)  # offsets 100 to 103; 100 has been committed
    assert rows(bus.resume_platform_job(spark, made.union(made), state), "endpoint", "calls", "peak_per_minute") == [("/a", 3, 3)]
    expected = sorted([(calls, "/a", 13), (peak, "/a", 3), (f"api_log_filter_usetime_{DAY}", "/a", 15),
                       ("ht:log:module:20180822", "m", 3), (OFFSETS + "svc-platform-log", "0", 104), *others])
    assert rows(state.read()) == expected
    assert bus.resume_platform_job(spark, made, state).count() == 0  # nothing is left to read
    assert rows(state.read()) == expected


@pytest.mark.parametrize("step", ["write", "_commit"])
def test_a_crash_changes_nothing(spark, tmp_dir, monkeypatch, step):
    state = store_with(spark, tmp_dir, [(f"api_log_filter_times_{DAY}", "/a", 1)], [(OFFSETS + "svc-platform-log", "0", 101)])
    made, before = messages(spark, [VALUE] * 3), rows(state.read())

    def crash(*_):
        raise RuntimeError("crash")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, step, crash)
        with pytest.raises(RuntimeError, match="crash"):
            bus.resume_platform_job(spark, made, state)
    assert rows(state.read()) == before
    bus.resume_platform_job(spark, made, state)
    assert (f"api_log_filter_times_{DAY}", "/a", 3) in rows(state.read())
