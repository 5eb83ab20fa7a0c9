"""Tables that change by one commit, ranges of counted offsets, and stores that get only differences."""

import random

import pytest

from apilens.operators.landed import merge_ranges, not_in_ranges, offset_ranges
from apilens.sinks.commits import SlicedTables
from apilens.sinks.kv import HashTable
from apilens.streaming import jobs
from tests.helpers import messages, rows

DAY_ROWS = "day STRING, n INT"


def test_a_change_counts_only_when_committed_and_leaves_other_days_alone(spark, tmp_dir):
    tables = SlicedTables(spark, tmp_dir)
    first = tables.change()
    first.append("report", spark.createDataFrame([("d1", 1), ("d/2", 2), ("d3", 3)], DAY_ROWS), "day")
    assert tables.read("report", DAY_ROWS).count() == 0
    first.commit()
    held = tables.state()["tables"]["report"]
    merge, other = tables.change(), tables.change()
    assert merge.replace("report", spark.createDataFrame([("d/2", 9)], DAY_ROWS), "day", ["d1"]) == ["d/2"]
    merge.commit()
    assert rows(tables.read("report")) == [("d/2", 9), ("d3", 3)]
    assert rows(tables.read("report", slices=["d/2", "none"])) == [("d/2", 9)]
    assert tables.state()["tables"]["report"]["d3"] == held["d3"]
    with pytest.raises(RuntimeError, match="another writer"):
        other.commit()


def test_counted_offsets_are_a_few_ranges(spark):
    rng = random.Random(2)
    order = [*range(70_000)]
    held_back = set(rng.sample(order, 5))
    seen = None
    for start in range(0, 70_000, 35_000):
        batch = [(p, o) for p in (0, 1) for o in order[start:start + 35_000] if o not in held_back]
        batch = spark.createDataFrame(batch + batch[:50], "msg_partition int, msg_offset bigint")
        new = offset_ranges(batch)
        seen = new if seen is None else merge_ranges(seen, new)
    assert seen.count() <= 2 * (len(held_back) + 1)
    every = spark.createDataFrame([(p, o) for p in (0, 1, 2) for o in order[::7] + sorted(held_back)], "msg_partition int, msg_offset bigint")
    left = {tuple(r) for r in not_in_ranges(every, seen).collect()}
    assert left == {(p, o) for p in (0, 1) for o in held_back} | {(2, o) for o in order[::7] + [*held_back]}
    late = spark.createDataFrame([(p, o) for p in (0, 1) for o in held_back], "msg_partition int, msg_offset bigint")
    assert rows(merge_ranges(seen, offset_ranges(late))) == [(0, 0, 69_999), (1, 0, 69_999)]


def test_ranges_take_one_shuffle_of_the_offsets(spark):
    # Made-up offsets: copies, a gap, two without a number, and a partition that has only such.
    made = spark.createDataFrame([(0, 5), (0, 6), (0, 6), (0, 9), (0, None), (0, None), (1, None), (1, None)], "msg_partition int, msg_offset bigint")
    found = offset_ranges(made)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # by block, then the few ranges
    assert rows(found) == [(0, None, None), (0, 5, 6), (0, 9, 9), (1, None, None)]


@pytest.mark.parametrize("step", ["write", "commit", "publish"])
def test_a_crash_at_any_step_counts_nothing_twice(spark, tmp_dir, monkeypatch, step):
    # Made-up messages; the job that goes on has a new checkpoint.
    made = messages(spark, ['{"createTime":1534896001000,"url":"/a","logSource":"openAPI","modular":"m"}'] * 4)
    hashes = HashTable(spark, f"{tmp_dir}/hashes")

    def crash(*_):
        raise RuntimeError("crash")

    with monkeypatch.context() as patch:
        if step == "write":
            patch.setattr("apilens.sinks.commits.Change.replace", crash)
        if step == "commit":
            patch.setattr("apilens.sinks.commits.Change.commit", crash)
        with pytest.raises(RuntimeError, match="crash"):
            jobs.platform_batch(jobs.StreamStore(f"{tmp_dir}/kept"), "old", crash)(made.where("msg_offset < 102"), 0)
    jobs.platform_batch(jobs.StreamStore(f"{tmp_dir}/kept"), "new", hashes.publish)(made, 0)
    kept = jobs.StreamStore(f"{tmp_dir}/kept")
    assert rows(kept.report(spark)) == [("2018-08-22", "/a", 4, 0, 4)]
    assert rows(hashes.read()) == rows(kept.metric_rows(spark))
