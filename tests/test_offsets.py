"""Resume positions and consumer lag over offsets built here."""

from apilens.operators import offsets
from tests.helpers import rows


def _positions(spark):
    data = [("t", 0, o) for o in range(10, 20)] + [("t", 0, 15)] + [("t", 1, o) for o in range(5, 8)] + \
           [("t", 2, o) for o in range(0, 4)]
    return spark.createDataFrame(data, "topic STRING, msg_partition INT, msg_offset BIGINT")


def _commits(spark):
    data = [("g", "t", 0, 12, None), ("g", "t", 1, 2, None), ("g", "t", 2, -1, None), ("h", "t", 0, 20, None)]
    return spark.createDataFrame(data, "group_id STRING, topic STRING, msg_partition INT, committed_offset BIGINT, "
                                       "commit_ts TIMESTAMP")


def test_resume_start_offsets_each_partition_alone(spark):
    got = rows(offsets.resume_start_offsets(_positions(spark), _commits(spark), "g"))
    assert got == [("t", 0, 12, 20, "committed"), ("t", 1, 5, 8, "expired"), ("t", 2, 0, 4, "new")]
    got_h = rows(offsets.resume_start_offsets(_positions(spark), _commits(spark), "h"))
    assert got_h == [("t", 0, 20, 20, "committed"), ("t", 1, 5, 8, "new"), ("t", 2, 0, 4, "new")]


def test_consumer_lag(spark):
    got = rows(offsets.consumer_lag(_positions(spark), _commits(spark)))
    assert got == [("g", "t", 0, 12, 10, 20, 12, 8, 0), ("g", "t", 1, 2, 5, 8, 5, 3, 3),
                   ("g", "t", 2, -1, 0, 4, 0, 4, 0), ("h", "t", 0, 20, 10, 20, 20, 0, 0)]


def test_unread_messages(spark):
    starts = offsets.resume_start_offsets(_positions(spark), _commits(spark), "g")
    unread = offsets.unread_messages(_positions(spark).distinct(), starts)
    assert unread.count() == 8 + 3 + 4
