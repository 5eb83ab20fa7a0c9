"""Table, hash-store and JDBC sinks: atomic replacement, idempotent batches, values passed as data."""

import os

from apilens.operators import store
from apilens.sinks.kv import publish_hashes
from apilens.sinks.tables import VersionedTable
from tests.hash_store import FolderHashStore
from tests.helpers import rows


def test_versioned_table_replaces_atomically(spark, tmp_dir):
    table = VersionedTable(spark, os.path.join(tmp_dir, "report"))
    assert table.current_version() is None
    table.write(spark.range(3))
    first = table.current_version()
    table.write(table.read().where("id > 0"))
    assert table.current_version() != first
    assert rows(table.read()) == [(1,), (2,)]


def test_publish_hashes_absolute_and_intact(spark, tmp_dir):
    # Made-up store rows: a pipe, a quote and an empty field.
    kv = spark.createDataFrame([("api_log_filter_times_2018-08-22", "/a|b", 3),
                                ("api_log_filter_times_2018-08-22", "/o'b", 1),
                                ("api_log_filter_times_2018-08-22", "", 4)], "key STRING, field STRING, value BIGINT")
    root = os.path.join(tmp_dir, "hashes")
    publish_hashes(kv.repartition(2), FolderHashStore.factory(root), batch_size=1)
    publish_hashes(kv, FolderHashStore.factory(root))
    assert rows(FolderHashStore.read(spark, root)) == rows(kv)
