"""Publishing metrics to a key-value store as hashes, from the executors.

Each partition opens one client, sends ``HSET key field value`` and ``HDEL key
field`` commands in pipelined batches and closes the client; any store error raises and fails
the task, so Spark retries it and the batch is never silently lost.  Values
are absolute, not increments, so a retried task or a replayed micro-batch
writes the same contents again.

The client comes from a factory called on the executor (clients are not
serialisable).  ``redis_client_factory`` wraps the ``redis`` package when it
is installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from .commits import LatestRows


class HashClient:
    """What the publisher needs from a store: pipelined HSET and HDEL, and close."""

    def hset_many(self, items: list[tuple[str, str, int]]) -> None:
        raise NotImplementedError

    def hdel_many(self, items: list[tuple[str, str]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def publish_hashes(kv: DataFrame, client_factory: Callable[[], HashClient], batch_size: int = 1000) -> None:
    """Set every (key, field) to its value, and delete those whose value is null, one pipelined client per partition."""

    def write_partition(rows: Iterable) -> None:
        client, rows = client_factory(), iter(rows)
        try:
            while batch := list(islice(rows, batch_size)):
                if new := [(r["key"], r["field"], int(r["value"])) for r in batch if r["value"] is not None]:
                    client.hset_many(new)
                if gone := [(r["key"], r["field"]) for r in batch if r["value"] is None]:
                    client.hdel_many(gone)
        finally:
            client.close()

    # Ship the code of this module and of the client with the closure, so executors need no installed copy.
    from pyspark import cloudpickle
    for module in {__name__, getattr(client_factory, "__module__", __name__)} - {"__main__"}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    kv.select("key", "field", "value").foreachPartition(write_partition)


def hash_publisher(client_factory: Callable[[], HashClient]) -> Callable[[DataFrame], None]:
    """What a streaming job calls with its changed values to send them to a key-value store."""
    return lambda changes: publish_hashes(changes, client_factory)


class HashTable(LatestRows):
    """A store of hashes kept as a table that Spark writes and reads, for use without a server."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "key STRING, field STRING, value BIGINT", ["key", "field"])

    def publish(self, changes: DataFrame) -> None:
        """Set every (key, field) to its value, and delete those whose value is null."""
        self.put(changes.select("key", "field", "value"))

    def read(self) -> DataFrame:
        """One row per (key, field) that is set."""
        return super().read().where("value is not null")


def redis_client_factory(host: str, port: int = 6379, password: str | None = None,
                         db: int = 0) -> Callable[[], HashClient]:
    """Factory of pipelined Redis clients; needs the ``redis`` package on the executors."""

    class RedisHashClient(HashClient):
        def __init__(self):
            import redis
            self.conn = redis.Redis(host=host, port=port, password=password, db=db)

        def hset_many(self, items):
            pipe = self.conn.pipeline(transaction=False)
            for key, field, value in items:
                pipe.hset(key, field, value)
            pipe.execute(raise_on_error=True)

        def hdel_many(self, items):
            pipe = self.conn.pipeline(transaction=False)
            for key, field in items:
                pipe.hdel(key, field)
            pipe.execute(raise_on_error=True)

        def close(self):
            self.conn.close()

    return RedisHashClient
