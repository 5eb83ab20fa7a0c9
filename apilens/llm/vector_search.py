"""Exact search for the highest inner products, with candidates ruled out by their distances to pivots.

For vectors q and x, the product is (|q|^2 + |x|^2 - |q - x|^2) / 2, and for
any pivot p, |q - x| is at least ||q - p| - |x - p||.  A table of distances to
many pivots thus bounds each product from above without looking at the vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .runtime import ship_library, stored

#: Vectors in a block of candidates and in a block of queries.
BLOCK, QUERY_BLOCK = 4096, 4096
#: Candidates looked at between two tests of the bound.
STEP = 256


def scaled(vectors: DataFrame, is_query: Column, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, asks) with every component as floor(scale * x); vectors with a null or non-finite component are left out."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))


def choose_pivots(vectors: DataFrame, count: int, sample: int = 2000) -> list[np.ndarray]:
    """Per vector length, ``count`` vectors far from each other, from ``sample`` rows chosen by hash."""
    by_length: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(sample).collect():
        by_length.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = []
    for group in by_length.values():
        points = np.array(group, float)
        chosen, away = [0], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < min(count, len(points)):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
        pivots.append(points[chosen])
    return pivots


def distances(points: np.ndarray, pivots: list[np.ndarray]) -> np.ndarray:
    """Distances of the points to the pivots of their length; one column of zeros if there are none."""
    own = next((p for p in pivots if p.shape[1] == points.shape[1]), None)
    if own is None:
        return np.zeros((len(points), 1))
    return np.stack([np.linalg.norm(points - p, axis=1) for p in own], axis=1)


def best_products(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, products) of each query's ``k`` highest products among the candidates, ties to smaller ids.

    Both are (ids, vectors, distances to pivots).  Candidates are looked at
    from the highest bound down, until the next bound is below the ``k``-th
    best product so far: no candidate after it can be among the best.
    """
    ids, vectors, far = candidates
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    exact = max(np.abs(vectors).max(), np.abs(queries[1]).max()) ** 2 * vectors.shape[1] < 2**53
    points = vectors.astype(float) if exact else vectors
    columns = np.ascontiguousarray(far.T)
    for query, vector, away in zip(*queries):
        apart = np.zeros(len(ids))
        for column, distance in zip(columns, away):
            np.maximum(apart, np.abs(column - distance), out=apart)
        square = float((vector.astype(float) ** 2).sum())
        bounds = (norms + square - apart**2) / 2
        bounds += 1e-9 * (norms + square) + 1e-3  # more than rounding can take away
        bounds[ids == query] = -np.inf
        order = np.argsort(-bounds)
        products, seen, least = np.empty(len(ids), points.dtype), 0, -np.inf
        target = vector.astype(points.dtype)
        while seen < len(order) and bounds[order[seen]] >= least and bounds[order[seen]] > -np.inf:
            step = order[seen:seen + max(STEP, seen)]
            step = step[bounds[step] > -np.inf]
            products[seen:seen + len(step)] = points[step] @ target
            seen += len(step)
            if seen >= k:
                least = np.partition(products[:seen], seen - k)[seen - k]
        top = np.flatnonzero(products[:seen] >= least)
        top = top[np.lexsort((ids[order[top]], -products[top]))[:k]]
        yield int(query), ids[order[top]], products[top].astype(np.int64)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, pivots: int = 32,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on the columns of ``vectors``.  Products are
    of components floor(``scale`` * x), so they are whole numbers; ties go to
    smaller ids.  Fewer rows come out where there are fewer candidates.

    Vectors and their distances to the pivots are packed into blocks.  Every
    block of queries meets every block of candidates in a task of its own,
    which returns ``k`` rows a query, and the best of those are ranked.

    Rows take no part if their id is null or their vector is null, empty or
    has a null or non-finite component.  Rows that repeat an id and vector
    count once, and rows with a query's id are never its candidates.  Only
    vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    whole = stored(scaled(vectors, is_query, scale, id_col, vector_col).dropDuplicates(), "vectors")
    chosen = choose_pivots(whole, pivots)

    def pack(size: int):
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: dict[int, list] = {}

            def block(length: int) -> pa.RecordBatch:
                rows = waiting.pop(length)
                ids = np.concatenate([r[0] for r in rows])
                points = np.concatenate([r[1] for r in rows])
                far = distances(points.astype(float), chosen)
                return pa.RecordBatch.from_arrays(
                    [pa.array([length], pa.int32()), *(pa.array([a.tobytes()]) for a in (ids, points, far))],
                    ["length", "ids", "points", "far"])

            for batch in batches:
                lengths = batch.column("vector").value_lengths().to_numpy()
                for length in np.unique(lengths):
                    own = batch.filter(pa.array(lengths == length))
                    points = own.column("vector").flatten().to_numpy().reshape(-1, length)
                    ids = own.column("id").to_numpy()
                    for start in range(0, len(ids), size):
                        waiting.setdefault(int(length), []).append((ids[start:start + size], points[start:start + size]))
                        if sum(len(r[0]) for r in waiting[length]) >= size:
                            yield block(int(length))
            for length in list(waiting):
                yield block(length)
        return packed

    shape = "length int, ids binary, points binary, far binary"

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        packed = rows.select("id", "vector").repartition(max(1, -(-rows.count() // size)), "id").mapInArrow(pack(size), shape)
        return stored(packed.withColumn("block", F.monotonically_increasing_id()), name)

    candidates = blocks(whole, BLOCK, "candidate-blocks")
    queries = blocks(whole.where("asks"), QUERY_BLOCK, "query-blocks")
    # Which block meets which: numbers only, one row per pair of blocks.
    meetings = (candidates.select("length", F.col("block").alias("c"))
                .join(queries.select("length", F.col("block").alias("q")), "length").select("c", "q"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for side in ("q", "c"):
                    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
                    sides.append((ids, np.frombuffer(row[f"{side}_points"], np.int64).reshape(len(ids), -1),
                                  np.frombuffer(row[f"{side}_far"], np.float64).reshape(len(ids), -1)))
                found = list(best_products(*sides, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([p for _, _, p in found]))],
                    ["query_id", "vec_id", "score"])

    def named(side: DataFrame, letter: str) -> DataFrame:
        return side.select(F.col("block").alias(letter), *(F.col(c).alias(f"{letter}_{c}") for c in ("ids", "points", "far")))

    found = (meetings.join(named(queries, "q"), "q").join(named(candidates, "c"), "c")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "q", "c")
             .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
