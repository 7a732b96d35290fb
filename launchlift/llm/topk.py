"""Exact search of the k vectors with the largest inner product, by columnar branch and bound.

Queries and candidates are dealt into blocks, and every query block meets every candidate block in
a group that one task holds. There candidates lie in vertical layout, dimension by dimension.
Products are accumulated over one block of dimensions after another, those with most of the mass
first. What the remaining dimensions can still add to a pair is bounded by the product of
the two vectors' remaining norms, so pairs that can no longer reach the query's k-th best are
dropped, and the survivors are compacted before the next block. Each group gives its best k per
query, and the best of those are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift.session import materialize, ship_package

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 65_536
#: Pairs under comparison at once: queries by candidates.
TILE = (256, 4096)
DIMENSIONS_AT_ONCE = 16
#: From this share of surviving pairs on, whole columns are multiplied; below it, pair by pair.
DENSE = 0.05
BEST_SCHEMA = "query long, query_id long, key long, vec_id long, score long"


class Columns:
    """Vectors by blocks of dimensions, in the order given, with the norm that remains after each block."""

    def __init__(self, vectors: np.ndarray, order: np.ndarray):
        cuts = range(0, len(order), DIMENSIONS_AT_ONCE)
        self.blocks = [np.ascontiguousarray(vectors[:, order[c : c + DIMENSIONS_AT_ONCE]].T) for c in cuts]
        mass = np.array([(b.astype(float) ** 2).sum(axis=0) for b in self.blocks])
        # Rounded up a little, so that the bound holds in floating point too.
        self.rest = np.sqrt(mass.sum(axis=0) - np.cumsum(mass, axis=0).clip(max=mass.sum(axis=0))) * (1 + 1e-9) + 1e-6 * np.sqrt(mass.sum(axis=0))


def surviving_pairs(queries: Columns, q: slice, candidates: Columns, c: slice, floor: np.ndarray, k: int):
    """Positions in both slices and the product of every pair that reaches its query's ``floor``.

    A floor of minus infinity is raised to the k-th best product among the slice's candidates.
    """
    products, last = 0, len(queries.blocks) - 1
    for step, (a, b) in enumerate(zip(queries.blocks, candidates.blocks, strict=True)):
        products = products + a[:, q].T @ b[:, c]
        if step == last and products.shape[1] > k:
            opened = np.flatnonzero(np.isneginf(floor))
            floor = floor.copy()
            floor[opened] = np.partition(products[opened], -k, axis=1)[:, -k]
        if step < last and np.isneginf(floor).any():
            continue
        bound = np.multiply.outer(queries.rest[step, q], candidates.rest[step, c]) if step < last else 0
        at = np.flatnonzero(products + bound >= floor[:, None])
        if step == last or len(at) < DENSE * products.size:
            break
    i, j = np.divmod(at, products.shape[1])
    found = products.ravel()[at]
    for later in range(step + 1, last + 1):
        a, b = queries.blocks[later][:, q], candidates.blocks[later][:, c]
        found = found + (a[:, i] * b[:, j]).sum(axis=0)
        bound = queries.rest[later, q][i] * candidates.rest[later, c][j] if later < last else 0
        stays = found + bound >= floor[i]
        i, j, found = i[stays], j[stays], found[stays]
    return i, j, found


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The best ``k`` candidates of a block for every query of another, ties to the smaller id."""
    matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
    a, b = matrix(queries), matrix(candidates)
    own, key, ids = (t.column(c).to_numpy() for t, c in ((queries, "key"), (candidates, "key"), (candidates, "place")))
    # Products of doubles are exact up to 2^53; beyond, whole numbers are multiplied, which is slower.
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    a, b = (a.astype(float), b.astype(float)) if reach < 2**52 else (a, b)
    order = np.argsort(-(a.astype(float) ** 2).sum(axis=0) * (b.astype(float) ** 2).sum(axis=0), kind="stable")
    left, right = Columns(a, order), Columns(b, order)
    found = []
    for start in range(0, len(a), TILE[0]):
        q = slice(start, min(start + TILE[0], len(a)))
        floor = np.full(q.stop - start, -np.inf)
        best = np.zeros((3, 0), np.int64)
        for first in range(0, len(b), TILE[1]):
            c = slice(first, min(first + TILE[1], len(b)))
            # The query itself may be among the candidates, so one more than k is kept until it's taken out.
            i, j, score = surviving_pairs(left, q, right, c, floor, k + 1)
            other = own[start + i] != key[first + j]
            new = np.stack([i[other], first + j[other], score[other].astype(np.int64)])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((ids[best[1]], -best[2], best[0]))]
            starts = np.searchsorted(best[0], np.arange(len(floor)))
            rank = np.arange(best.shape[1]) - starts[best[0]]
            floor[best[0][rank == k - 1]] = best[2][rank == k - 1]
            best = best[:, rank < k]
        found.append(best + np.array([[start], [0], [0]]))
    i, j, score = np.concatenate(found, axis=1)
    picked = candidates.select(["key", "vec_id"]).take(pa.array(j))
    asked = queries.select(["key", "vec_id"]).take(pa.array(i)).rename_columns(["query", "query_id"])
    return pa.table([*asked.columns, *picked.columns, pa.array(score)], names=["query", "query_id", "key", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and whole-number arrays ``vector``; products must fit a long. ``is_query``
    picks the queries among the rows. Ties go to the smaller id, a null id comes last. Rows without a
    vector take no part, and only vectors of one length are compared. Every row counts as one of its
    own, whatever ids or vectors it shares, so equal ids may appear more than once. A query without
    any other row to compare has no result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0))
    rows = usable.select(
        F.monotonically_increasing_id().alias("key"), F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = materialize(rows.withColumn("place", F.coalesce("vec_id", F.lit(2**63 - 1))).withColumn("length", F.size("vector")))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks = max(1, math.ceil(asked / QUERY_BLOCK))
    # A small table has several blocks a core too, so that all cores take part.
    wanted = 4 * spark.sparkContext.defaultParallelism / query_blocks
    candidate_blocks = max(1, math.ceil(n / CANDIDATE_BLOCK), min(math.ceil(wanted), n // TILE[1]))
    block = lambda count, seed: F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["length", "key", "vec_id", "place", "vector"]
    queries = rows.where("asks").select(*columns, block(query_blocks, 1).alias("q"), every(candidate_blocks).alias("c"))
    # New names for the same columns, since the two sides of a cogroup may not share any.
    candidates = rows.select(*[F.col(c).alias(c) for c in columns], block(candidate_blocks, 2).alias("c"), every(query_blocks).alias("q"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            none = pa.array([], pa.int64())
            return pa.table([none] * 5, names=["query", "query_id", "key", "vec_id", "score"])
        return best_of_block(left, right, k)

    group = ["length", "q", "c"]
    best = queries.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInArrow(search, BEST_SCHEMA)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "key")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
