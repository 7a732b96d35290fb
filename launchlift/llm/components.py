"""Groups of linked rows at scale: candidate cells in bounded blocks, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.session import materialize


def deal_cells(members: DataFrame, block_rows: int) -> DataFrame:
    """Rows of each ``cell`` dealt into groups ``cell, low, high`` that a task can hold.

    A cell of more than ``block_rows`` rows is split into blocks by a hash of ``key``, and
    every two blocks meet in a group of their own, so any two rows of a cell are together
    in some group while no group exceeds about two blocks. ``block`` is the row's own.
    Cells of one row are left out.
    """
    sizes = members.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / block_rows)
    return (
        members.join(sizes, "cell")
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("long"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("rows", "other")
    )


def by_group(dealt: DataFrame) -> DataFrame:
    """Dealt rows partitioned by group and sorted, as :func:`whole_groups` takes them."""
    return dealt.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups out of sorted batches, each with the starts of its groups and its length."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = group_starts(held)
        if len(starts) > 2:
            yield held.slice(0, starts[-2]).combine_chunks(), starts[:-1]
            held = held.slice(starts[-2])
    if held is not None and held.num_rows:
        yield held.combine_chunks(), group_starts(held)


def group_starts(table: pa.Table) -> np.ndarray:
    keys = np.stack([table.column(c).to_numpy() for c in ("cell", "low", "high")])
    changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return np.concatenate([[0], changes, [table.num_rows]]) if table.num_rows else np.array([0])


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``roots`` holds the smallest position of each row's set."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (further := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = further


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. A node's neighbours are only aggregated
    and joined, never gathered, and paths shorten by half or more each time. Each round is
    checkpointed, so a lost executor costs no more than the round. Links to itself are ignored.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    )
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        handed = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(handed.unionByName(least.withColumnRenamed("m", "v")).distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
