"""Near-duplicate vectors by lattice hashing, verified by cosine.

Each table projects the unit vectors at random onto 16 axes and finds, for either half of
them, the nearest point of the E8 lattice, the densest packing in eight dimensions. The two
points name a cell. A vector also enters the cells beside it that have the runner-up point
for one half, so neighbours across a border still meet. Vectors that share a cell are compared.

Smaller cells hold fewer unlike vectors but part more of those that are alike, which takes more tables.
The size of the cells follows from how full they are: with more vectors they get smaller, so
that comparisons grow nearly in step with the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.llm.components import by_group, connected_components, deal_cells, unite, whole_groups
from launchlift.session import materialize, ship_package

BLOCK_ROWS = 2048
#: Sizes of cells to choose from, and the share of the pairs at the least cosine that all tables together find.
SPACINGS = (3.0, 2.5, 2.2, 2.0, 1.8, 1.6, 1.4, 1.2)
RECALL = 0.975
#: Sending a vector to a cell costs about as much as comparing so many pairs.
PAIRS_PER_ROW = 200


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of an even sum: round, then mend the worst coordinate if the sum is odd."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(x - point)[odd].argmax(axis=1)
    point[odd, worst] += np.where(x[odd, worst] >= point[odd, worst], 1, -1)
    return point


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 point of each row, and the best of the lattice's other half, both doubled to be whole."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    first = np.where(nearer[:, None], whole, half)
    second = np.where(nearer[:, None], half, whole)
    return (2 * first).astype(np.int64), (2 * second).astype(np.int64)


def cells_of(unit: np.ndarray, tables: int, spacing: float) -> np.ndarray:
    """Three cells per table for every row, as hashes."""
    draw = np.random.default_rng([unit.shape[1], tables])
    mix = draw.integers(-(2**62), 2**62, size=(2, 8))
    cells = []
    for table in range(tables):
        projected = unit @ draw.normal(size=(unit.shape[1], 16)) / spacing
        a, a2, b, b2 = halves_of(projected)
        a, a2, b, b2 = ((p * m).sum(axis=1) for p, m in ((a, mix[0]), (a2, mix[0]), (b, mix[1]), (b2, mix[1])))
        cells += [(h * 1_000_003) ^ (table * 7_919 + unit.shape[1]) for h in (a + b, a2 + b, a + b2)]
    return np.stack(cells, axis=1)


def tables_needed(least: float, spacing: float, trials: int = 8000) -> int:
    """Tables that find a pair with a cosine of ``least`` with probability ``RECALL``, from simulated pairs."""
    draw = np.random.default_rng(0)
    one, other = draw.normal(size=(2, trials, 16))
    other = least * one + math.sqrt(max(0.0, 1 - least**2)) * other
    first, second = (np.stack(halves_of(x / spacing), axis=1) for x in (one, other))
    # Two vectors meet if their cells agree in both halves, where one half may be a runner-up on either side.
    same = (first[:, :, None] == second[:, None, :]).all(axis=-1)
    a, a2, b, b2 = range(4)
    meets = np.zeros(trials, bool)
    for left in ((a, b), (a2, b), (a, b2)):
        for right in ((a, b), (a2, b), (a, b2)):
            meets |= same[:, left[0], right[0]] & same[:, left[1], right[1]]
    found = meets.mean()
    return 1 if found > RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - found)) if found else 10**6


def halves_of(projected: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest point and runner-up of the first eight coordinates, then of the others."""
    return *lattice_points(projected[:, :8]), *lattice_points(projected[:, 8:])


def choose_cells(distinct: DataFrame, least: float) -> tuple[int, float]:
    """Number of tables and size of their cells with the least work, from how full one table's cells are."""
    needed = [tables_needed(least, s) for s in SPACINGS]

    def count(batches):
        for batch in batches:
            for _, part, unit in by_length(batch):
                cells = np.concatenate([cells_of(unit, 1, s)[:, 0] for s in SPACINGS])
                size = np.repeat(np.arange(len(SPACINGS), dtype=np.int32), part.num_rows)
                yield pa.RecordBatch.from_pydict({"size": size, "cell": cells})

    cells = distinct.select("vector").mapInArrow(count, "size int, cell long").groupBy("size", "cell").count()
    # Three cells of one vector may each meet three of another.
    full = cells.groupBy("size").agg(F.sum("count").alias("rows"), F.sum(F.col("count") * (F.col("count") - 1) * 4.5).alias("pairs")).collect()
    work = {r["size"]: needed[r["size"]] * (3 * PAIRS_PER_ROW * r["rows"] + r["pairs"]) for r in full}
    best = min(work, key=work.get, default=0)
    return needed[best], SPACINGS[best]


def by_length(batch: pa.RecordBatch):
    """Length, rows and unit vectors of the parts of a batch that have vectors of one length."""
    lengths = np.array(batch.column("vector").value_lengths())
    for length in np.unique(lengths):
        part = batch.filter(pa.array(lengths == length))
        yield length, part, unit_rows(part.column("vector"))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision; the largest component is scaled out first."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def hash_vectors(tables: int, spacing: float):
    def run(batches):
        for batch in batches:
            for _, part, unit in by_length(batch):
                cells = cells_of(unit, tables, spacing)
                lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1) * cells.shape[1], cells.ravel())
                yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "cells"])

    return run


def link_alike(least: float):
    """A spanning forest, as links, of the vectors of each group that are alike."""

    def run(batches):
        for table, starts in whole_groups(batches):
            key, roots = table.column("key").to_numpy(), np.arange(table.num_rows)
            vectors = table.column("vector").chunk(0)
            for start, end in zip(starts, starts[1:], strict=False):
                unit = unit_rows(vectors[start:end]) if same_length(vectors[start:end]) else None
                if unit is not None:
                    a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
                    if len(a):
                        unite(roots, start + a, start + b)
            joined = np.flatnonzero(roots != np.arange(len(key)))
            yield pa.RecordBatch.from_pydict({"a": key[joined], "b": key[roots[joined]]})

    return run


def same_length(vectors: pa.Array) -> bool:
    lengths = np.array(vectors.value_lengths())
    return bool((lengths == lengths[0]).all())


def count_alike(least: float):
    """For each vector of a group, how many vectors of the group's other block are alike, copies included."""

    def run(batches):
        for table, starts in whole_groups(batches):
            columns = {c: table.column(c).to_numpy() for c in ("key", "copies", "block", "low", "high")}
            vectors, found = table.column("vector").chunk(0), np.zeros(table.num_rows, np.int64)
            for start, end in zip(starts, starts[1:], strict=False):
                unit, copies = unit_rows(vectors[start:end]), columns["copies"][start:end]
                first = columns["block"][start:end] == columns["low"][start]
                if columns["low"][start] == columns["high"][start]:
                    alike = unit @ unit.T >= least
                    np.fill_diagonal(alike, False)
                    found[start:end] = alike @ copies
                else:
                    alike = unit[first] @ unit[~first].T >= least
                    own = np.empty(end - start, np.int64)
                    own[first], own[~first] = alike @ copies[~first], alike.T @ copies[first]
                    found[start:end] = own
            yield pa.RecordBatch.from_pydict({"key": columns["key"], "found": found})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and some that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Vectors are linked from a cosine of ``least``. Cells find almost all groups; within a group
    every pair is compared, so its links are complete. Equal vectors are searched once and linked
    whatever the cells. Vectors without a direction and vectors of different length aren't
    linked. Rows may share an id or have none; each is a vector of its own. A component is named by the
    smallest id in it, and null if it has none; rows whose id is null are ``kept`` only then. An
    empty table gives an empty result; other columns don't matter.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    good = rows.where(usable(F.col("vector")))
    distinct = good.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.withColumn("key", F.monotonically_increasing_id()))
    hashed = distinct.select("key", "vector").mapInArrow(hash_vectors(*choose_cells(distinct, least)), "key long, cells array<long>")
    members = hashed.select("key", F.explode(F.array_distinct("cells")).alias("cell"))
    # Vectors follow their keys only into cells that others are in too.
    together = by_group(deal_cells(members, BLOCK_ROWS).join(distinct.select("key", "vector"), "key"))
    reached = connected_components(together.mapInArrow(link_alike(least), "a long, b long"))
    placed = distinct.join(reached.withColumnRenamed("node", "key"), "key", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "key")))
    grouped = placed.select(F.col("component").alias("cell"), "key", "copies", "vector")
    counted = by_group(deal_cells(grouped, BLOCK_ROWS)).mapInArrow(count_alike(least), "key long, found long")
    others = counted.groupBy("key").agg(F.sum("found").alias("found"))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("found", F.lit(0))
    classes = placed.join(others, "key", "left").join(named, "component").select("vector", n_links.alias("n_links"), "component_id")
    linked = good.join(classes, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
