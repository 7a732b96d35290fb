"""SimHash near-duplicates: word-shingle fingerprints linked within a few differing bits.

Every pair of fingerprints within the distance is found, by the generalised pigeonhole
principle: split the 64 bits into m partitions and allow partition i t_i differing bits,
where the t_i sum to ``distance - m + 1``. Two fingerprints within the distance then agree
up to t_i in some partition i. Correlated bits share a partition, since bits that agree
anyway say little when spread over several; the t_i differ, chosen by dynamic programming
to make the fewest candidates, as estimated from all fingerprints.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift.llm.components import by_group, connected_components, deal_cells, unite, whole_groups
from launchlift.llm.corpus import document_key, map_texts, with_key
from launchlift.session import materialize, ship_package

BITS = 64
BLOCK_ROWS = 4096
# A row sent to a cell costs about as much as comparing this many pairs.
PAIRS_PER_ROW = 100

FINGERPRINT_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("doc_id", "bits", "digest")]
)


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` (as a signed long) and the text's digest of every row; texts without a word have 0 bits."""

    def compute(ids, texts):
        made = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        digests = np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "replace"), 42) for t in texts], dtype=np.uint64)
        return {"doc_id": ids, "bits": made.view(np.int64), "digest": digests.view(np.int64)}

    return map_texts(docs, compute, FINGERPRINT_SCHEMA)


def bit_agreement(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, over all of them."""
    schema = T.StructType([T.StructField("pair", T.IntegerType()), T.StructField("n", T.DoubleType())])

    def count(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            value = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(value, axis=1, bitorder="little").astype(np.float32)
            bits = np.column_stack([bits, np.ones(len(bits), np.float32)])
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"pair": pa.array(range(total.size), pa.int32()), "n": total.ravel()})

    both = np.zeros((BITS + 1) ** 2)
    for row in distinct.select("bits").mapInArrow(count, schema).groupBy("pair").agg(F.sum("n").alias("n")).collect():
        both[row["pair"]] = row["n"]
    both = both.reshape(BITS + 1, BITS + 1)
    return int(both[BITS, BITS]), both[:BITS, :BITS]


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits split into ``parts`` partitions of about equal width, each grown around its most correlated bits."""
    share = both.diagonal() / n
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, made = set(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        made.append(sorted(group))
    return made


def estimated_costs(n: int, share: np.ndarray, partition: list[int], limit: int) -> list[float]:
    """Rows sent and candidate pairs made by a partition with 0, 1, .. ``limit`` bits allowed."""
    differ = np.array([1.0])
    for bit in partition:
        q = 2 * share[bit] * (1 - share[bit])
        differ = np.convolve(differ, [1 - q, q])
    costs = []
    for allowed in range(limit + 1):
        reach = (allowed + 1) // 2
        rows = n * sum(comb(len(partition), r) for r in range(reach + 1))
        pairs = n * n / 2 * sum(differ[: 2 * reach + 1])
        costs.append(rows * PAIRS_PER_ROW + pairs)
    return costs


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds of -1 (not searched) or more that sum to ``budget`` at the least total cost."""
    best = {0: (0.0, [])}
    for own in costs:
        new = {}
        for spent, (cost, chosen) in best.items():
            for allowed in range(-1, len(own)):
                total = cost + (own[allowed] if allowed >= 0 else 0)
                if spent + allowed not in new or total < new[spent + allowed][0]:
                    new[spent + allowed] = (total, [*chosen, allowed])
        best = new
    return best[budget]


def search_plan(distinct: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Partitions to search with the differing bits allowed in each, the cheapest over all partition counts."""
    n, both = bit_agreement(distinct)
    if n < 2:
        return []
    plans = []
    for parts in range(2, distance + 2):
        split = correlated_partitions(n, both, parts)
        costs = [estimated_costs(n, both.diagonal() / n, p, distance) for p in split]
        cost, allowed = allocate(costs, distance - parts + 1)
        plans.append((cost, parts, [(p, t) for p, t in zip(split, allowed, strict=True) if t >= 0]))
    return min(plans)[2] if plans else [(list(range(BITS)), distance)]


def candidate_cells(distinct: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``cell, key``: fingerprints by partition and value, and by values near enough to meet in the middle."""
    cells = []
    for i, (partition, allowed) in enumerate(plan):
        mask = sum(1 << b for b in partition)
        flips = [0] + [sum(1 << b for b in c) for r in range(1, (allowed + 1) // 2 + 1) for c in combinations(partition, r)]
        signed = [int(np.uint64(v).astype(np.int64)) for v in (mask, *flips)]
        value = F.col("bits").bitwiseAND(F.lit(signed[0]))
        near = [value.bitwiseXOR(F.lit(v)) for v in signed[1:]]
        cells += [F.struct(F.lit(i).alias("part"), v.alias("value")) for v in near]
    spread = distinct.select(F.col("bits").alias("key"), F.explode(F.array(*cells)).alias("at"))
    return spread.select(F.xxhash64("at.part", "at.value").alias("cell"), "key")


def link_close(distance: int):
    """Within each group, compare all pairs and return a spanning forest of those within ``distance``."""

    def run(batches):
        for table, starts in whole_groups(batches):
            key = table.column("key").to_numpy()
            ends = np.repeat(starts[1:], np.diff(starts))
            roots, here = np.arange(len(key)), np.arange(len(key))
            for lag in range(1, int(np.diff(starts).max()) if len(starts) > 1 else 0):
                here = here[here + lag < ends[here]]
                close = here[np.bitwise_count(key[here] ^ key[here + lag]) <= distance]
                if len(close):
                    unite(roots, close, close + lag)
            joined = np.flatnonzero(roots != np.arange(len(key)))
            yield pa.RecordBatch.from_pydict({"a": key[joined], "b": key[roots[joined]]})

    return run


def components_of(marked: DataFrame, distance: int) -> DataFrame:
    """``bits, component`` of every fingerprint of ``marked``; a component is what links reach."""
    ship_package(marked.sparkSession)
    distinct = materialize(marked.select("bits").distinct())
    plan = search_plan(distinct, distance)
    if not plan:
        return distinct.withColumn("component", F.col("bits"))
    dealt = by_group(deal_cells(candidate_cells(distinct, plan), BLOCK_ROWS))
    reached = connected_components(dealt.mapInArrow(link_close(distance), "a long, b long"))
    named = distinct.join(reached, F.col("bits") == F.col("node"), "left")
    return named.select("bits", F.coalesce("component", "bits").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component is
    named by the smallest id that links reach, and null if none of its rows has an id. Equal
    fingerprints are searched once, whatever the number of their documents. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Other columns don't matter; an empty
    table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    named = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).join(components_of(marked, distance), "bits")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(named.join(least, "component"), "bits").select("doc_id", hexed.alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows without an id come after all others. Of rows that share id and text one stays, and of a
    group's rows that share the smallest id the one with the smallest digest.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    rows = marked.select("bits", document_key(F.col("doc_id"), F.col("digest")).alias("key"), "digest")
    named = rows.groupBy("bits").agg(F.min("key").alias("key")).join(components_of(marked, distance), "bits")
    least = named.groupBy("component").agg(F.min("key").alias("key"))
    # Rows may share the smallest id and yet differ, even in their fingerprints.
    own = rows.join(named.drop("key").join(least, "component"), ["bits", "key"])
    first = own.groupBy("component", "key").agg(F.min("digest").alias("digest"))
    stays = with_key(docs).join(first, ["key", "digest"], "left_semi")
    return stays.dropDuplicates(["key", "digest"]).select("row.*")
