"""Packing tokenised documents into training sequences by a grouping genetic algorithm.

A solution is a set of sequences, and sequences are what solutions hand on: a child takes
well-filled ones whole from one parent, keeps those of the other parent that share no
document with them, and best-fits the displaced documents into the room left. Documents
are dealt to shards of bounded size. On each shard several islands evolve apart; after each
epoch the best solution of an island joins the next island's population.
"""

from __future__ import annotations

import base64
import json
import os
import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift.llm.corpus import map_texts
from launchlift.session import materialize

SHARD_ROWS = 8192
CACHED_WORDS = 1_000_000
#: How a byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?!\S)")
WORD_SPACE = re.compile(r" (?=\S)")

PIECE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)
PLACED_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PIECE_SCHEMA)


class WordEncoder:
    """Token ids of texts as little-endian bytes, looked up by word.

    ``path`` has the ranks of a byte-level BPE, a line per token. No token spans a space that a
    visible character follows, so a text's ids are those of its parts between such spaces. Each
    different part is encoded once and kept. The ``.json`` file of the same name lists the added
    tokens: where a text has the name of one, it gets that token's id, and what is before and after
    is encoded apart.
    """

    kept: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.library = Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        self.names = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.words: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder for all tasks of a Python worker."""
        if path not in cls.kept:
            cls.kept[path] = cls(path)
        return cls.kept[path]

    def learn(self, words: list[str]) -> None:
        """Encode words in one go: without spaces inside, each begins at a token that begins with a space."""
        ids = self.library.encode_to_numpy(" " + " ".join(words), disallowed_special=())
        starts = np.flatnonzero(self.spaced[ids]) * 4
        raw = ids.astype("<u4").tobytes()
        self.words.update(zip(words, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)])), strict=True))

    def encode_part(self, part: str) -> bytes:
        return self.library.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        split = [self.names.split(t) if any(name in t for name in self.added) else [t] for t in texts]
        between = self.encode_ordinary([part for parts in split for part in parts[::2]])
        for parts in split:
            yield b"".join([self.added[part] if k % 2 else next(between) for k, part in enumerate(parts)])

    def encode_ordinary(self, texts: list[str]) -> Iterator[bytes]:
        split = [WORD_SPACE.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = {word for _, *words in split for word in words}.difference(self.words)
        if plain := [word for word in new if word and " " not in word]:
            self.learn(plain)
        for word in new.difference(plain):
            self.words[word] = self.encode_part(" " + word)
        for head, *words in split:
            yield self.encode_part(head) + b"".join(map(self.words.__getitem__, words))


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the first one taking what is over."""
    end = np.array([end_id], "<u4").tobytes()

    def compute(ids, texts):
        encoder, made = WordEncoder.of(tokenizer), defaultdict(list)
        for doc_id, tokens in zip(ids, encoder.encode_all(texts), strict=True):
            tokens += end
            total = len(tokens) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                row = (doc_id, k, start, stop - start, zlib.crc32(tokens[4 * start : 4 * stop]))
                for field, value in zip(PIECE_SCHEMA, row, strict=True):
                    made[field.name].append(value)
        return made if made else {f.name: [] for f in PIECE_SCHEMA}

    return map_texts(docs, compute, PIECE_SCHEMA)


class Packer:
    """Solutions of one shard: lists of sequences, each a list of item numbers."""

    def __init__(self, lengths: list[int], capacity: int, seed: int):
        self.lengths, self.capacity, self.random = lengths, capacity, random.Random(seed)
        self.least = -(-sum(lengths) // capacity)

    def fill(self, sequence: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, sequence))

    def best_fit(self, kept: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put each item where the least room remains, opening a sequence if none has enough.

        ``rooms`` has a bit for every amount of room that some sequence has.
        """
        made, by_room, rooms = [list(s) for s in kept], defaultdict(list), 0
        for k, sequence in enumerate(made):
            room = self.capacity - self.fill(sequence)
            by_room[room].append(k)
            rooms |= 1 << room
        for item in items:
            size = self.lengths[item]
            if enough := rooms >> size:
                room = size + (enough & -enough).bit_length() - 1
                k = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, k = self.capacity, len(made)
                made.append([])
            made[k].append(item)
            by_room[room - size].append(k)
            rooms |= 1 << (room - size)
        return made

    def start(self, noise: float) -> list[list[int]]:
        shaken = [-n * (1 + noise * self.random.random()) for n in self.lengths]
        return self.best_fit([], sorted(range(len(shaken)), key=shaken.__getitem__))

    def fitness(self, solution: list[list[int]]) -> tuple[int, float]:
        """Fewer sequences first; then the more uneven, whose emptiest ones are easier to dissolve."""
        return -len(solution), sum(self.fill(s) ** 2 for s in solution)

    def cross(self, giver: list[list[int]], taker: list[list[int]]) -> list[list[int]]:
        full = sorted(giver, key=self.fill, reverse=True)[: max(1, len(giver) // 2)]
        injected = self.random.sample(full, max(1, len(full) // 2))
        taken = {i for s in injected for i in s}
        kept = [s for s in taker if taken.isdisjoint(s)]
        worst = sorted(kept, key=self.fill)[: max(1, len(kept) // 20)]  # a few of the emptiest are dissolved too
        kept = sorted(kept, key=self.fill)[len(worst) :]
        settled = taken.union(*kept)
        displaced = [i for i in range(len(self.lengths)) if i not in settled]
        return self.best_fit(injected + kept, sorted(displaced, key=lambda i: -self.lengths[i]))

    def evolve(self, population: list[list[list[int]]], size: int, generations: int) -> list[list[int]]:
        while len(population) < size:
            population.append(self.start(0.1 * len(population)))
        for _ in range(generations):
            population.sort(key=self.fitness, reverse=True)
            if len(population[0]) <= self.least:
                break
            giver, taker = self.random.sample(population, 2)
            population[-1] = self.cross(giver, taker)
        return max(population, key=self.fitness)


def evolve_island(capacity: int, population: int, generations: int):
    """Evolve one island of a shard; ``origin`` tells apart the solutions that it starts from."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "item", "doc_id", "piece", "start", "length", "ids_crc32"], ignore_index=True)
        solutions = [s for _, s in rows.groupby("origin")]
        items = solutions[0].reset_index(drop=True)
        items["item"] = np.arange(len(items))
        short = np.flatnonzero(items["length"] < capacity)
        number = {int(i): k for k, i in enumerate(short)}
        packer = Packer(items["length"].to_numpy()[short].tolist(), capacity, hash((int(key[0]), int(key[1]), len(solutions))))
        known = []
        for s in solutions:
            by_sequence = defaultdict(list)
            for item, sequence in zip(s["item"], s["sequence"], strict=True):
                if sequence >= 0 and item in number:
                    by_sequence[sequence].append(number[item])
            if by_sequence:
                known.append(list(by_sequence.values()))
        best = packer.evolve(known, population, generations) if len(short) else []
        sequence, offset = np.full(len(items), -1), np.zeros(len(items), np.int64)
        for k, members in enumerate(best):
            at = 0
            for m in members:
                sequence[short[m]], offset[short[m]] = k, at
                at += packer.lengths[m]
        whole = np.flatnonzero(sequence < 0)
        sequence[whole] = len(best) + np.arange(len(whole))
        return items.assign(sequence=sequence, offset=offset, origin=0, shard=key[0], island=key[1])

    return run


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 2,
    islands: int = 2,
    epochs: int = 2,
    population: int = 4,
    generations: int = 6,
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens; one row per piece.

    ``tokenizer`` is the path of a file of token ranks that all machines have, with the ``.json`` file
    of its added tokens beside it. A document's tokens end with ``end_id``; only those of more than ``capacity`` tokens are cut. Columns: ``doc_id, piece,
    start`` (the document's tokens before the piece), ``length, ids_crc32, sequence_id, offset``.
    Null and empty texts are a piece of one token. Repeated rows are packed each. An empty table
    gives an empty result; other columns don't matter.
    """
    cut = materialize(pieces(docs, tokenizer, capacity, end_id))
    shards = max(1, -(-cut.count() // SHARD_ROWS))
    schema = f"{PLACED_COLUMNS}, shard long, island int, item int, origin int, sequence long, offset long"
    state = cut.select(
        "*",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        *[F.lit(0).alias(c) for c in ("item", "origin")],
        F.lit(-1).cast("long").alias("sequence"),
        F.lit(0).cast("long").alias("offset"),
    )
    step = evolve_island(capacity, population, generations)
    for epoch in range(epochs):
        if epoch:
            guests = state.withColumn("island", (F.col("island") + 1) % islands).withColumn("origin", F.lit(1))
            state = state.unionByName(guests)
        state = materialize(state.groupBy("shard", "island").applyInPandas(step, schema))
    results = state.groupBy("shard", "island").agg(F.max("sequence").alias("last"))
    best = results.groupBy("shard").agg(F.min(F.struct("last", "island")).alias("best"))
    chosen = state.join(best.select("shard", F.col("best.island").alias("island")), ["shard", "island"])
    return chosen.select(
        *PIECE_SCHEMA.fieldNames(), (F.col("shard") * (1 << 24) + F.col("sequence")).alias("sequence_id"), "offset"
    )
