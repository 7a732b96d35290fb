"""Periodic runs of words, found by string synchronising sets.

A run is a stretch of words that repeats with some smallest period, at least twice over, and that no
neighbouring word extends. Runs of the shortest periods are read off directly. For longer ones the
scale doubles: at scale t, for periods from 3t to 6t, a synchronising set holds the positions whose
hashed window of t words is the least nearby. Whether a position is chosen depends on the 2t words
from it alone, so a run of such a period repeats its chosen positions, and two of them with
equal words after them propose their distance as a period. Only where t-word windows
repeat within a third of their length is nothing chosen. Those highly periodic regions
are runs found at smaller scales; where two of one period meet, they supply the periods that the
set omits. Every proposal is extended as far as it holds, so the result is exact.

All texts of a batch lie in one array of word numbers, longest first, so that each scale works on the
texts that are long enough for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from launchlift.llm.corpus import map_texts

#: Periods below this one are read off by comparing the words with themselves, shifted.
FIRST_SCALE = 4
DIRECT = 3 * FIRST_SCALE
#: Words of several texts that are searched together.
WORDS_AT_ONCE = 200_000
TOP = np.uint64(2**64 - 1)
RUN_COLUMNS = 3

RUNS_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType())]
    + [T.StructField(name, T.LongType()) for name in ("n_runs", "start", "length", "period", "exponent_milli")]
    + [T.StructField(name, T.StringType()) for name in ("runs_sha256", "collapsed_sha256")]
)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Windows:
    """Hashes of all windows of 1, 2, 4, .. words, made as they are needed."""

    def __init__(self, words: np.ndarray):
        self.levels = [mixed(words.astype(np.uint64) + np.uint64(1))]

    def of(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(mixed(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]) if len(last) > half else last[:0])
        return self.levels[level]

    def extend(self, at: np.ndarray, shift: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one position of the stretch around ``at`` where words equal those ``shift`` further on."""
        start, end = at.copy(), at.copy()
        for level in range(top, -1, -1):
            hashes, size = self.of(level), 1 << level
            while True:
                inside = np.flatnonzero(end + shift < len(hashes))
                go = inside[hashes[end[inside]] == hashes[end[inside] + shift[inside]]]
                end[go] += size
                if level < top or not len(go):
                    break
            while True:
                inside = np.flatnonzero((start >= size) & (start - size + shift < len(hashes)))
                go = inside[hashes[start[inside] - size] == hashes[start[inside] - size + shift[inside]]]
                start[go] -= size
                if level < top or not len(go):
                    break
        return start, end


def least_within(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each window of ``size``."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def direct_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Stretches of at least two periods where each word equals the one ``period`` further on."""
    if len(words) <= period:
        return np.zeros((0, RUN_COLUMNS), np.int64)
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2]
    long = end - start >= period
    return np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1)


def synchronising_set(hashes: np.ndarray, scale: int, regions: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one right after it, has the least hash of all windows in between.

    Windows inside ``regions`` (runs with a period of at most a third of the scale) don't count.
    """
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, regions[:, 0], 1)
    np.add.at(inside, regions[:, 1] - scale + 1, -1)
    values = np.where(np.cumsum(inside[:-1]) > 0, TOP, hashes)
    least = least_within(values, scale + 1)
    return np.flatnonzero((least != TOP) & ((least == values[: len(least)]) | (least == values[scale:])))


def equal_contexts(chosen: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of chosen positions with equal words after them, 3 to 6 times the scale apart, as position and distance.

    Equal contexts are over a third of the scale apart, so few lie within reach of each other.
    """
    order = np.lexsort((chosen, contexts))
    at, context = chosen[order], contexts[order]
    here = np.arange(len(at))
    lag = 1
    while len(here := here[here + lag < len(at)]):
        apart = at[here + lag] - at[here]
        near = (context[here + lag] == context[here]) & (apart < 6 * scale)
        here, apart = here[near], apart[near]
        far = apart >= 3 * scale
        yield at[here[far]], apart[far]
        lag += 1


def meeting_regions(words: np.ndarray, regions: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods proposed where two highly periodic regions of one period meet.

    The second continues the first one's pattern at another phase. All distances at which the
    phases agree are periods of the words around the seam.
    """
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    first, second = regions[:-1], regions[1:]
    meet = (first[:, 2] == second[:, 2]) & (second[:, 0] <= first[:, 1]) & (second[:, 0] > first[:, 0])
    for (start, end, period), (after, until, _) in zip(first[meet].tolist(), second[meet].tolist(), strict=True):
        pattern, sought = words[start : start + 2 * period].tobytes(), words[after : after + period].tobytes()
        at = pattern.find(sought)
        while at >= 0 and at % words.itemsize:
            at = pattern.find(sought, at + 1)
        if at < 0:
            continue
        phase = (after - start - at // words.itemsize) % period
        lowest = 3 * scale + (phase - 3 * scale) % period
        periods = np.arange(lowest, min(6 * scale, end - start + 1, until - after + period + 1), period)
        yield np.maximum(start, after - periods), periods


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Different runs, each with the smallest of the periods found for it."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs, as ``start, end, period``, in texts laid end to end, longest first.

    ``words`` are whole numbers, with one of its own after each text; ``lengths`` don't count it.
    """
    runs = smallest_periods(np.concatenate([direct_runs(words, p) for p in range(1, DIRECT)]))
    windows, ends = Windows(words), np.cumsum(lengths + 1)
    scale, level = FIRST_SCALE, FIRST_SCALE.bit_length() - 1
    while len(lengths) and (texts := int(np.searchsorted(-lengths, -6 * scale, side="right"))):
        used = ends[texts - 1]
        known = runs[(runs[:, 1] <= used) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 2] <= scale // 3)]
        contexts = windows.of(level + 1)[: used - 2 * scale + 1]
        chosen = synchronising_set(windows.of(level)[: used - scale + 1], scale, known)
        chosen = chosen[chosen < len(contexts)]
        proposed = [*equal_contexts(chosen, contexts[chosen], scale), *meeting_regions(words, known, scale)]
        at, period = (np.concatenate([p[k] for p in proposed]) if proposed else np.zeros(0, np.int64) for k in (0, 1))
        if len(at):
            start, end = windows.extend(at, period, max(level + 2, int(lengths[0]).bit_length() - 2))
            found = np.stack([start, end + period, period], axis=1)
            runs = smallest_periods(np.concatenate([runs, found[end - start >= period]]))
        scale, level = 2 * scale, level + 1
    return runs


def runs_of_texts(texts: list[list[bytes]], min_words: int = 12) -> list[np.ndarray]:
    """For each list of words its runs of at least ``min_words``, as ``start, length, period``, in order."""
    found = [np.zeros((0, RUN_COLUMNS), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= min_words), key=lambda i: -len(texts[i]))
    while order:
        take = size = 0
        while take < len(order) and (not take or size + len(texts[order[take]]) < WORDS_AT_ONCE):
            size += len(texts[order[take]]) + 1
            take += 1
        part, order = order[:take], order[take:]
        numbers = pa.array([w for i in part for w in texts[i]], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        lengths = np.array([len(texts[i]) for i in part])
        words = np.insert(numbers, np.cumsum(lengths), len(numbers) + np.arange(take))
        starts = np.cumsum(lengths + 1) - lengths - 1
        runs = find_runs(words, lengths)
        runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
        text = np.searchsorted(starts, runs[:, 0], side="right") - 1
        runs = np.stack([runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
        order_in = np.lexsort((runs[:, 2], runs[:, 0], text))
        cuts = np.searchsorted(text[order_in], np.arange(take + 1))
        for k, i in enumerate(part):
            found[i] = runs[order_in[cuts[k] : cuts[k + 1]]]
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words less those that a run repeats: of each run, its first period stays."""
    if not len(runs):
        return words
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Runs of every text's words: their number, the longest one, and digests of all runs and of the collapsed text.

    Words are what lies between ASCII white space. A run has at least ``min_words`` words. Of the
    longest runs the first counts, then the one with the smallest period; ``exponent_milli`` says
    how often it repeats its period, in thousandths. A text without a run, as null and empty ones
    are, has nulls there. ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text without repeated words. Every row has a result, repeated ones too;
    other columns don't matter.
    """

    def compute(ids, texts):
        split = [t.encode("utf-8", "replace").split() for t in texts]
        made = {f.name: [] for f in RUNS_SCHEMA}
        for words, runs in zip(split, runs_of_texts(split, min_words), strict=True):
            longest = [None] * 4
            if len(runs):
                start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist()
                longest = [start, length, period, 1000 * length // period]
            for name, value in zip(("start", "length", "period", "exponent_milli"), longest, strict=True):
                made[name].append(value)
            made["n_runs"].append(len(runs))
            made["runs_sha256"].append(hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist()).encode()).hexdigest())
            made["collapsed_sha256"].append(hashlib.sha256(b" ".join(collapsed(words, runs))).hexdigest())
        return made | {"doc_id": ids}

    return map_texts(docs, compute, RUNS_SCHEMA)
