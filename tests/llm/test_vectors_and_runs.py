"""Whitening, exact search and periodic runs against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlift.llm import runs, topk, whitening

SCHEMA = "vec_id long, embedding array<float>, n string, rank string, score string"
ODD = [None, [], [None, 1.0, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0]]


def vectors(spark, rows):
    made = spark.createDataFrame([(i, v, "x", None, "y") for i, v in rows], SCHEMA)
    return made.withColumn("vector", whitening.fixed_point(F.col("embedding"), 1024, 100_000))


@pytest.mark.parametrize("kind", ["spread", "equal values", "few directions", "zero"])
def test_components_equal_those_of_a_full_decomposition(kind):
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(20, 20)))[0]
    values = {"spread": np.exp(draw.normal(size=20)), "equal values": np.repeat([7.0, 1.0], 10), "few directions": np.arange(20) < 3, "zero": np.zeros(20)}[kind] * 1.0
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, unit = whitening.leading_components(matrix, 8)
    assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-13)
    assert unit.T @ unit == pytest.approx(np.eye(8), abs=1e-13)
    assert matrix @ unit == pytest.approx(unit * found, abs=1e-12)


def test_whitened_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(60, 9)).astype(np.float32)
    x[10:20] = x[0]
    rows = [(None if i == 5 else i // 2, v.tolist()) for i, v in enumerate(x)]
    rows += [(100 + i, v) for i, v in enumerate(ODD)] + [(200, [1.0, 2.0])]
    found = whitening.whiten(vectors(spark, rows), 8).toPandas()
    whole = np.floor(1024 * x.astype(float)).astype(np.int64) + 100_000
    spread = 60 * whole - whole.sum(axis=0)
    values, unit = np.linalg.eigh((spread / 60).T @ (spread / 60) / 60)
    own = found[found["n"] == 60]
    assert len(own) == 60 * 8 and sorted(set(own["deviation"])) == sorted(set((spread**2).sum(axis=1)))
    by_deviation = {int(d): w for d, w in zip((spread**2).sum(axis=1), (spread / 60) @ unit / np.sqrt(values), strict=True)}
    expected = np.array([by_deviation[d][-c] for d, c in zip(own["deviation"], own["component"], strict=True)])
    for c in range(1, 9):
        at = (own["component"] == c).to_numpy()
        assert np.abs(own["whitened"][at]).to_numpy() == pytest.approx(np.abs(expected[at]), abs=1e-10)
        assert abs((own["whitened"][at] * expected[at]).sum()) == pytest.approx(60)
        assert own["explained"][at].iloc[0] == pytest.approx(values[-c] / values.sum())
    assert own["identity_error"].max() < 1e-10
    single = found[found["n"] == 1]
    assert list(single["vec_id"]) == [200, 200] and single["whitened"].isna().all() and (single["explained"] == 0).all()
    assert whitening.whiten(vectors(spark, rows[60:65])).count() == 0


def best_by_brute_force(ids, x, k):
    found = []
    for q in [i for i, v in enumerate(ids) if v is not None and v % 5 == 0]:
        ranked = sorted((-int(x[q] @ x[j]), ids[j] is None, ids[j] or 0) for j in range(len(x)) if j != q)[:k]
        found += [(ids[q], rank + 1, None if none else i, -s) for rank, (s, none, i) in enumerate(ranked)]
    return sorted(found, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    draw = np.random.default_rng(3)
    for high, size in ((3, 40), (2000, 40), (2000, 3)):
        x = draw.integers(-high, high, size=(400 if size == 40 else 4, size))
        x[len(x) // 2 :] = x[: len(x) // 2]
        ids = [None if i % 50 == 7 else i if i < 390 else 0 for i in range(len(x))]
        rows = [(i, (v / 1024).tolist()) for i, v in zip(ids, x, strict=True)] + [(500 + i, v) for i, v in enumerate(ODD)] + [(600, [1.0])]
        table = vectors(spark, rows).withColumn("vector", F.transform("vector", lambda c: c - 100_000))
        found = [tuple(r) for r in topk.top_products(table, F.col("vec_id") % 5 == 0).collect()]
        assert sorted(found, key=str) == best_by_brute_force(ids, x, 10)
        assert topk.top_products(table.where("vec_id >= 500"), F.col("vec_id") % 5 == 0).count() == 0


def test_products_beyond_the_precision_of_doubles_are_exact(spark):
    x = np.array([[2**30 + 1, 1], [2**30, 2**24 + 3], [2**30 - 1, -(2**24)]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    found = topk.top_products(rows, F.lit(True)).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == [(i, j, int(x[i] @ x[j])) for i in range(3) for j in range(3) if i != j]


def runs_by_brute_force(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period and i - start + period >= least:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return [(s, n, p) for (s, n), p in sorted(found.items(), key=lambda r: (r[0][0], r[1]))]


def repetitive(draw, kind):
    """Words of few kinds: at random, in repeated blocks, nested as Fibonacci words, or two patterns out of phase."""
    size = int(draw.integers(0, 300))
    if kind == 0:
        made = draw.integers(0, 2, size).tolist()
    elif kind == 1:
        made = [w for _ in range(12) for w in draw.integers(0, 3, draw.integers(1, 40)).tolist() * int(draw.integers(1, 5))]
    elif kind == 2:
        short, made = [0], [0, 1]
        while len(made) < size:
            short, made = made, made + short
    else:
        made = (([0, 1] * int(draw.integers(5, 60)) + [0]) * 6)[int(draw.integers(0, 30)) :]
    return [str(w).encode() for w in made[:400]]


def test_all_runs_are_found():
    draw = np.random.default_rng(4)
    for least in (2, 12):
        texts = [repetitive(draw, k % 4) for k in range(200)]
        found = runs.runs_of_texts(texts, least)
        for words, own in zip(texts, found, strict=True):
            assert [tuple(r) for r in own.tolist()] == runs_by_brute_force(words, least)


def test_runs_of_documents(spark):
    # Texts made up for the test.
    texts = [None, "", " \t ", "a b c " * 4 + "a x", "one word " * 11, "y " * 30_000, "a b c " * 4 + "a x"]
    docs = spark.createDataFrame([(None if i == 6 else i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, start string, n_runs string")
    found = {r["doc_id"]: r for r in runs.periodic_runs(docs).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i in (0, 1, 2, 4):
        assert found[i][1:7] == (0, None, None, None, None, digest("")), i
    assert found[3][1:] == (1, 0, 13, 3, 4333, digest("0,13,3\n"), digest("a b c x")) and found[None][1:] == found[3][1:]
    assert found[5][1:] == (1, 0, 30_000, 1, 30_000_000, digest("0,30000,1\n"), digest("y"))
    assert runs.periodic_runs(docs.limit(0)).count() == 0
