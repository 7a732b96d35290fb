"""Toxicity by weak supervision: many word voters, a label model, a linear classifier.

Voters are whole words (lexicon voters) and word beginnings, in one word or in several
different ones (pattern voters), that occur mostly in documents labelled toxic. None is trusted by itself: a generative model
with the true class as its hidden variable estimates from the votes alone how often each
voter fires in either class. Voters that fire together more often than their accuracies
explain (``lose``, ``loser``) share one vote's weight. The classifier learns from the
model's posterior labels and scores any text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift.llm.corpus import fit_logistic, labelled_sample, map_texts, sigmoid
from launchlift.session import materialize, ship_package

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Voters by term, their weights, and the score of a text on which none fires.

    A term is a word and a space, the beginning of one word, or that of several and ``+``.
    """

    voters: dict[str, int]
    weights: tuple[float, ...]
    intercept: float


def terms_of(words: Iterable[str]) -> set[str]:
    """Terms of different words."""
    beginnings = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
    return {w + " " for w in words} | {b + "+" if n > 1 else b for b, n in beginnings.items()}


def fired(text: str, voters: dict[str, int], gate: set[str]) -> list[int]:
    """Voters that fire on a text; ``gate`` has the first four letters of every term."""
    near = [w for w in set(WORD.findall(text.lower())) if w[:4] in gate]
    return sorted({voters[t] for t in terms_of(near) if t in voters}) if near else []


def gate_of(voters: dict[str, int]) -> set[str]:
    return {t.rstrip(" +")[:4] for t in voters}


def mine_voters(train: DataFrame, min_precision: float) -> dict[str, tuple[float, float]]:
    """Terms with at least ``min_precision`` of their documents toxic.

    Rare terms may be in a few toxic documents by chance, and there are many of them. A term
    counts if its log-likelihood ratio against an even spread exceeds the log of the number of
    terms under test, so about a tenth of a chance term is to be expected among all. Each comes
    with its share of the clean and of the toxic documents.
    """
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("documents", T.LongType())])

    def count(_, texts):
        found = Counter()
        for text in texts:
            found.update(terms_of(set(WORD.findall(text.lower()))))
        return {"term": list(found), "documents": list(found.values())}

    toxic, clean = (
        map_texts(train.where(F.col("label") == label), count, schema).groupBy("term").agg(F.sum("documents").alias(name))
        for label, name in ((1, "toxic"), (0, "clean"))
    )
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}
    even = sizes[1] / (sizes[0] + sizes[1])
    both = materialize(toxic.where("toxic > 1").join(clean, "term", "left").fillna(0, ["clean"]))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / even) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - even))
    ).otherwise(0)
    sure = both.where((share >= min_precision) & (surprise > math.log(10 * max(both.count(), 1))))
    best = sure.orderBy("term").collect()  # terms of the bounded sample
    return {r["term"]: (r["clean"] / sizes[0], r["toxic"] / sizes[1]) for r in best}


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, expected: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior probability of the hidden class for every row of a 0/1 vote matrix.

    ``counts`` says how many documents have each row's votes. Expectation maximisation over how often
    each voter fires in either class. ``expected`` has those rates as first guessed, clean above
    toxic; they count as much as the votes, which keeps voters of rare languages from being taken
    for noise. A voter that doesn't fire abstains; that all abstain is evidence of its own. What two
    voters' joint firing exceeds under independence given the class is their residual correlation; a
    voter's evidence is divided by the correlation that it shares with all voters.
    """
    silent = ~votes.any(axis=1)
    votes, n = np.column_stack([votes, silent]), counts.sum()
    expected = np.column_stack([expected, [1 - prior / 10, 0.1]])
    sizes = np.array([[1 - prior], [prior]]) * n
    rates, shared, posterior = expected, np.ones(votes.shape[1]), np.full(len(votes), prior)
    for _ in range(steps):
        rates = rates.clip(0.1 / n, 1)
        new = sigmoid(votes @ (np.log(rates[1] / rates[0]) / shared) + np.log(prior / (1 - prior)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
        by_class = np.stack([1 - posterior, posterior])
        rates = (by_class * counts @ votes + expected * sizes) / ((by_class * counts).sum(axis=1, keepdims=True) + sizes)
        residual = (votes - by_class.T @ rates) * np.sqrt(counts)[:, None]
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
        correlation = np.abs(residual.T @ residual) / np.outer(spread, spread)
        shared = np.where(correlation > 0.7, correlation, 0).sum(axis=1).clip(1)
    return posterior


def voters_of(firing: list[list[int]], terms: int) -> np.ndarray:
    """Voter of each term, given the terms that fire together: terms that always do are one voter."""
    where: list[list[int]] = [[] for _ in range(terms)]
    for row, own in enumerate(firing):
        for term in own:
            where[term].append(row)
    number: dict[tuple[int, ...], int] = {}
    return np.array([number.setdefault(tuple(rows), len(number)) for rows in where])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, min_precision: float = 0.85
) -> ToxicityModel:
    """Fit voters, label model and classifier on a bounded sample of labelled documents.

    Every term that passes the test becomes a voter, or part of one. Without any usable label or
    voter, the model gives every text a score of 0.
    """
    train = labelled_sample(docs, labels, "toxic", max_training_rows)
    mined = mine_voters(train, min_precision)
    if not mined:
        return ToxicityModel({}, (), -40.0)
    index = {t: i for i, t in enumerate(mined)}
    gate = gate_of(index)
    schema = T.StructType([T.StructField("votes", T.ArrayType(T.IntegerType()))])
    rows = map_texts(train, lambda _, texts: {"votes": [fired(t, index, gate) for t in texts]}, schema)
    rows = rows.groupBy("votes").count().orderBy("votes").collect()
    firing, counts = [r["votes"] for r in rows], np.array([r["count"] for r in rows], dtype=float)
    voter = voters_of(firing, len(index))
    votes = np.zeros((len(rows), voter.max() + 1))
    for i, own in enumerate(firing):
        votes[i, voter[own]] = 1
    share = train.agg(F.avg("label")).first()[0]
    first = np.unique(voter, return_index=True)[1]  # terms of one voter have equal rates
    expected = np.array(list(mined.values()))[first].T
    posterior = label_model(votes, counts, min(max(share, 0.001), 0.999), expected)
    weights = fit_logistic(np.column_stack([votes, np.ones(len(votes))]), posterior, ridge=0.1, counts=counts)
    return ToxicityModel(dict(zip(index, voter.tolist(), strict=True)), tuple(weights[:-1].tolist()), float(weights[-1]))


SCORE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` in 0..1 for every row; null and empty texts score lowest.

    Rows that share an id are scored each by its own text.
    """
    voters, gate = model.voters, gate_of(model.voters)
    weights = np.array(model.weights)

    def score(ids, texts):
        raised = [weights[fired(t, voters, gate)].sum() if voters else 0.0 for t in texts]
        return {"doc_id": ids, "score": sigmoid(np.array(raised, dtype=float) + model.intercept)}

    return map_texts(docs, score, SCORE_SCHEMA)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    ship_package(docs.sparkSession)
    voters, gate = model.voters, gate_of(model.voters)
    at = docs.columns.index("text")
    limit = np.log(threshold / (1 - threshold)) - model.intercept

    def run(batches):
        for batch in batches:
            raised = [
                sum(model.weights[i] for i in fired(t or "", voters, gate)) if voters else 0.0
                for t in batch.column(at).to_pylist()
            ]
            yield batch.filter(pa.array(np.array(raised, dtype=float) < limit))

    return docs.mapInArrow(run, docs.schema)
