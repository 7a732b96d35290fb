"""Quality scores learned from pairwise preferences between documents.

A Bradley-Terry model says that document i is preferred to j with probability
``sigmoid(s_i - s_j)``. Each labelled good document is preferred to bad ones; the score is
linear in features of the text, so the model is a logistic regression on differences of
features. The cut between good and bad is a quantile of the training scores. All labelled
documents count; Spark pairs them in groups and fits the regression over all pairs.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift.llm.corpus import map_texts, sigmoid, training_labels
from launchlift.session import materialize

#: A line's share of capitals, digits and so on counts by itself from this many bytes.
LINE_BYTES = 40
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"

GROUPS = np.zeros((256, 6))
for column, members in enumerate(
    (range(65, 91), range(97, 123), range(48, 58), SYMBOLS, b".,;:?'\"()-", range(128, 256))
):
    GROUPS[list(members), column] = 1


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the score that separates good from bad."""

    center: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    cut: float


def features(text: str) -> np.ndarray:
    """What a text is made of: shares of character groups over all of it and in its worst line,
    words that repeat, their mean length, how well it compresses, its length."""
    raw = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUPS / max(len(raw), 1)
    lines = [line for line in raw.split(b"\n") if len(line) >= LINE_BYTES]
    sizes = np.array([len(line) for line in lines]) if lines else np.array([1])
    symbols = np.array([len(line) - len(line.translate(None, SYMBOLS)) for line in lines] or [0]) / sizes
    capitals = np.array([len(line) - len(line.translate(None, bytes(range(65, 91)))) for line in lines] or [0]) / sizes
    words = raw.split()
    repeats = sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1)
    return np.array(
        [
            *np.sqrt(shares),
            np.sqrt(symbols.max()),
            np.sqrt(capitals.max()),
            np.sqrt(repeats),
            len(set(words)) / np.sqrt(len(words) + 1),
            len(raw) / (len(words) + 1) / 10,
            len(zlib.compress(raw, 1)) / (len(raw) + 20),
            np.log1p(len(raw)),
        ]
    )


FEATURES_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))])
#: Documents that are paired with each other, and how many of the rarer label each group has at least.
GROUP_ROWS, RARER_ROWS = 10_000, 100


def pair_up(pairs_per_row: int):
    """Differences between documents of one group; every document is in ``pairs_per_row`` pairs or more."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, good = np.stack(rows["features"].to_list()), rows["label"].to_numpy() == 1
        values, good = (v[np.lexsort([*values.T, rows["doc_id"].to_numpy()])] for v in (values, good))
        draw = np.random.default_rng([7, int(key[0])])
        sides = [draw.permutation(np.flatnonzero(side)) for side in (good, ~good)]
        if not all(map(len, sides)):
            return pd.DataFrame({"difference": [], "preferred": []})
        pairs = pairs_per_row * max(map(len, sides))
        # Each repetition of the smaller side begins elsewhere, so that partners change.
        better, worse = (np.concatenate([np.roll(s, k) for k in range(-(-pairs // len(s)))])[:pairs] for s in sides)
        preferred = np.arange(pairs) % 2  # either one may come first in a pair
        difference = (values[better] - values[worse]) * (2 * preferred - 1)[:, None]
        return pd.DataFrame({"difference": list(difference), "preferred": preferred.astype(float)})

    return run


def train_quality(docs: DataFrame, labels: DataFrame, pairs_per_row: int = 4, ridge: float = 1.0) -> QualityModel:
    """Fit on all labelled documents that aren't held out, each paired with some of the other label.

    Without labels of both kinds, the model gives every text the same score.
    """
    measured = map_texts(docs, lambda ids, texts: {"doc_id": ids, "features": [features(t) for t in texts]}, FEATURES_SCHEMA)
    train = materialize(measured.join(training_labels(labels, "quality"), "doc_id"))
    width = len(features(""))
    each = [F.col("features")[i] for i in range(width)]
    found = train.agg(
        F.count("label"), F.coalesce(F.sum("label"), F.lit(0)), F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each))
    )
    total, good, center, scale = found.first()
    if good in (0, total):
        return QualityModel((0.0,) * width, (1.0,) * width, (0.0,) * width, 0.0)
    scale = [s + 1e-6 for s in scale]
    standard = F.array(*[(value - c) / s for value, c, s in zip(each, center, scale, strict=True)])
    train = train.withColumn("features", standard)

    groups = -(-total // GROUP_ROWS)
    rarer, fewer = (1, good) if 2 * good < total else (0, total - good)
    # Where one label is too rare for every group to have enough of it, its documents are in several groups.
    copies = min(groups, -(-RARER_ROWS * groups // fewer))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == rarer, copies - 1).otherwise(0)))
    group = F.pmod(F.xxhash64("doc_id") % groups + F.col("copy"), F.lit(groups))
    grouped = train.select("*", copy.alias("copy")).withColumn("group", group)
    pairs = grouped.groupBy("group").applyInPandas(pair_up(pairs_per_row), "difference array<double>, preferred double")
    pairs = materialize(pairs).select(array_to_vector("difference").alias("difference"), "preferred")
    regression = LogisticRegression(
        featuresCol="difference", labelCol="preferred", regParam=ridge / pairs.count(), fitIntercept=False,
        standardization=False, tol=1e-9,
    )
    weights = regression.fit(pairs).coefficients.toArray().tolist()
    score = sum(F.col("features")[i] * w for i, w in enumerate(weights))
    # The cut lies between the scores that as many documents are below as there are bad ones.
    around = [(total - good + side) / total for side in (-0.5, 0.5)]
    below, above = train.agg(F.percentile_approx(score, around, 100_000)).first()[0]
    cut = below + (above - below) * good / total
    return QualityModel(tuple(center), tuple(scale), tuple(weights), cut)


SCORE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])


def score_quality(docs: DataFrame, model: QualityModel, at_cut: float = 0.3) -> DataFrame:
    """``doc_id`` and ``score`` in 0..1 for every row; a text at the model's cut scores ``at_cut``.

    Null texts count as empty ones, which are scored by the same features.
    """
    center, scale, weights = (np.array(v) for v in (model.center, model.scale, model.weights))
    shift = np.log(at_cut / (1 - at_cut)) - model.cut

    def score(ids, texts):
        values = np.array([features(t) for t in texts]).reshape(-1, len(center))
        return {"doc_id": ids, "score": sigmoid((values - center) / scale @ weights + shift)}

    return map_texts(docs, score, SCORE_SCHEMA)
