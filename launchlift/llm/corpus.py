"""Helpers that the text operators share: texts in tasks, labelled samples, linear fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from launchlift.session import materialize, ship_package

ROWS_AT_ONCE = 1000


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null texts as empty ones."""
    return docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))


def map_texts(docs: DataFrame, compute: Callable[[list, list[str]], dict], schema: T.StructType) -> DataFrame:
    """Rows that ``compute(ids, texts)`` makes, as lists or arrays by column, a thousand documents at a time."""
    ship_package(docs.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type, from_pandas=False) for f in arrow_schema], schema=arrow_schema
                )

    return keyed_texts(docs).mapInArrow(run, schema)


def with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of ``changed(row, text)``, with the new text and its length in ``n_chars``."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def text_digest(text: Column) -> Column:
    """A 64-bit digest of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def document_key(doc_id: Column, digest: Column) -> Column:
    """``doc_id``, or a number from 2^62 on that follows from the text where there is none.

    So documents without an id stay apart, and come after all others.
    """
    return F.coalesce(doc_id.cast("long"), digest.bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62)))


def with_key(docs: DataFrame) -> DataFrame:
    """``row, key, digest``: every row whole, with the key of its document and its text's digest."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    digest = text_digest(docs["text"])
    return docs.select(row, document_key(docs["doc_id"], digest).alias("key"), digest.alias("digest"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled documents that aren't held out."""
    usable = F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    return labels.where(usable).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Training rows ``doc_id, text, label``: at most ``max_rows`` labelled documents that aren't held out.

    The sample is the rows with the smallest hash of their id, so it's the same in every
    run. It's small enough to broadcast; the texts are then found in one scan.
    """
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return materialize(keyed_texts(docs).join(F.broadcast(chosen), "doc_id"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    features: np.ndarray, target: np.ndarray, ridge: float, steps: int = 25, counts: np.ndarray | float = 1.0
) -> np.ndarray:
    """Weights that minimise the logistic loss against targets in 0..1, by Newton's method.

    ``counts`` says how often each row occurs.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = sigmoid(features @ weights)
        slope = features.T @ (counts * (p - target)) + ridge * weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights
