"""Labelled documents to learn from, and scoring of whole tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Labelled rows that a classifier is fitted on at most.
SAMPLE_ROWS = 8_000


def held_out(key: str = "doc_id") -> Column:
    """True for the third of keys whose labels are kept for measuring, never for learning."""
    return F.coalesce(F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that are not held out.

    The labels are chosen first, by the hash of their key, and only they are
    sent to the documents, which are not shuffled.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("label"))
        .filter(F.col("_id").isNotNull() & F.col("label").isNotNull() & ~held_out("_id"))
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label").limit(rows)


def fit_in_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray], object]) -> object:
    """What ``fit`` makes of the texts and labels of a bounded ``sample``, run in a task; only the model comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, np.array(labels, np.int64)))])], ["model"])

    together = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"))
    found = together.mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([], np.zeros(0, np.int64))


def with_score(docs: DataFrame, score: Callable[[pa.Array], dict[str, pa.Array]], columns: str) -> DataFrame:
    """``docs`` with what ``score`` makes of each batch of texts; ``columns`` are their names and types.

    Rows keep their partitions.  Columns of ``docs`` with the same names are replaced.
    """
    names = [c.split()[0] for c in columns.split(", ")]
    kept = docs.drop(*names)
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = score(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(made[n] for n in names)], [*batch.schema.names, *names])

    extra = kept.sparkSession.createDataFrame([], columns).schema
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *extra.fields]))


def keep_rows(docs: DataFrame, good: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``good`` is true, with all columns as they are."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(good(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def rank_quality(scores: np.ndarray, labels: np.ndarray) -> float:
    """Area under the ROC curve; ties count half."""
    values, place = np.unique(scores, return_inverse=True)
    ones, zeros = (np.bincount(place, weights=labels == k, minlength=len(values)) for k in (1, 0))
    below = np.cumsum(zeros) - zeros
    return float((ones * (below + zeros / 2)).sum() / max(ones.sum() * zeros.sum(), 1))
