"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, the same ones every time.

    Rows are taken in the order of a hash of their id, so the sample is even over
    the corpus.  Its ids are few by construction and are broadcast.  Documents
    without a text count as empty; rows without an id or a label are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
        .where(F.col("label").isNotNull() & F.col("_id").isNotNull())
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id")
