"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``docs`` (doc_id, text) with their ``label``, for at most ``rows`` labelled ids, always the same ones.

    The ids are few enough to send to every task, so the documents aren't
    shuffled. Nulls aren't labels; of several labels for an id the highest holds.
    """
    few = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    few = few.agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(few), "doc_id")
