"""From raw documents to packed training sequences.

Toxic documents go, then boilerplate lines, then all but one document of each group of
near-duplicates; personal data is masked, and what is left is packed. Every stage reads what
the one before has written. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.llm import jaccard_join, line_dedup, packing, personal_data, toxicity
from coursesweep.llm.queries import END
from coursesweep.llm.stored import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the folder's ``labels`` don't make look toxic."""
    return toxicity.remove_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that much of their source has."""
    return line_dedup.remove_boilerplate(docs).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; of rows with one id or none, only copies go."""
    # Written out, since a row read again may get another number.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = stored(docs.select(row, F.monotonically_increasing_id().alias("number")), "numbered")
    groups = jaccard_join.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return personal_data.redact_personal_data(docs, personal_data.train(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens with the training sequence and the offset at which they belong."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read(), END)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
