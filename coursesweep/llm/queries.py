"""The operators applied to a folder's ``documents``, with digests in place of long outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.llm import (
    byte_bpe, exact_dedup, jaccard_join, line_dedup, packing, personal_data, quality, sharding, simhash_dedup, substring_dedup, toxicity,
)

SHARDS = 16
# The id that ends a document in packed sequences.
END = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document which one of its text stays, by a new digest index."""
    return exact_dedup.new_index(spark).add(_table(spark, root, "documents"))


def _joined(spans: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by kind in the given order, then by start."""
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(kinds) for x in (kind, k)])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("k"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in each document, a digest of the spans in standard form, and all spans."""
    docs = _table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    count = lambda kind: F.size(F.filter("standard", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
        F.sha2(_joined(F.col("standard"), personal_data.KINDS), 256).alias("base_sha256"),
        _joined(F.concat("standard", "added"), personal_data.KINDS).alias("spans"),
    )


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without its source's boilerplate lines, and how many lines it had and lost."""
    docs = line_dedup.remove_boilerplate(_table(spark, root, "documents"))
    return docs.select("doc_id", "source", "lines_total", "lines_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic. A third of the ids is held out from training, to measure on."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt to SHARDS shards whose numbers of rows differ by one at most."""
    text = F.col("text").cast("binary")
    docs = _table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    dealt = sharding.assign_shards(docs, [F.col("doc_id"), F.col("text_crc32")], SHARDS)
    return dealt.withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document stand in packed training sequences."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(_table(spark, root, "documents"), file.read(), END).drop("ids")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's quality and whether it is kept."""
    found = quality.judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is removed as a passage of an earlier one, and a digest of the rest."""
    found = substring_dedup.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of byte-level tokens, and digests of them, of the text they decode to and of their offsets."""
    return byte_bpe.round_trip(_table(spark, root, "documents"), byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken")))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint as hexadecimal digits, and the group of those close to it."""
    found = simhash_dedup.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
