"""Exact deduplication against a persistent index of digests.

The index is a table bucketed and sorted by the digest of the normalised text.
A batch of new documents is reduced to one row for each digest and joined with it
bucket by bucket, without moving the index; what it doesn't have is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.llm.stored import stored
from coursesweep.session import scratch_path

# The six ASCII white-space characters; texts that differ in nothing else are equal.
WHITE_SPACE = " \t\n\v\f\r"
_COLUMNS = "digest binary, keep_id long, copies long"


class DigestIndex:
    """Digests of all documents kept so far, in the folder ``path`` on shared storage.

    Opening an existing folder continues it; ``buckets`` must then be the same as before.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} ({_COLUMNS}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Takes in ``docs`` (doc_id, text) and tells for each document which one of its text stays.

        Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal
        if they are after deleting all ASCII white space; a null is an empty text.
        A text that the index has is dropped in favour of the document that
        brought it. Of new equal texts the one with most characters stays, then the
        smallest id. group_size counts the documents of this call with the text,
        and the one that stays if it came before. A repeated row counts once;
        other columns are ignored. Adding the same documents again changes nothing
        and returns the same, so a batch that was cut off can be repeated.
        """
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        digest = F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256))
        own = stored(docs.select(F.col("doc_id").cast("long"), F.length(text).alias("chars"), digest.alias("digest")), "digests")
        own = own.groupBy("digest", "doc_id").agg(F.max("chars").alias("chars"))
        best = F.min(F.struct((-F.col("chars")).alias("shorter"), "doc_id"))
        groups = own.groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies")).select("digest", F.col("best.doc_id").alias("keep_id"), "copies")
        new = groups.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        known = self.read().select("digest", F.col("keep_id").alias("stays")).hint("merge")
        earlier = F.when(F.col("keep_id").eqNullSafe(F.col("stays")), 0).otherwise(1)
        groups = groups.join(known, "digest").select("digest", "stays", (F.col("copies") + earlier).alias("group_size"))
        return own.join(groups, "digest").select(
            "doc_id",
            F.col("stays").alias("keep_id"),
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("stays")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder on the session's shared storage, with a bucket for each shuffle partition."""
    return DigestIndex(spark, scratch_path(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
