"""Tables that hold the newest version of each key, updated in place of being rewritten.

Rows lie in buckets by a hash of their key. An update writes only the buckets in which
something changes, beside the old ones, and then declares valid which folder holds
every bucket. So readers see the table either before an update or after it, and an update
that is cut off changes nothing. One job may write at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursesweep.session import scratch_path
from coursesweep.sources.releases import Releases


class KeyedTable:
    """The newest row of each ``key`` by ``version``, in the folder ``path`` on shared storage.

    ``buckets`` is fixed when the table gets its first rows, by default as the session's number of shuffle
    partitions; a bucket should fit into one task's memory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str, version: str, buckets: int | None = None):
        self.spark, self.releases, self.key, self.version = spark, Releases(spark, path), key, version
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _valid(self) -> dict[int, int]:
        """For each bucket that has rows the release in which it was written last."""
        last = self.releases.last()
        if not last:
            return {}
        found = self.releases.about(last)
        self.buckets = found["buckets"]
        return {int(bucket): release for bucket, release in found["written"].items()}

    def _read(self, written: dict[int, int]) -> DataFrame:
        folders = [f"{self.releases.folder(release)}/bucket={bucket}" for bucket, release in sorted(written.items())]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table as the last complete update left it."""
        return self._read(self._valid())

    def upsert(self, changes: DataFrame) -> int:
        """Takes in the ``changes`` that are newer than what the table has for their key; returns the number of buckets written.

        Of several versions of a key the newest counts; rows equal in key and version must be copies. So
        repeated changes and older versions that come late change nothing, and no file is written for
        them. Rows without key or version are left out.
        """
        written = self._valid()
        key, version = self.key, F.col(self.version)
        bucket = F.pmod(F.hash(key), F.lit(self.buckets)).alias("bucket")
        # What is new is settled on keys and versions alone; the other columns are read once, when they are written.
        newest = changes.groupBy(key).agg(F.max(version).alias("newest"))
        newer = newest.join(self._read(written).select(key, version.alias("known")), key, "left")
        newer = newer.where(F.col(key).isNotNull() & F.expr("newest is not null and (known is null or newest > known)")).select(key, "newest", bucket)
        place = scratch_path(self.spark, "newer")
        newer.write.parquet(place)
        newer = self.spark.read.parquet(place)
        touched = {row["bucket"] for row in newer.select("bucket").distinct().collect()}
        if not touched:
            return 0
        fresh = changes.select(*self.schema.names).join(newer.select(key, "newest"), key).where(version >= F.col("newest")).dropDuplicates([key])
        old = self._read({k: release for k, release in written.items() if k in touched}).join(newer.select(key), key, "left_anti")
        merged = fresh.select(*self.schema.names, bucket).unionByName(old.select(*self.schema.names, bucket))
        release = self.releases.last() + 1
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self.releases.folder(release))
        self.releases.publish(release, {"buckets": self.buckets, "written": written | dict.fromkeys(touched, release)})
        return len(touched)
