"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursesweep.session import file_system, scratch_path

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that ``stored`` has written for the result being made, if they go with it.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's checkpoint folder and read back.

    Steps that several later jobs read are kept this way, so a lost executor
    costs only the tasks it was running, never the steps before them. What was
    shuffled to make the table is deleted once it is written, as nothing reads
    it again; otherwise the shuffles of all steps would lie on disk together.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    if _steps.get() is not None:
        _steps.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, as a stored table. The tables that ``build`` stored on the way are deleted."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        df = build()
    finally:
        _steps.reset(outer)
    result = stored(df, name)
    for path in steps:
        files, place = file_system(df.sparkSession, path)
        files.delete(place, True)
    return result


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the given order, from 0. Rows are counted by partition, never brought into one task."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "in-order"
    )
    part = F.shiftright("place", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over a row for each partition
    parts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.sum("n").over(earlier).alias("before"))
    return rows.join(parts, part == F.col("part")).withColumn(
        "place", F.col("place") - F.shiftleft("part", 33) + F.coalesce("before", F.lit(0))
    ).drop("part", "before")
