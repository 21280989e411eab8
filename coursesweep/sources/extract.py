"""Loading a raw LMS extract: declared schemas, validation, quarantine, current state.

For every table the loader

1. reads the files with the declared schema (checked against the files first),
2. turns empty strings into nulls (the source database has no empty string),
3. marks a row bad when a column that must be filled is null, and writes bad
   rows to one quarantine table as ``(table_name, row)`` with the row as JSON,
4. publishes the good rows as the table's current state: ``course_contents``
   keeps the latest version of each item, the other tables drop exact repeats.

Outputs are written with ``mode("overwrite")``, so a rerun after a stop
replaces what an interrupted run left instead of appending to it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursesweep.operators.current import latest_versions
from coursesweep.session import lasting_path
from coursesweep.sources.schemas import FILLED, REPORT_TABLES, SCHEMAS
from coursesweep.sources.tables import read_table, table_path


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every empty string column value becomes null."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c != "", c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def bad_row(name: str) -> F.Column:
    """True when a column that must be filled is null."""
    out = F.lit(False)
    for col in FILLED[name]:
        out = out | F.col(col).isNull()
    return out


def current_state(name: str, good: DataFrame) -> DataFrame:
    """The published form of a table's good rows."""
    if name == "course_contents":
        return latest_versions(good, "pk1", "dtmodified", [f.name for f in SCHEMAS[name].fields])
    return good.distinct()


def load_lms_extract(
    spark: SparkSession, root: str, out: str | None = None, tables: tuple[str, ...] = REPORT_TABLES
) -> DataFrame:
    """Validate and publish an extract; returns per-table counts.

    Writes ``<out>/current/<table>.parquet``, a folder that every report reads like a raw
    extract, and ``<out>/quarantine``, a table of ``(table_name, row)``
    partitioned by table name. ``out`` defaults to a folder that belongs to this extract,
    beside the session's checkpoints, so a rerun replaces it. Rows are counted while they are
    written. Returns ``table_name, rows_read, rows_bad, rows_current``.
    """
    out = (out or lasting_path(spark, f"lms-extract-{zlib.crc32(root.rstrip('/').encode())}")).rstrip("/")
    counts = []
    for name in tables:
        raw = blank_to_null(read_table(spark, root, name))
        flagged = raw.withColumn("_bad", bad_row(name))
        read, published = Observation(), Observation()
        # One partition folder per table, replaced whole (also when now empty).
        flagged.observe(read, F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad")).where("_bad").select(
            F.to_json(F.struct(*raw.columns)).alias("row")
        ).write.mode("overwrite").parquet(f"{out}/quarantine/table_name={name}")
        good = current_state(name, flagged.where(~F.col("_bad")).drop("_bad"))
        good.observe(published, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(table_path(f"{out}/current", name))
        counts.append((name, read.get["rows"], read.get["bad"], published.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_bad long, rows_current long")
