"""Writing small hand-made extracts for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from coursesweep.sources.schemas import SCHEMAS, TABLE_NAMES


def write_extract(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every extract table under ``folder``; tables not given are empty."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
