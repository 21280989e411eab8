"""Reading the LMS tables straight from the live database over JDBC.

The source database is read in parallel key slices: Spark opens one
connection per slice, each running ``SELECT ... WHERE <key range>``, so a
large table streams into many tasks instead of one cursor. Columns are cast to
the declared schema (database numbers arrive as decimals) and empty strings,
which the source database stores as null, are left as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.sources.schemas import SCHEMAS


def key_slices(key: str, lower: int, upper: int, slices: int) -> list[str]:
    """``slices`` contiguous, non-overlapping key-range predicates covering every key.

    The first and last slice are open-ended so keys outside ``[lower, upper]``
    and null keys are still read.
    """
    if slices < 1 or upper < lower:
        raise ValueError("need at least one slice and lower <= upper")
    step = max(1, -(-(upper - lower + 1) // slices))
    bounds = list(range(lower, upper + 1, step))[1:slices]
    preds = []
    prev = None
    for b in bounds:
        preds.append(f"{key} < {b}" if prev is None else f"{key} >= {prev} AND {key} < {b}")
        prev = b
    preds.append(f"{key} >= {prev} OR {key} IS NULL" if prev is not None else "1 = 1")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    schema_prefix: str = "",
    key: str = "pk1",
    lower: int = 0,
    upper: int = 0,
    slices: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One LMS table read over JDBC in ``slices`` key ranges, cast to its declared schema."""
    table = f"{schema_prefix}{name}"
    predicates = key_slices(key, lower, upper, slices)
    raw = spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )
