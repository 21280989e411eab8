"""Set-level operators shared by the reports: anti joins, lookups, first-per-group, sorted pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesweep.session import checkpoint_dir, scratch_path

# Most rows that ``sorted_pairs`` sends to every executor, and the pairs that one task makes.
MOST_SENT_ROWS = 500_000
PAIRS_PER_TASK = 500_000


def not_in(rows: DataFrame, col: str, valid: DataFrame, valid_col: str) -> DataFrame:
    """Rows whose ``col`` is ``NOT IN`` the valid values, with SQL null semantics.

    A single null among the valid values makes ``NOT IN`` unknown for every row,
    so no row passes; a null ``col`` passes only when the valid set is empty.
    This is the safe reading for a deletion list. Spark plans a literal
    ``NOT IN`` subquery as a broadcast null-aware anti join, which must hold the
    whole valid set in memory; here it is a plain anti join (free to shuffle)
    guarded by two scalar aggregates over the valid set.
    """
    valid_rows = valid.agg(F.count(F.lit(1))).scalar()
    valid_nulls = valid.agg(F.count(F.when(F.col(valid_col).isNull(), 1))).scalar()
    missing = rows.join(
        valid.select(F.col(valid_col).alias("_valid_key")).where(F.col("_valid_key").isNotNull()),
        F.col(col) == F.col("_valid_key"),
        "left_anti",
    )
    return missing.where((valid_nulls == 0) & (F.col(col).isNotNull() | (valid_rows == 0)))


def single_entry_id(entries: DataFrame, condition: Column, id_col: str) -> Column:
    """Scalar subquery: ``id_col`` of the one entry matching ``condition``.

    Null when nothing matches; the job fails when several entries match, as a
    scalar subquery must. Used where the meaning requires one entry, such as a
    folder named by its full path.
    """
    return entries.where(condition).select(id_col).scalar()


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, alias: str,
    skip_nulls: bool = False,
) -> DataFrame:
    """Per group, ``value`` of the row that sorts first by ``order``.

    With ``skip_nulls`` rows whose value is null are passed over (their
    ordering key is null, which ``min_by`` ignores); a group with no value
    gives null. ``min_by`` is combined map-side, so each task ships one row
    per group however skewed the groups are.
    """
    key = F.struct(*[F.col(c) for c in order])
    if skip_nulls:
        key = F.when(F.col(value).isNotNull(), key)
    return rows.groupBy(*group).agg(F.min_by(F.col(value), key).alias(alias))


def sorted_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``left`` joined with ``right`` on ``on``, sorted by columns of ``left``.

    Where a key has many rows on both sides, there are far more pairs than rows. So ``left`` is
    sorted, and each of its tasks makes its pairs in that order from all of ``right``: no pair is
    shuffled or sorted. Only a ``right`` of more than ``MOST_SENT_ROWS`` rows is joined and sorted as usual.
    """
    spark = left.sparkSession
    checkpoint_dir(spark)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    right = saved(right, "pairs-right")
    if right.count() > MOST_SENT_ROWS:
        return left.join(right, on).orderBy(*order)
    matches = right.groupBy(*on).agg(F.count("*").alias("_matches"))
    left = saved(left.join(matches, on), "pairs-left")
    pairs = left.agg(F.sum("_matches")).first()[0] or 0
    tasks = pairs // PAIRS_PER_TASK + 1
    # A checkpoint keeps the order of its rows, which the optimizer would drop as needless below a join.
    in_order = left.drop("_matches").repartitionByRange(tasks, *order).sortWithinPartitions(*order).checkpoint()
    return in_order.join(F.broadcast(right), on)
