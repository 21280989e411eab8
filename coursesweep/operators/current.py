"""Latest-version and group-maximum operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(
    versions: DataFrame,
    key: str,
    ts: str,
    cols: Sequence[str],
    where: Column | Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per ``key``: the version with the greatest ``ts``.

    Versions equal in (key, ts) must be copies of each other. Plan: the latest
    timestamp per key is a narrow aggregation (key and timestamp only, combined
    map-side); the versions, optionally narrowed by ``where`` (a predicate or a
    function of the versions, e.g. a semi join), join it on the key
    alone, so both sides are hash-partitioned and sorted on ``key``. Copies are then
    removed by ``key``, in that order and without comparing the other columns, which may
    hold whole bodies. Late-arriving older versions never win, whatever the file order.
    """
    latest = versions.groupBy(key).agg(F.max(ts).alias("_latest_ts"))
    if where is None:
        rows = versions
    elif isinstance(where, Column):
        rows = versions.where(where)
    else:
        rows = where(versions)
    keep = [key, ts] + [c for c in cols if c not in (key, ts)]
    rows = rows.select(*keep)
    # ">=" against the maximum means "equal", but unlike "==" it is not turned
    # into a second join key, so the join stays partitioned on ``key`` alone and
    # removing the copies below needs no exchange of its own.
    current = (
        rows.join(latest, key)
        .where(F.col(ts) >= F.col("_latest_ts"))
        .drop("_latest_ts")
        .dropDuplicates([key])
    )
    out = [key] + [c for c in cols if c != key]
    return current.select(*out)


def rows_at_group_max(
    rows: DataFrame, group: Sequence[str], value: str, maxima: DataFrame | None = None
) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum; ties kept, nulls never match.

    The maxima come from a partial aggregation (one row per group per task before
    the shuffle) and are joined back, instead of a window over the group: a group
    holding a third of all rows would otherwise land in a single task. Adaptive
    execution splits that group's partition on the join side if needed. A
    caller may pass precomputed (and already filtered) ``maxima`` with columns
    ``group + ['_max']``.
    """
    if maxima is None:
        maxima = rows.groupBy(*group).agg(F.max(value).alias("_max"))
    return (
        rows.join(maxima, list(group))
        .where(F.col(value) == F.col("_max"))
        .drop("_max")
    )
