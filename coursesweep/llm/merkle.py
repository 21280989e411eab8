"""A manifest of a dataset: a Merkle tree over its rows, with a proof for each row.

Rows are leaves, named by a digest of their values. Each group's leaves stand in the order of
their key; every two consecutive nodes are digested into one, until one is left for the group.
The groups' digests, in order, are combined likewise into the root of the dataset.

What is stored is addressed by content: a record for each digest with the digests that it was
made from, STEPS levels further down, so a tree over a billion rows has four layers of records.
Proofs are made from the records alone, beginning at the root. Requests for leaves go down
together, layer by layer, by the digits of their rank. On each level the child that isn't on
the way joins the path of the requests that pass by; read from below, the path leads from
the leaf to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from coursesweep.llm.stored import numbered, stored

STEPS = 8
SPAN = 1 << STEPS

_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over all values: each ``-`` if null, else its number of UTF-8 bytes, ``:`` and the value as text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to. It is the manifest's root if the row is unchanged."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


class Manifest(NamedTuple):
    """``leaves`` (g, n, rank, leaf, row), and the ``layers`` of records below the ``root`` and below each group's digest."""

    leaves: DataFrame
    top: list[DataFrame]
    groups: list[DataFrame]
    root: str | None


def _levels(children: list[str], steps: int) -> list[list[str]]:
    """The children and the ``steps`` levels above them."""
    levels = [children]
    for _ in range(steps):
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def _record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [_levels(c, s)[-1][0] for c, s in zip(batch.column("children").to_pylist(), batch.column("steps").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], [*batch.schema.names, "digest"])


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Layers of records over ``nodes`` (g, n, rank, digest), the highest first. Of each g the highest has one record."""
    layers, most = [], 2
    while most > 1:
        steps = F.least(F.lit(STEPS), F.ceil(F.log2("n"))).cast("int")
        records = nodes.groupBy("g", "n", F.floor(F.col("rank") / SPAN).alias("rank")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"]).alias("children")
        )
        records = records.select("g", F.ceil(F.col("n") / SPAN).alias("n"), "rank", steps.alias("steps"), "children")
        layer = stored(records.mapInArrow(_record, "g long, n long, rank long, steps int, children array<string>, digest string"), "records")
        layers.insert(0, layer)
        nodes = layer.select("g", "n", "rank", "digest")
        most = nodes.agg(F.max("n")).first()[0] or 0
    return layers


def build(rows: DataFrame, group: str, key: str) -> Manifest:
    """The manifest of ``rows``, which have their digest in the column ``leaf`` and may have any others.

    Leaves of a group stand by ``key``, then digest; groups by their value. Nulls come first and
    are a group like others. Repeated rows are leaves of their own. Without rows there is no root.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", F.struct("*").alias("row"))
    rows = numbered(rows, "group", "key", "leaf")
    groups = rows.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = stored(numbered(groups, "group").select("group", "first", "n", F.col("place").alias("g")), "groups")
    known = groups.withColumnRenamed("group", "known")
    leaves = rows.join(known, F.col("group").eqNullSafe(F.col("known"))).select(
        "g", "n", (F.col("place") - F.col("first")).alias("rank"), "leaf", "row"
    )
    below = _grown(leaves.withColumnRenamed("leaf", "digest"))
    tops = below[0].select(F.lit(0).cast("long").alias("g"), F.lit(groups.count()).cast("long").alias("n"), F.col("g").alias("rank"), "digest")
    above = _grown(tops)
    root = above[0].select("digest").first()
    return Manifest(leaves, above, below, root and root["digest"])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each request of a record: the digest it goes on from, and its path from there up to the root."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            get = lambda name: row.column(name)[0].as_py()
            levels, steps, above = _levels(get("children"), get("steps")), get("steps"), get("path")
            digits, before, after = get("digits"), [], []
            for digit in digits:
                for level in range(steps):
                    at = digit >> level
                    beside = levels[level][at ^ 1 : (at ^ 1) + 1]
                    before.append(beside[0] if at & 1 else "")
                    after.append(beside[0] if beside and not at & 1 else "")
                before += [step["before"] for step in above]
                after += [step["after"] for step in above]
            length = steps + len(above)
            path = pa.ListArray.from_arrays(
                np.arange(len(digits) + 1, dtype=np.int32) * length,
                pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]),
            )
            found = pa.StructArray.from_arrays([pa.array([levels[0][d] for d in digits], pa.string()), path], ["digest", "path"])
            found = pa.ListArray.from_arrays(np.array([0, len(digits)], np.int32), found)
            kept = [row.column(name) for name in ("g", "subroot", "requests")]
            yield pa.RecordBatch.from_arrays([*kept, found], ["g", "subroot", "requests", "found"])


def _descended(start: DataFrame, layers: list[DataFrame], requests: DataFrame) -> DataFrame:
    """(g, rank, row, digest, path, subroot) of all ``requests`` (g, rank, row), from ``start`` (g, rank, digest, path, subroot)."""
    for k, layer in enumerate(layers):
        last = k == len(layers) - 1
        own = F.floor(F.col("rank") / SPAN ** (len(layers) - 1 - k))
        wanted = requests.select("g", own.alias("rank"), *(["row"] if last else []))
        wanted = wanted if last else wanted.distinct()
        wanted = wanted.groupBy("g", F.floor(F.col("rank") / SPAN).alias("above")).agg(F.collect_list(F.struct(*wanted.columns[1:])).alias("requests"))
        records = layer.select("digest", "steps", "children").dropDuplicates(["digest"])
        met = start.join(records, "digest").withColumnRenamed("rank", "above").join(wanted, ["g", "above"]).select(
            "g", "subroot", "requests", "path", "steps", "children",
            F.transform("requests", lambda r: (r["rank"] % SPAN).cast("int")).alias("digits"),
        )
        schema = StructType(met.schema.fields[:3]).add("found", DataType.fromDDL(f"array<struct<digest:string,path:{_PATH}>>"))
        start = met.mapInArrow(_found, schema).select("g", "subroot", F.inline(F.arrays_zip("requests", "found"))).select(
            "g", "subroot", "requests.*", "found.*"
        )
    return start


def prove(manifest: Manifest) -> DataFrame:
    """For each row of the manifest (``row``) its ``leaf``, the ``subroot`` of its group, the ``root``, and its ``path``.

    The path has a step for each level from the leaf up: the digests that stand before and
    after the row's own node in what is digested there, or empty strings.
    """
    spark = manifest.leaves.sparkSession
    nothing = F.array().cast(_PATH).alias("path")
    long = lambda name: F.lit(0).cast("long").alias(name)
    start = spark.range(1 if manifest.root else 0).select(
        long("g"), long("rank"), F.lit(manifest.root).cast("string").alias("digest"), nothing, F.lit("").alias("subroot")
    )
    groups = manifest.groups[0].select(long("g"), F.col("g").alias("rank"), F.lit(0).alias("row"))
    start = _descended(start, manifest.top, groups).select(F.col("rank").alias("g"), long("rank"), "digest", "path", F.col("digest").alias("subroot"))
    found = _descended(start, manifest.groups, manifest.leaves.select("g", "rank", "row"))
    return found.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "path")
