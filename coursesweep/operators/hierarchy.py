"""Ancestor walks over a parent-pointer forest, all nodes at once.

Every node gets the labels of its ancestors (topmost first), its depth, its
topmost ancestor and whether the walk was cut short by a missing parent or a
cycle.

1. Only nodes that are a parent themselves (folders) are walked. In each round
   every folder asks the ancestor it has reached how far that one has come, and
   goes on from there, so the distance doubles and the number of rounds grows
   with the logarithm of the depth.
2. A round that brings no further folder to the top leaves only those on or below
   a cycle. These are told apart by hops as long as there are such folders.
3. All other nodes take the path of their parent, in one join.

Each round is written below the session's checkpoint folder and read back, so
plans stay short and a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.session import scratch_path

WALK_COLUMNS = ("id", "depth", "top_id", "labels", "broken", "in_cycle")
# A folder answers its children in this many groups, so that no task serves all of a large one.
CHILD_GROUPS = 16


def _saved(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "walk")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _asking(rows: DataFrame, key: str, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with ``found``: the row of ``table`` whose id is in column ``key``.

    Each id is looked up once a group of the rows that ask for it, then joined to the groups.
    """
    rows = rows.withColumn("child_group", F.pmod(F.xxhash64("id"), F.lit(CHILD_GROUPS)))
    asked = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("asked"), F.col("child_group").alias("asked_group")).distinct()
    answers = asked.join(table.select(F.col("id").alias("asked"), F.struct(*table.columns).alias("found")), "asked")
    return rows.join(answers, (F.col(key) == F.col("asked")) & (F.col("child_group") == F.col("asked_group")), how)


def _starts(rows: DataFrame, is_top, broken) -> DataFrame:
    """Where folders (id, parent, label) stand before the first round: at the top, or one step below ``next``."""
    return rows.select(
        "id", "label",
        F.when(~is_top, F.col("parent")).alias("next"),
        F.when(is_top, F.col("id")).alias("top_id"),
        F.array().cast("array<string>").alias("labels"),
        broken.alias("broken"),
    )


def _climb(state: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The folders that reach a top, and those that never do (None if there are none).

    ``labels`` holds the ancestors between a folder and its ``next``.
    """
    arrived, climbing = [state.where("next is null")], state.where("next is not null")
    left = climbing.count()
    while left:
        known = reduce(DataFrame.unionByName, [*arrived, climbing])
        moved = _saved(_asking(climbing, "next", known).select(
            "id", "label", "found.next", "found.top_id",
            F.concat("found.labels", F.array("found.label"), "labels").alias("labels"),
            "found.broken",
        ))
        arrived.append(moved.where("next is null"))
        climbing = moved.where("next is not null")
        before, left = left, climbing.count()
        if left == before:
            break
    return reduce(DataFrame.unionByName, arrived), climbing if left else None


def _walk_cycles(rest: DataFrame) -> DataFrame:
    """The walks of folders (id, parent, label) on or below cycles. They end before a folder repeats."""
    rows, reach = rest.count(), 1
    hops = rest.select("id", F.col("parent").alias("next"), F.col("id").alias("least"))
    while reach < rows:
        hops = _saved(_asking(hops, "next", hops).select("id", "found.next", F.least("least", "found.least").alias("least")))
        reach *= 2
    # No way to a cycle is longer than there are rows: all hops now end on one, and have been all around it.
    on_cycle = _saved(hops.select(F.col("next").alias("id")).distinct())
    cycles = rest.join(on_cycle, "id").join(hops.select("id", "least"), "id")
    # Cut at its smallest id, a cycle is a chain. Each member's walk is that chain, begun behind the member.
    chain, _ = _climb(_saved(_starts(cycles, F.col("id") == F.col("least"), F.lit(True))))
    chain = chain.select("id", "label", "top_id", F.size("labels").alias("place"))
    rings = chain.groupBy("top_id").agg(F.sort_array(F.collect_list(F.struct("place", "id", "label"))).alias("ring"))
    length, place = F.size("ring"), F.col("place")
    around = F.concat(F.slice("ring", place + 2, length), F.slice("ring", F.lit(1), place))
    members = _saved(chain.join(rings, "top_id").select(
        "id", "label",
        F.get("ring", (place + 1) % length)["id"].alias("top_id"),
        F.transform(around, lambda x: x["label"]).alias("labels"),
    ))
    marked = rest.join(on_cycle.withColumn("member", F.lit(True)), "id", "left")
    below, _ = _climb(_saved(_starts(marked, F.col("member").isNotNull(), F.lit(True))))
    below = _asking(below.where("id != top_id").select("id", "label", F.col("top_id").alias("entry"), "labels"), "entry", members)
    return members.unionByName(below.select("id", "label", "found.top_id", F.concat("found.labels", "labels").alias("labels")))


def _walk_folders(folders: DataFrame) -> DataFrame:
    """id, label, top_id, labels, broken, in_cycle of every folder (id, parent, label)."""
    known = _asking(folders, "parent", folders.select("id"), "left")
    is_top = F.col("found").isNull()
    walked, lost = _climb(_saved(_starts(known, is_top, is_top & F.col("parent").isNotNull())))
    walked = walked.select("id", "label", "top_id", "labels", "broken", F.lit(False).alias("in_cycle"))
    if lost is None:
        return walked
    cyclic = _walk_cycles(_saved(folders.join(lost.select("id"), "id", "left_semi")))
    return walked.unionByName(cyclic.withColumns({"broken": F.lit(True), "in_cycle": F.lit(True)}))


def ancestor_walk(spark: SparkSession, nodes: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Walk every node of ``nodes(id, parent, label)`` to its topmost ancestor.

    ``id`` must be unique. Returns ``id``, ``depth`` (ancestors found),
    ``top_id`` (topmost ancestor found, or the node itself), ``labels`` (the
    ancestors' labels from the top down to the direct parent), ``broken`` (the
    walk ended at a missing parent or a cycle) and ``in_cycle`` (the walk from
    this node revisits a node). With ``wanted(id)``, only the nodes in it are returned.
    """
    nodes = _saved(nodes.select("id", "parent", "label"))
    parents = nodes.where("parent is not null").select(F.col("parent").alias("id")).distinct()
    folders = _walk_folders(_saved(nodes.join(parents, "id", "left_semi")))
    leaves = nodes.join(parents, "id", "left_anti")
    if wanted is not None:
        leaves = leaves.join(wanted, "id", "left_semi")
    below = leaves.where("parent is not null")
    found = F.col("found").isNotNull()
    below = _asking(below, "parent", folders, "left").select(
        "id",
        F.coalesce("found.top_id", "id").alias("top_id"),
        F.when(found, F.concat("found.labels", F.array("found.label"))).otherwise(F.array().cast("array<string>")).alias("labels"),
        F.coalesce("found.broken", F.lit(True)).alias("broken"),
        F.coalesce("found.in_cycle", F.lit(False)).alias("in_cycle"),
    )
    tops = leaves.where("parent is null").select(
        "id", F.col("id").alias("top_id"), F.array().cast("array<string>").alias("labels"),
        F.lit(False).alias("broken"), F.lit(False).alias("in_cycle"),
    )
    if wanted is not None:
        folders = folders.join(wanted, "id", "left_semi")
    every = folders.drop("label").unionByName(below).unionByName(tops)
    return every.withColumn("depth", F.size("labels")).select(*WALK_COLUMNS)
