"""Tables that change rows are merged into: what they hold, and what an update leaves alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from coursesweep.plans import content, links
from coursesweep.sources.keyed import KeyedTable
from coursesweep.streaming import link_table

SCHEMA = "k long, at long, text string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_random_changes_in_any_order(spark, scratch):
    rng = random.Random(4)
    table = KeyedTable(spark, f"{scratch}/t", SCHEMA, "k", "at", buckets=5)
    assert table.read().count() == 0
    newest = {}
    for _ in range(6):
        batch = [(k, at, f"{k} at {at}") for k, at in ((rng.choice([None, *range(30)]), rng.choice([None, *range(8)])) for _ in range(12))]
        batch += batch[:3]
        for k, at, text in batch:
            if None not in (k, at) and at > newest.get(k, (-1, ""))[0]:
                newest[k] = at, text
        changes = spark.createDataFrame(batch, SCHEMA)
        table.upsert(changes)
        assert _rows(table.read()) == sorted(((k, *v) for k, v in newest.items()), key=str)
        assert table.upsert(changes) == 0
    # Another reader finds the same, with the number of buckets that the table was made with.
    assert _rows(KeyedTable(spark, f"{scratch}/t", SCHEMA, "k", "at").read()) == _rows(table.read())


def test_update_writes_only_what_changes(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, "k", "at", buckets=50)
    table.upsert(spark.range(500).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("at"), F.lit("old").alias("text")))
    assert table.upsert(spark.createDataFrame([(7, 2, "new"), (7, 1, "late"), (8, 0, "late")], SCHEMA)) == 1
    assert len(glob.glob(f"{scratch}/data/release=2/bucket=*")) == 1
    assert table.read().where("text = 'new'").count() == 1 and table.read().count() == 500
    # An update that was cut off before it was declared valid is not seen, and the next one takes its place.
    os.makedirs(f"{scratch}/data/release=3/bucket=0")
    assert table.read().count() == 500
    assert table.upsert(spark.createDataFrame([(1000, 1, "more")], SCHEMA)) == 1
    assert table.read().count() == 501


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_current_content(spark, scratch, dataset):
    """An extract merged in two halves, the newer one first, gives the latest version of every item."""
    versions = spark.read.parquet(f"{data_dir(dataset)}/course_contents.parquet")
    expected = _rows(versions.join(versions.groupBy("pk1").agg(F.max("dtmodified").alias("dtmodified")), ["pk1", "dtmodified"]).select(versions.columns).distinct())
    assert _rows(content.content_current_state(spark, data_dir(dataset))) == expected
    middle = dt.datetime(2015, 1, 1)
    for half in (F.col("dtmodified") >= middle, F.col("dtmodified") < middle):
        found = content.content_current_state(spark, {"course_contents": versions.where(half)}, f"{scratch}/state")
    assert _rows(found) == expected


def test_link_table_of_changes_in_any_order(spark, scratch):
    root, rng = data_dir("sf0.001"), random.Random(2)
    inventory = links.link_inventory(spark, root).join(links.link_verdicts(spark, root), ["item_pk1", "position"])
    columns = ["item_pk1", "course_pk1", "position", "tag", "raw_url", "url", "rule", "bad"]
    expected = _rows(inventory.select(columns))
    versions = spark.read.parquet(f"{root}/course_contents.parquet")
    part = F.pmod(F.hash("pk1", "dtmodified", F.lit(rng.random())), F.lit(3))
    for k in range(3):
        versions.where(part == k).coalesce(1).write.parquet(f"{scratch}/changes/{k}")
        found = link_table.update_link_table(spark, f"{scratch}/changes/*", f"{scratch}/state", files_per_batch=1)
    assert _rows(found.select(columns)) == expected
    assert _rows(link_table.stored_link_table(spark, root)) == _rows(found)
    newest = versions.groupBy(F.col("pk1").alias("item_pk1")).agg(F.max("dtmodified").alias("item_modified"))
    assert found.join(newest, ["item_pk1", "item_modified"]).count() == len(expected)
    # Run again, nothing is read or written.
    before = sorted(glob.glob(f"{scratch}/state/**", recursive=True))
    link_table.update_link_table(spark, f"{scratch}/changes/*", f"{scratch}/state")
    assert sorted(glob.glob(f"{scratch}/state/**", recursive=True)) == before


def test_newer_version_replaces_all_links(spark, scratch):
    """Made-up bodies: one loses its links, one moves to another course."""
    rows = [(1, 5, "<a href='/courses/x'>", 1), (2, 5, "<a href='/a'><img src='b'>", 1), (1, 5, "none", 2), (2, 6, "<a href='/c'>", 3), (2, 5, "<a href='/late'>", 2)]
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/course_contents.parquet").schema
    for k, (pk, course, body, day) in enumerate(rows):
        row = (pk, None, course, "t", "h", "Y", body, dt.datetime(2014, 1, 1), dt.datetime(2014, 1, day))
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/changes/{k}")
    found = link_table.update_link_table(spark, f"{scratch}/changes/*", f"{scratch}/state", files_per_batch=2)
    assert [(r["item_pk1"], r["course_pk1"], r["raw_url"]) for r in found.collect()] == [(2, 6, "/c")]
