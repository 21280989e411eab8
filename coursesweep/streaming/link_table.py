"""A stored table of all links in current content, kept up to date while content changes stream in.

Extracting links is the costly part of every link report. Here each version's body is parsed
when it arrives; the links of items that don't change are kept as they are. An item's links
are one row of the stored table, so a newer version replaces them all at once, also by none.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions import links as L
from coursesweep.session import lasting_path
from coursesweep.sources.keyed import KeyedTable
from coursesweep.sources.tables import table_path
from coursesweep.streaming.changes import state_folder, take_in_changes

ITEM_LINKS = (
    "pk1 bigint, dtmodified timestamp_ntz, crsmain_pk1 bigint, "
    "links array<struct<tag:string,raw_url:string,url:string,rule:string>>"
)


def update_link_table(
    spark: SparkSession, changes_path: str, state_dir: str, files_per_batch: int = 1_000, site: SiteProfile = DEFAULT_SITE,
    whole: bool = False,
) -> DataFrame:
    """Take in every change file now available under ``changes_path``; return the table's links.

    One row per link of each item's newest version: item_pk1, course_pk1, position, tag, raw_url, url, rule, bad and
    item_modified. However changes are ordered and split into files, the table is the same in the end.
    ``state_dir``, ``files_per_batch`` and ``whole`` are those of ``run_hardlinks_stream``.
    """
    state_dir = state_folder(spark, state_dir.rstrip("/"), whole)
    items = KeyedTable(spark, f"{state_dir}/links", ITEM_LINKS, "pk1", "dtmodified")

    def take(batch: DataFrame) -> int:
        return items.upsert(batch.select("pk1", "dtmodified", "crsmain_pk1", L.judged_links(L.link_array(F.col("main_data")), site.links).alias("links")))

    take_in_changes(spark, changes_path, state_dir, files_per_batch, take)
    return items.read().select("pk1", "crsmain_pk1", "dtmodified", F.posexplode("links").alias("position", "link")).select(
        F.col("pk1").alias("item_pk1"), F.col("crsmain_pk1").alias("course_pk1"), "position", "link.*",
        L.is_bad_rule(F.col("link.rule")).alias("bad"), F.col("dtmodified").alias("item_modified"),
    )


def stored_link_table(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The stored link table of an extract, on the shared storage, brought up to date with its content changes."""
    state_dir = lasting_path(spark, f"links-{zlib.crc32(root.rstrip('/').encode()):08x}")
    return update_link_table(spark, table_path(root, "course_contents"), state_dir, site=site, whole=True)
