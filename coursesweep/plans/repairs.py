"""Links that lead to stored files: those inside deployed HTML files, what they mean and who uses a file.

HTML files are parsed like content bodies, in the scan of ``file_bodies``: a file's links are
read once and then dealt to all items that deploy it, so no body is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions import links as L
from coursesweep.functions.sizes import size_mb
from coursesweep.plans.links import current_links, exploded_links, html_file_items
from coursesweep.plans.storage import media_file_rows
from coursesweep.session import scratch_path
from coursesweep.sources.export import stored_report
from coursesweep.sources.tables import LmsTables


def file_links(t: LmsTables, site: SiteProfile) -> DataFrame:
    """One row per link of each file's text: files_pk1, position (0-based), tag, raw_url, url, rule, bad."""
    return exploded_links(t["file_bodies"].select("files_pk1", L.link_array(F.col("body")).alias("links")), site)


def greedy_file_links(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The bad links inside deployed HTML files, which the greedy hard-link report can only flag by name.

    One row per link and item that deploys its file, in all terms. Files without a stored text give none.
    """
    t = LmsTables(spark, root)
    bad = file_links(t, site).where("bad").select("files_pk1", "position", "url", "rule")
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), "course_id")
    return html_file_items(t, site).distinct().join(bad, "files_pk1").join(courses, "crsmain_pk1", "left").select(
        "course_id", "item_pk1", "files_pk1", "link_name", "position", "url", "rule"
    )


def _links_to_store(t: LmsTables, site: SiteProfile) -> DataFrame:
    """Judged links of items and deployed HTML files that name the content store, by source and source_pk1."""
    columns = ["position", "raw_url", "url", "rule", "bad"]
    items = current_links(t, site=site).select(F.lit("item").alias("source"), F.col("item_pk1").alias("source_pk1"), *columns)
    deployed = html_file_items(t, site).select("files_pk1").distinct()
    files = file_links(t, site).join(deployed, "files_pk1", "left_semi").select(
        F.lit("file").alias("source"), F.col("files_pk1").alias("source_pk1"), *columns
    )
    return items.unionByName(files).where(L.leads_to_store(F.col("raw_url")))


def _paths(t: LmsTables) -> DataFrame:
    return t["xyf_urls"].select(F.col("full_path").alias("target_path"), "file_id").distinct()


def hardlink_repairs(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """For each bad link into the content store, the stored file it means and the managed link to put in its place.

    Covers the links of current items and, each file once, of deployed HTML files. ``status`` is
    ``missing`` where nothing is stored under the link's path, ``trash`` for a deleted file, else ``repairable``.
    """
    t = LmsTables(spark, root)
    bad = _links_to_store(t, site).where("bad").withColumn("target_path", L.store_path(F.col("raw_url")))
    stored = t["xyf_files"].groupBy("file_id").agg(F.min(F.coalesce(F.col("mime_type") == "trash", F.lit(False))).alias("trash"))
    found = bad.join(_paths(t), "target_path", "left").join(stored, "file_id", "left")
    status = F.when(F.col("trash").isNull(), "missing").when(F.col("trash"), "trash").otherwise("repairable")
    return found.withColumn("status", status).select(
        "source", "source_pk1", "position", "url", "target_path", "file_id", "status",
        F.when(F.col("status") == "repairable", L.managed_link(F.col("file_id"), site.links)).alias("managed_url"),
    )


def repaired_content(spark: SparkSession, root: str, path: str | None = None, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Write the text of every content item and HTML file with its repairable links replaced by managed ones.

    Only the values of those links change, so the texts can be put back into the courses. The originals are left alone. The
    texts go to the folder ``path``, by default a new one on the shared storage. Columns: source, source_pk1,
    ``repaired`` (links replaced) and ``text``.
    """
    t = LmsTables(spark, root)
    entry = F.struct("position", "managed_url")
    repairs = hardlink_repairs(spark, root, site).where(F.col("status") == "repairable").groupBy("source", "source_pk1").agg(
        F.map_from_entries(F.collect_list(entry)).alias("new")
    )
    # Read twice below, once for each kind of text.
    repairs = stored_report(repairs, scratch_path(spark, "repairs"))
    of = lambda source, key: repairs.where(F.col("source") == source).select("source", F.col("source_pk1").alias(key), "new")
    items = t.current_contents("main_data", where=lambda versions: versions.join(of("item", "pk1"), "pk1", "left_semi"))
    items = items.join(of("item", "pk1"), "pk1").select("source", F.col("pk1").alias("source_pk1"), "new", F.col("main_data").alias("text"))
    files = t["file_bodies"].join(of("file", "files_pk1"), "files_pk1").select("source", F.col("files_pk1").alias("source_pk1"), "new", F.col("body").alias("text"))
    texts = items.unionByName(files).select(
        "source", "source_pk1", F.size("new").cast("long").alias("repaired"), L.with_links(F.col("text"), F.col("new")).alias("text")
    )
    path = path or scratch_path(spark, "repaired-content")
    texts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def media_file_usage(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """For each file of the media report, how many items, HTML files and courses link to it.

    A link leads to a file by its id, if managed, or by any of the file's paths. Those are the links
    to change when the file moves to a streaming service.
    """
    t = LmsTables(spark, root)
    media = media_file_rows(t, None, site.media_mb_threshold, site.media_extensions, site).select("full_path", "file_id", "file_size")
    links = _links_to_store(t, site).select("source", "source_pk1", "rule", "url", L.store_path(F.col("raw_url")).alias("target_path"))
    by_id = links.where(F.col("rule") == "managed").select("source", "source_pk1", L.managed_store_id(F.col("url")).alias("file_id"))
    by_path = links.where(F.col("rule") != "external").join(_paths(t), "target_path").select("source", "source_pk1", "file_id")
    targets = by_id.unionByName(by_path).join(media.select("file_id"), "file_id", "left_semi").distinct()

    items = t.current_contents("crsmain_pk1").select(F.lit("item").alias("source"), F.col("pk1").alias("source_pk1"), "crsmain_pk1")
    files = html_file_items(t, site).select(F.lit("file").alias("source"), F.col("files_pk1").alias("source_pk1"), "crsmain_pk1")
    used = targets.join(items.unionByName(files), ["source", "source_pk1"]).groupBy("file_id").agg(
        *[F.countDistinct(F.when(F.col("source") == source, F.col("source_pk1"))).alias(name) for source, name in (("item", "items"), ("file", "html_files"))],
        F.countDistinct("crsmain_pk1").alias("courses"),
    )
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("items", "html_files", "courses")]
    return media.join(used, "file_id", "left").select(
        F.col("full_path").alias("file_path"), "file_id", size_mb(F.col("file_size")).alias("size_mb"), *counts
    )
