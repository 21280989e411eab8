"""Content-store audits: file catalog, media, orphaned folders, usage and size statistics.

``xyf_urls`` holds paths (a stored object may have several), ``xyf_files`` the
stored objects. Questions of the form "everything below a folder" are answered
with an equi-join on exploded folder prefixes (``functions.paths``), never a
range or cross join, so they shuffle like any keyed join and stay linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, TERM_PATTERN, SiteProfile, validate_term
from coursesweep.functions.filters import filename_match, is_live, large_or_media, media_name
from coursesweep.functions.paths import first_segment_after, folder_prefixes
from coursesweep.functions.sizes import size_mb
from coursesweep.operators.relational import not_in, single_entry_id
from coursesweep.sources.tables import LmsTables


def _catalog(t: LmsTables) -> DataFrame:
    return t["xyf_urls"].join(t["xyf_files"], "file_id")


def store_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every content-store path with its stored size, type and size in MB."""
    return _catalog(LmsTables(spark, root)).select(
        "full_path", "file_id", "file_name", "parent_id", "file_size", "mime_type",
        size_mb(F.col("file_size")).alias("size_mb"),
    )


# ---------------------------------------------------------------- media files

def media_file_rows(t: LmsTables, term: str | None, mb_threshold: int, extensions, site: SiteProfile) -> DataFrame:
    prefix = f"{site.courses_root}/" + (site.term_prefix(term) if term else "")
    keep = F.col("full_path").startswith(prefix) & large_or_media(
        F.col("file_name"), F.col("file_size"), F.col("mime_type"), extensions, mb_threshold
    )
    return _catalog(t).where(keep)


def media_files_report(
    spark: SparkSession, root: str, term: str | None = None,
    mb_threshold: int = DEFAULT_SITE.media_mb_threshold,
    extensions: tuple[str, ...] = DEFAULT_SITE.media_extensions,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Stored course files that are media over 1 MB, or any file over the threshold."""
    term = validate_term(term)
    rows = media_file_rows(LmsTables(spark, root), term, mb_threshold, extensions, site)
    return rows.select(
        F.col("full_path").alias("file_path"), "file_name",
        size_mb(F.col("file_size")).alias("size_mb"), "mime_type",
    )


def media_files_per_course(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The media-files report summarised per course folder."""
    rows = media_file_rows(LmsTables(spark, root), None, site.media_mb_threshold, site.media_extensions, site)
    return rows.groupBy(first_segment_after(F.col("full_path"), site.courses_root).alias("course_id")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_size").alias("largest"),
    )


def ereserve_rows(t: LmsTables, in_folder: Column, site: SiteProfile) -> DataFrame:
    """Library e-reserve HTML files (file_name, full_path) in the course folders for which ``in_folder`` is true."""
    return t["xyf_urls"].where(in_folder & filename_match(F.col("file_name"), site.ereserve_strict)).select("file_name", "full_path").distinct()


def ereserve_html_files(
    spark: SparkSession, root: str, term: str = DEFAULT_SITE.example_term, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Library e-reserve HTML files stored in one term's course folders."""
    term = validate_term(term, required=True)
    folder = f"{site.courses_root}/{site.term_prefix(term)}"
    return ereserve_rows(LmsTables(spark, root), F.col("full_path").startswith(folder), site)


# ---------------------------------------------------------------- folders

def children_of(t: LmsTables, folder_path: str) -> DataFrame:
    """Path rows directly under the entry whose full path is ``folder_path``.

    The folder's id is a scalar subquery: no entry gives no rows, two entries
    fail the job.
    """
    urls = t["xyf_urls"]
    folder_id = single_entry_id(urls, F.col("full_path") == folder_path, "file_id")
    return urls.where(F.col("parent_id") == folder_id)


def store_folder_listing(spark: SparkSession, root: str, path: str = DEFAULT_SITE.internal_root) -> DataFrame:
    """Direct children of one content-store folder, with stored size and type when known."""
    t = LmsTables(spark, root)
    return children_of(t, path).join(t["xyf_files"], "file_id", "left").select(
        "file_id", "file_name", "full_path", "file_size", "mime_type"
    )


def _orphans(t: LmsTables, folder_root: str, nulls_empty: bool) -> DataFrame:
    """Children of the root named after no course, joined to their stored object."""
    children = children_of(t, folder_root)
    courses = t.courses("course_id")
    if nulls_empty:
        orphans = not_in(children, "file_name", courses, "course_id")
    else:
        known = courses.select(F.col("course_id").alias("file_name")).where(F.col("file_name").isNotNull())
        orphans = children.join(known, "file_name", "left_anti")
    return orphans.join(t["xyf_files"], "file_id")


def orphaned_internal_report(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Internal course folders whose course no longer exists, largest first.

    The size is the folder entry's own stored size in MB (descendants are not
    added; see ``orphaned_internal_total_size``).
    """
    orphans = _orphans(LmsTables(spark, root), site.internal_root, nulls_empty=True)
    return orphans.orderBy(F.col("file_size").desc_nulls_last()).select(
        F.col("file_name").alias("course_id"), size_mb(F.col("file_size")).alias("size_mb"),
        F.col("full_path").alias("path"),
    )


def _subtree_usage(t: LmsTables, folders: DataFrame, include_self: bool) -> DataFrame:
    """Per folder (course_id, path): path rows below it and bytes of their distinct objects."""
    keys = folders.select(F.col("file_name").alias("course_id"), F.col("full_path").alias("path"))
    below = t["xyf_urls"].select(
        "file_id", F.explode(folder_prefixes(F.col("full_path"))).alias("path")
    )
    if include_self:
        below = below.unionByName(t["xyf_urls"].select("file_id", F.col("full_path").alias("path")))
    members = below.join(keys.select("path"), "path", "left_semi")
    entries = members.groupBy("path").agg(F.count(F.lit(1)).alias("entries"))
    sizes = (
        members.select("path", "file_id").distinct()
        .join(t["xyf_files"].select("file_id", "file_size"), "file_id")
        .groupBy("path").agg(F.sum("file_size").alias("bytes"))
    )
    zero = F.lit(0).cast("bigint")
    return keys.join(entries, "path", "left").join(sizes, "path", "left").select(
        "course_id", "path",
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("bytes", zero).alias("bytes"),
    )


def orphaned_course_folders(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Course folders under ``/courses`` whose course no longer exists, with what lies below them."""
    t = LmsTables(spark, root)
    return _subtree_usage(t, _orphans(t, site.courses_root, nulls_empty=False), include_self=False)


def orphaned_internal_total_size(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Each orphaned internal course folder with the space its whole subtree occupies."""
    t = LmsTables(spark, root)
    usage = _subtree_usage(t, _orphans(t, site.internal_root, nulls_empty=True), include_self=True)
    return usage.select("course_id", "path", "entries", F.col("bytes").alias("total_bytes"))


# ---------------------------------------------------------------- usage

def course_usage(t: LmsTables, site: SiteProfile, courses: DataFrame | None = None) -> DataFrame:
    """Per course (all of course_main, or the given ``courses(pk1, course_id)``): live
    files and bytes below ``/courses/<course_id>/``, and the media part."""
    courses = (t.courses("course_id") if courses is None else courses).select(
        F.col("pk1").alias("course_pk1"), "course_id",
        F.concat(F.lit(f"{site.courses_root}/"), F.col("course_id")).alias("folder"),
    )
    below_root = f"{site.courses_root}/"
    placed = t["xyf_urls"].where(F.col("full_path").startswith(below_root)).select(
        "file_id",
        media_name(F.col("file_name"), site.media_extensions).alias("_media"),
        F.explode(
            F.filter(folder_prefixes(F.col("full_path")), lambda p: p.startswith(below_root))
        ).alias("folder"),
    )
    live = t["xyf_files"].where(is_live(F.col("mime_type"))).select("file_id", "file_size")
    per_file = (
        placed.join(courses.select("folder", "course_pk1"), "folder")
        .groupBy("course_pk1", "file_id")
        .agg(F.max("_media").alias("_media"))
        .join(live, "file_id")
    )
    per_course = per_file.groupBy("course_pk1").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"),
        F.count(F.when(F.col("_media"), 1)).alias("media_files"),
        F.sum(F.when(F.col("_media"), F.col("file_size"))).alias("media_bytes"),
    )
    zero = F.lit(0).cast("bigint")
    return courses.join(per_course, "course_pk1", "left").select(
        "course_pk1", "course_id",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("bytes", zero).alias("bytes"),
        F.coalesce("media_files", zero).alias("media_files"),
        F.coalesce("media_bytes", zero).alias("media_bytes"),
    )


def course_storage_usage(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per course: live files and bytes in its course folder, and how much of that is media."""
    return course_usage(LmsTables(spark, root), site).drop("course_pk1")


def stale_course_storage(spark: SparkSession, root: str, as_of=None, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Stale non-credit courses ranked by the storage their deletion would free."""
    from coursesweep.plans.roster import DEFAULT_AS_OF, stale_course_rows

    t = LmsTables(spark, root)
    stale = stale_course_rows(t, as_of or DEFAULT_AS_OF, 365, site).select(
        "course_pk1", "course_id", "last_access"
    ).distinct()
    usage = course_usage(t, site, stale.select(F.col("course_pk1").alias("pk1"), "course_id")).select(
        "course_pk1", F.col("bytes").alias("course_bytes")
    )
    internal = (
        t["xyf_urls"]
        .where(F.col("full_path").startswith(f"{site.internal_root}/"))
        .select(F.col("full_path"), "file_id")
        .join(t["xyf_files"].select("file_id", "file_size"), "file_id")
        .select("full_path", F.col("file_size").alias("internal_bytes"))
    )
    out = (
        stale.withColumn("full_path", F.concat(F.lit(f"{site.internal_root}/"), F.col("course_id")))
        .join(usage, "course_pk1", "left")
        .join(internal, "full_path", "left")
    )
    return out.select(
        "course_id", "last_access", "course_bytes", "internal_bytes",
        (F.coalesce("course_bytes", F.lit(0)) + F.coalesce("internal_bytes", F.lit(0))).alias("total_bytes"),
    ).orderBy(F.col("total_bytes").desc(), "course_id")


# ---------------------------------------------------------------- size statistics

def term_of_path(full_path: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """The term of a path below ``/courses/<valid term>-INST00-``, null for any other."""
    inside = full_path.rlike(rf"\A{site.courses_root}/{TERM_PATTERN}-{site.institution}-")
    return F.when(inside, F.substring(full_path, len(site.courses_root) + 2, 4))


def term_file_candidates(t: LmsTables, site: SiteProfile) -> DataFrame:
    """Live, sized files below ``/courses/<valid term>-INST00-``, one row per path, with ``term``."""
    term = term_of_path(F.col("full_path"), site)
    scoped = t["xyf_urls"].where(term.isNotNull())
    return (
        scoped.join(t["xyf_files"], "file_id")
        .where(F.col("file_size").isNotNull() & is_live(F.col("mime_type")))
        .select(term.alias("term"), "full_path", "file_size", "mime_type")
    )


def large_file_top_k(spark: SparkSession, root: str, k: int = 100, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per term, the ``k`` largest live files in that term's course folders.

    ``row_number() <= k`` lets Spark insert a partial per-task top-k before the
    shuffle (WindowGroupLimit), so each task sends at most ``k`` rows per term.
    """
    rows = term_file_candidates(LmsTables(spark, root), site)
    w = Window.partitionBy("term").orderBy(F.col("file_size").desc(), F.col("full_path").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "term", F.col("rank").cast("int").alias("rank"), "full_path", "file_size", "mime_type"
    )


def file_size_quantiles_by_term(
    spark: SparkSession, root: str, accuracy: int = 10_000, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Per term: file count and approximate median, 90th and 99th percentile sizes.

    ``percentile_approx`` keeps a mergeable summary per term whose rank error is
    at most ``files / accuracy`` (0.01% by default), well inside 1%.
    """
    rows = term_file_candidates(LmsTables(spark, root), site)
    q = F.percentile_approx("file_size", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("term").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "term", "files",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def mime_type_census(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects and bytes per MIME type, including trashed and untyped objects."""
    files = LmsTables(spark, root)["xyf_files"]
    return files.groupBy("mime_type").agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("file_size"), F.lit(0).cast("bigint")).alias("bytes"),
        F.count(F.when(F.col("file_size").isNull(), 1)).alias("unsized"),
    )


def file_extension(file_name) -> F.Column:
    """Lower-cased text after the last dot, trailing white space ignored; null if none."""
    name = F.regexp_replace(file_name, r"\p{IsWhite_Space}+\z", "")
    ext = F.regexp_extract(name, r"(?s)\A.+\.([^.]+)\z", 1)
    return F.when(ext != "", F.lower(ext))


def extension_census(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Course-folder paths, distinct files and stored bytes per file extension."""
    t = LmsTables(spark, root)
    paths = t["xyf_urls"].where(F.col("full_path").startswith(f"{site.courses_root}/")).select(
        "file_id", file_extension(F.col("file_name")).alias("ext")
    )
    counts = paths.groupBy("ext").agg(
        F.count(F.lit(1)).alias("paths"), F.countDistinct("file_id").alias("files")
    )
    sizes = (
        paths.select("ext", "file_id").distinct()
        .join(t["xyf_files"].select("file_id", "file_size"), "file_id")
        .groupBy("ext").agg(F.sum("file_size").alias("bytes"))
    )
    return counts.join(sizes, counts["ext"].eqNullSafe(sizes["ext"]), "left").select(
        counts["ext"], "paths", "files", F.coalesce(sizes["bytes"], F.lit(0).cast("bigint")).alias("bytes")
    )

