"""Content-item queries: current state, versions, handlers, files, tree paths, assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions.filters import content_type_filter
from coursesweep.functions.terms import term_of
from coursesweep.operators.hierarchy import ancestor_walk
from coursesweep.session import lasting_path
from coursesweep.sources.keyed import KeyedTable
from coursesweep.sources.schemas import SCHEMAS
from coursesweep.sources.tables import LmsTables, files_digest, table_path


PATH_SEPARATOR = " > "


def current_content_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of every content item's latest version, in the folder ``path``."""
    return KeyedTable(spark, path, SCHEMAS["course_contents"], "pk1", "dtmodified")


def content_current_state(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge an extract of content changes into the current-state table, and return that: the latest version of every item.

    With ``path``, the folder of a table that lives on, successive extracts are merged into it: newer versions
    replace older ones, and only the parts of the table in which something changes are written. By default
    each extract has a table of its own on the shared storage. Running again with the same extract changes nothing.
    """
    if path is None:
        path = lasting_path(spark, f"current-content-{files_digest(spark, [table_path(root, 'course_contents')])}")
    table = current_content_table(spark, path)
    table.upsert(LmsTables(spark, root)["course_contents"])
    return table.read()


def _hash_pair(col):
    """Two independent hashes (xxHash64 and Murmur3, 96 bits together) of a non-null value."""
    return F.when(col.isNotNull(), F.xxhash64(col)), F.when(col.isNotNull(), F.hash(col))


def content_versions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items edited at least once: versions, first and last edit, and what changed.

    Values are compared through a pair of independent hashes: the versions of an
    item differ exactly when the smallest and largest hash pair differ (barring
    a 96-bit collision). The versions are reduced to narrow fixed-width rows in
    the scan, hash-partitioned by item once, and both the distinct count and the
    per-item aggregate reuse that partitioning; bodies never cross the shuffle.
    """
    versions = LmsTables(spark, root)["course_contents"]
    body64, body32 = _hash_pair(F.col("main_data"))
    avail64, avail32 = _hash_pair(F.col("available_ind"))
    narrow = versions.select(
        "pk1", "dtmodified",
        body64.alias("b64"), body32.alias("b32"), avail64.alias("a64"), avail32.alias("a32"),
        F.col("main_data").isNull().alias("no_body"),
    ).repartition("pk1")
    summary = narrow.groupBy("pk1").agg(
        F.countDistinct("dtmodified").alias("versions"),
        F.min("dtmodified").alias("first_modified"),
        F.max("dtmodified").alias("last_modified"),
        *[f(c).alias(f"_{f.__name__}_{c}") for c in ("b64", "b32", "a64", "a32") for f in (F.min, F.max)],
        F.max(~F.col("no_body")).alias("_some_body"),
        F.max("no_body").alias("_some_null"),
    )

    def differs(c):
        return F.col(f"_min_{c}") != F.col(f"_max_{c}")

    body_changed = F.col("_some_body") & (differs("b64") | differs("b32") | F.col("_some_null"))
    return summary.where(F.col("versions") >= 2).select(
        "pk1", "versions", "first_modified", "last_modified",
        (differs("a64") | differs("a32")).alias("availability_changed"),
        body_changed.alias("body_changed"),
    )


def handler_usage_census(spark: SparkSession, root: str) -> DataFrame:
    """Current items, available items and courses per term and content handler."""
    t = LmsTables(spark, root)
    items = t.current_contents("crsmain_pk1", "cnthndlr_handle", "available_ind")
    terms = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), term_of(F.col("course_id")).alias("term"))
    return items.join(terms, "crsmain_pk1", "left").groupBy("term", F.col("cnthndlr_handle").alias("handler")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("available_ind") == "Y", 1)).alias("available_items"),
        F.countDistinct("crsmain_pk1").alias("courses"),
    )


def deployed_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Files attached to current content items, with course and availability."""
    t = LmsTables(spark, root)
    items = t.current_contents("crsmain_pk1", "cnthndlr_handle", "available_ind")
    bridge = t["course_contents_files"].select(F.col("course_contents_pk1").alias("pk1"), "files_pk1").distinct()
    files = t["files"].select(F.col("pk1").alias("files_pk1"), "link_name", "file_size")
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), "course_id")
    return (
        items.join(bridge, "pk1")
        .join(files, "files_pk1")
        .join(courses, "crsmain_pk1", "left")
        .select(
            "course_id", F.col("pk1").alias("item_pk1"), F.col("cnthndlr_handle").alias("handler"),
            "available_ind", "files_pk1", "link_name", "file_size",
        )
    )


# ---------------------------------------------------------------- content tree

def display_title(title, site: SiteProfile = DEFAULT_SITE):
    """A title as shown in a breadcrumb: placeholder labels replaced, null as empty."""
    out = title
    for placeholder, label in site.title_labels:
        out = F.replace(out, F.lit(placeholder), F.lit(label))
    return F.coalesce(out, F.lit(""))


def item_walk(
    spark: SparkSession, t: LmsTables, site: SiteProfile = DEFAULT_SITE, wanted: DataFrame | None = None
) -> DataFrame:
    """The ancestor walk of every current item, or of those in ``wanted(id)`` (see ``operators.hierarchy``)."""
    nodes = t.current_contents("parent_pk1", "title").select(
        F.col("pk1").alias("id"), F.col("parent_pk1").alias("parent"),
        display_title(F.col("title"), site).alias("label"),
    )
    return ancestor_walk(spark, nodes, wanted)


def item_paths(
    spark: SparkSession, t: LmsTables, site: SiteProfile = DEFAULT_SITE, wanted: DataFrame | None = None
) -> DataFrame:
    """item_pk1, depth, top_pk1, path, broken, in_cycle for every current item, or for those in ``wanted(id)``."""
    walk = item_walk(spark, t, site, wanted)
    return walk.select(
        F.col("id").alias("item_pk1"),
        F.col("depth").cast("int").alias("depth"),
        F.col("top_id").alias("top_pk1"),
        F.array_join("labels", PATH_SEPARATOR).alias("path"),
        "broken",
        "in_cycle",
    )


def content_item_paths(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Every current item's folder breadcrumb and depth, walking parent links to the top."""
    t = LmsTables(spark, root)
    courses = t.current_contents("crsmain_pk1").select(F.col("pk1").alias("item_pk1"), F.col("crsmain_pk1").alias("course_pk1"))
    return item_paths(spark, t, site).join(courses, "item_pk1").select(
        "item_pk1", "course_pk1", "depth", "top_pk1", "path", "broken"
    )


def content_tree_integrity(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per course: items, folders, deepest path, dangling and foreign parents, cyclic items."""
    t = LmsTables(spark, root)
    items = t.current_contents("parent_pk1", "crsmain_pk1", "cnthndlr_handle")
    parents = items.select(F.col("pk1").alias("parent_pk1"), F.col("crsmain_pk1").alias("_parent_course"))
    with_parent = items.where("parent_pk1 is not null").join(parents, "parent_pk1", "left").unionByName(
        items.where("parent_pk1 is null"), allowMissingColumns=True
    )
    walk = item_paths(spark, t, site).select(F.col("item_pk1").alias("pk1"), "depth", "in_cycle")
    facts = with_parent.join(walk, "pk1")
    return facts.groupBy(F.col("crsmain_pk1").alias("course_pk1")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("cnthndlr_handle") == site.folder_handler, 1)).alias("folders"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("parent_pk1").isNotNull() & F.col("_parent_course").isNull(), 1)).alias("dangling"),
        F.count(F.when(F.col("_parent_course") != F.col("crsmain_pk1"), 1)).alias("foreign_parent"),
        F.count(F.when(F.col("in_cycle"), 1)).alias("in_cycle"),
    )


# ---------------------------------------------------------------- assessments

def _test_items(t: LmsTables, site: SiteProfile) -> DataFrame:
    return t.current_contents(
        "crsmain_pk1", where=content_type_filter(F.col("cnthndlr_handle"), site.test_handler_like)
    ).select(
        F.col("pk1").alias("item_pk1"), F.col("crsmain_pk1").alias("item_course_pk1")
    )


def _assessment_links(t: LmsTables, site: SiteProfile) -> DataFrame:
    return (
        t["link"]
        .where(F.col("link_source_table") == site.assessment_table)
        .select(F.col("course_contents_pk1").alias("item_pk1"), F.col("link_source_pk1").alias("assessment_pk1"))
        .distinct()
    )


def assessment_link_resolution(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Each test-link item resolved to the assessments it deploys, with broken links flagged."""
    t = LmsTables(spark, root)
    assessments = t["course_assessment"].select(
        F.col("pk1").alias("assessment_pk1"),
        F.col("crsmain_pk1").alias("assessment_course_pk1"),
        F.col("force_completion_ind").alias("force_completion"),
    )
    resolved = (
        _test_items(t, site)
        .join(_assessment_links(t, site), "item_pk1", "left")
        .join(assessments, "assessment_pk1", "left")
    )
    status = (
        F.when(F.col("assessment_pk1").isNull(), "no_link")
        .when(F.col("assessment_course_pk1").isNull(), "missing_assessment")
        .when(F.col("assessment_course_pk1") != F.col("item_course_pk1"), "other_course")
        .otherwise("ok")
    )
    return resolved.select(
        "item_pk1", "item_course_pk1", "assessment_pk1", "assessment_course_pk1", "force_completion",
        status.alias("status"),
    )


def assessments_not_deployed(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Force-completion assessments that no current test item deploys."""
    t = LmsTables(spark, root)
    deployed = _assessment_links(t, site).join(_test_items(t, site), "item_pk1", "left_semi").select(
        F.col("assessment_pk1").alias("pk1")
    )
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), "course_id")
    return (
        t["course_assessment"]
        .where(F.col("force_completion_ind") == "Y")
        .join(deployed, "pk1", "left_anti")
        .join(courses, "crsmain_pk1", "left")
        .select(F.col("pk1").alias("assessment_pk1"), "course_id", "title")
    )
