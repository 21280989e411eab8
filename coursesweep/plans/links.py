"""Link audits over course content HTML: inventory, verdicts, hard-link reports.

Each version's body becomes a short array of links, or its first bad link, in the
stage that reads it. Only that is shuffled to find the current version of an item.
The hard-link reports reduce the rest with a map-side ``min_by``, so each task
ships at most one candidate per course however large a course is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile, validate_term
from coursesweep.functions import links as L
from coursesweep.functions.filters import body_search, content_type_filter, filename_match
from coursesweep.functions.terms import in_scanned_scope, term_of
from coursesweep.operators.relational import first_per_group
from coursesweep.sources.tables import LmsTables

HTML_FILE_MARKER = "HTML FILE"


# ---------------------------------------------------------------- building blocks

def current_links(t: LmsTables, *cols: str, site: SiteProfile | None = None) -> DataFrame:
    """One row per link of each current item: item_pk1, ``cols``, ``position`` (0-based), ``tag``, ``raw_url``.

    With ``site`` also what ``exploded_links`` adds. The newest version is picked by an aggregation over the links, not
    over the bodies. No later filter can move below it, so none makes the scan parse bodies twice.
    """
    version = F.struct(*cols, L.link_array(F.col("main_data")).alias("links"))
    versions = t["course_contents"].where("pk1 is not null").select("pk1", "dtmodified", version.alias("version"))
    items = versions.groupBy(F.col("pk1").alias("item_pk1")).agg(F.max_by("version", "dtmodified").alias("v"))
    return exploded_links(items.select("item_pk1", *[f"v.{c}" for c in cols], "v.links"), site)


def exploded_links(rows: DataFrame, site: SiteProfile | None = None) -> DataFrame:
    """One row per element of the column ``links``; with ``site`` also the normalised ``url``, its ``rule`` and ``bad``."""
    keys = [c for c in rows.columns if c != "links"]
    links = F.col("links") if site is None else L.judged_links(F.col("links"), site.links)
    found = rows.select(*keys, F.posexplode(links).alias("position", "link")).select(*keys, "position", "link.*")
    return found if site is None else found.withColumn("bad", L.is_bad_rule(F.col("rule")))


def _verdicts(t: LmsTables, site: SiteProfile) -> DataFrame:
    return current_links(t, "crsmain_pk1", site=site).withColumnRenamed("crsmain_pk1", "course_pk1")


def _course_terms(t: LmsTables) -> DataFrame:
    return t.courses("course_id").select(
        F.col("pk1").alias("course_pk1"), "course_id", term_of(F.col("course_id")).alias("term")
    )


# Courses whose keys are sent to every task that reads bodies; 8 bytes each.
MOST_SENT_COURSES = 1_000_000


def body_finding(site: SiteProfile = DEFAULT_SITE) -> Column:
    """A body's first bad link; only bodies that contain a lower-case ``<a`` are scanned."""
    return F.when(body_search(F.col("main_data"), "<a"), L.first_bad_link(F.col("main_data"), site.links))


def first_findings(items: DataFrame) -> DataFrame:
    """Per course (crsmain_pk1) the ``link_found`` of its lowest-key item that has a ``finding``, null if none has."""
    return first_per_group(items, ["crsmain_pk1"], ["pk1"], "finding", "link_found", skip_nulls=True)


def _course_first_bad(t: LmsTables, site: SiteProfile, courses: DataFrame | None = None) -> DataFrame:
    """Per course with a current item whose body contains a lower-case ``<a``: its finding.

    ``courses`` (pk1) limits which bodies are parsed: their keys go to the tasks that read
    bodies. Of more courses than MOST_SENT_COURSES the bodies are parsed first and only what is
    found in them is shuffled. No filter refers to the parsed value: it would be pushed into the
    scan and parse every body twice. Items without a finding get a null ordering key, which
    ``min_by`` skips.
    """
    keys = None if courses is None else courses.select(F.col("pk1").alias("crsmain_pk1"))
    few = keys is not None and keys.count() <= MOST_SENT_COURSES

    def parsed(versions: DataFrame) -> DataFrame:
        rows = versions.where(body_search(F.col("main_data"), "<a"))
        if few:
            rows = rows.join(F.broadcast(keys), "crsmain_pk1", "left_semi")
        rows = rows.select("pk1", "dtmodified", "crsmain_pk1", body_finding(site).alias("finding"))
        # Not a semi join, which the planner would move below the parsing, and so shuffle the bodies.
        return rows if few or keys is None else rows.join(keys.distinct(), "crsmain_pk1")

    return first_findings(t.current_contents("crsmain_pk1", "finding", where=parsed))


def with_course_ids(found: DataFrame, courses: DataFrame) -> DataFrame:
    """The findings (crsmain_pk1, link_found) of the given courses (pk1, course_id), without those that have none."""
    return found.where(F.col("link_found").isNotNull()).join(
        courses.select(F.col("pk1").alias("crsmain_pk1"), "course_id"), "crsmain_pk1"
    ).select("course_id", "link_found")


def html_file_markers(t: LmsTables, courses: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """One row (course_id, ``HTML FILE``) for each of the courses (pk1, course_id) that deploys HTML files."""
    return (
        html_file_items(t, site, courses)
        .select(F.col("crsmain_pk1").alias("pk1"))
        .distinct()
        .join(courses, "pk1")
        .select("course_id", F.lit(HTML_FILE_MARKER).alias("link_found"))
    )


def html_file_items(t: LmsTables, site: SiteProfile, courses: DataFrame | None = None) -> DataFrame:
    """Current available file items joined to the HTML files they deploy (not e-reserve pages)."""

    def deployable(versions: DataFrame) -> DataFrame:
        out = versions.where(
            content_type_filter(F.col("cnthndlr_handle"), site.file_handler, available=F.col("available_ind"))
        )
        if courses is not None:
            out = out.join(courses.select(F.col("pk1").alias("crsmain_pk1")), "crsmain_pk1", "left_semi")
        return out

    items = t.current_contents("crsmain_pk1", "available_ind", "cnthndlr_handle", where=deployable)
    bridge = t["course_contents_files"].select(
        F.col("course_contents_pk1").alias("pk1"), "files_pk1"
    ).distinct()
    files = t["files"].where(
        body_search(F.col("link_name"), ".htm") & filename_match(F.col("link_name"), site.ereserve_loose, negate=True)
    ).select(F.col("pk1").alias("files_pk1"), "link_name")
    return (
        items.select("pk1", "crsmain_pk1")
        .join(bridge, "pk1")
        .join(files, "files_pk1")
        .select(F.col("crsmain_pk1"), F.col("pk1").alias("item_pk1"), "files_pk1", "link_name")
    )


# ---------------------------------------------------------------- queries

def link_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every link target of every current content body: anchors first, then images."""
    return current_links(LmsTables(spark, root), "crsmain_pk1").select(
        "item_pk1", F.col("crsmain_pk1").alias("course_pk1"), "position", "tag", "raw_url"
    )


def link_verdicts(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Each extracted link normalised and classified by the ordered unmanaged-link rules."""
    return _verdicts(LmsTables(spark, root), site).select("item_pk1", "position", "url", "rule", "bad")


def bad_links_by_item(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Every bad link of every course and term, for follow-up by course staff."""
    t = LmsTables(spark, root)
    classified = current_links(t, "crsmain_pk1", "title", site=site).where("bad")
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), "course_id")
    return classified.join(courses, "crsmain_pk1", "left").select(
        "course_id", "item_pk1", "title", "position", "url", "rule"
    )


def link_rule_counts(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Links per term and verdict rule, to track link hygiene across terms."""
    t = LmsTables(spark, root)
    classified = _verdicts(t, site).join(_course_terms(t).select("course_pk1", "term"), "course_pk1", "left")
    return classified.groupBy("term", "rule").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("item_pk1").alias("items"),
        F.countDistinct("course_pk1").alias("courses"),
    )


def embedded_host_usage(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per external host linked from content: links, items and courses using it."""
    classified = _verdicts(LmsTables(spark, root), site)
    hosts = classified.select("item_pk1", "course_pk1", L.url_host(F.col("url")).alias("host")).where(
        F.col("host").isNotNull()
    )
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("item_pk1").alias("items"),
        F.countDistinct("course_pk1").alias("courses"),
    )


def distinct_link_hosts_approx(
    spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE, rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct external hosts linked per term (HyperLogLog++).

    ``rsd`` 0.01 keeps the typical error near 1%, five standard deviations
    inside a 5% tolerance, with sketches of a few kilobytes per term.
    """
    t = LmsTables(spark, root)
    classified = _verdicts(t, site)
    hosts = classified.select("course_pk1", L.url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())
    with_term = hosts.join(_course_terms(t).select("course_pk1", "term"), "course_pk1", "left")
    return with_term.groupBy("term").agg(
        F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts_estimate")
    )


def broken_managed_links(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Managed content-store links whose target object is missing or trashed."""
    t = LmsTables(spark, root)
    managed = (
        _verdicts(t, site)
        .where(F.col("rule") == "managed")
        .withColumn("file_id", L.managed_store_id(F.col("url")))
        .where(F.col("file_id").isNotNull())
    )
    store = t["xyf_files"].groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_objects"),
        F.count(F.when(F.col("mime_type") == "trash", 1)).alias("_trashed"),
    )
    checked = managed.join(store, "file_id", "left").withColumn(
        "reason",
        F.when(F.col("_objects").isNull(), "missing").when(F.col("_trashed") == F.col("_objects"), "trash"),
    ).where(F.col("reason").isNotNull())
    courses = t.courses("course_id").select(F.col("pk1").alias("course_pk1"), "course_id")
    return checked.join(courses, "course_pk1", "left").select(
        "course_id", "item_pk1", "position", "url", "file_id", "reason"
    )


def hardlinks_report(
    spark: SparkSession, root: str, term: str | None = DEFAULT_SITE.example_term,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """For one term, one unmanaged link back into the LMS per course.

    Scans current items of the term's courses whose id continues with ``A``-``Z``
    and whose body contains a lower-case ``<a``; a course's finding is the first
    bad link of its lowest-key item that has one.
    """
    term = validate_term(term, required=True)
    t = LmsTables(spark, root)
    courses = t.courses("course_id").where(in_scanned_scope(F.col("course_id"), term, site))
    return with_course_ids(_course_first_bad(t, site, courses), courses)


def hardlinks_greedy_report(
    spark: SparkSession, root: str, term: str | None = DEFAULT_SITE.example_term,
    site: SiteProfile = DEFAULT_SITE, hardlinks: DataFrame | None = None,
) -> DataFrame:
    """The term's hard-link rows plus an ``HTML FILE`` marker per course deploying HTML files.

    Marker rows come first; the two kinds are not deduplicated against each
    other, so a course may appear twice. ``hardlinks`` is the term's hard-link report, if it has been run already.
    """
    term = validate_term(term, required=True)
    t = LmsTables(spark, root)
    courses = t.courses("course_id").where(in_scanned_scope(F.col("course_id"), term, site))
    if hardlinks is None:
        hardlinks = with_course_ids(_course_first_bad(t, site, courses), courses)
    return html_file_markers(t, courses, site).unionByName(hardlinks)


def hardlink_rate_by_term(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per term: courses, courses scanned for hard links, courses flagged, and the share.

    All terms are computed in one pass over the content rather than one report
    per term.
    """
    t = LmsTables(spark, root)
    all_courses = _course_terms(t).where(F.col("term").isNotNull())
    in_inst = all_courses.where(
        F.col("course_id").startswith(F.concat(F.col("term"), F.lit(f"-{site.institution}-")))
    )
    prefix_len = len("1157") + len(f"-{site.institution}-")
    initial = F.substring(F.col("course_id"), prefix_len + 1, 1)
    in_scope = (F.length("course_id") > prefix_len) & (initial >= "A") & (initial <= "Z")
    found = _course_first_bad(t, site).select(
        F.col("crsmain_pk1").alias("course_pk1"), F.lit(True).alias("scanned"), F.col("link_found").isNotNull().alias("flagged")
    )
    counts = in_inst.withColumn("in_scope", in_scope).join(found, "course_pk1", "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_if(F.col("in_scope") & F.col("scanned")).alias("scanned"),
        F.count_if(F.col("in_scope") & F.col("flagged")).alias("flagged"),
    )
    terms = all_courses.select("term").distinct()
    out = terms.join(counts, "term", "left").select(
        "term",
        F.coalesce("courses", F.lit(0)).cast("bigint").alias("courses"),
        F.coalesce("scanned", F.lit(0)).cast("bigint").alias("scanned"),
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
    )
    return out.withColumn(
        "share", F.when(F.col("scanned") > 0, F.col("flagged") / F.col("scanned")).cast("double")
    )


def html_file_courses(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Courses in any term that deploy HTML files other than e-reserve pages, with the files."""
    t = LmsTables(spark, root)
    rows = html_file_items(t, site).distinct()
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), "course_id")
    return rows.join(courses, "crsmain_pk1", "left").select("course_id", "item_pk1", "files_pk1", "link_name")


def bad_link_course_keys(t: LmsTables, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Keys of courses with at least one bad link in any current item (no ``<a`` test)."""
    return _verdicts(t, site).where("bad").select("course_pk1").distinct()


def version_bad_links(t: LmsTables, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per content version (pk1, dtmodified): its course and the sorted set of its bad links.

    Bodies are reduced to the array of bad links in the scan stage; only the
    narrow result is shuffled, partitioned by item once for the dedup of copies
    and for any per-item window that follows.
    """
    urls = F.transform(L.link_array(F.col("main_data")), lambda link: L.normalize_url(link["raw_url"], site.links))
    bad = F.array_sort(F.array_distinct(F.filter(urls, lambda u: L.is_bad_rule(L.link_rule(u, site.links)))))
    return (
        t["course_contents"]
        .select("pk1", "crsmain_pk1", "dtmodified", F.coalesce(bad, F.array().cast("array<string>")).alias("bad"))
        .repartition("pk1")
        .dropDuplicates(["pk1", "dtmodified"])
    )


def term_link_trend(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per term and week, bad links that content edits added and removed.

    Each version of an item is compared with the item's previous version (by
    ``dtmodified``); a first version adds all of its bad links. ``week`` is the
    Monday starting the week of the edit; ``term`` is the version's course's
    term code (null when the course is missing or its prefix is not a term).
    Columns: term, week, versions, bad_added, bad_removed.
    """
    from pyspark.sql import Window

    t = LmsTables(spark, root)
    v = version_bad_links(t, site)
    prev = F.lag("bad").over(Window.partitionBy("pk1").orderBy("dtmodified"))
    empty = F.array().cast("array<string>")
    diffs = v.select(
        "crsmain_pk1",
        F.date_trunc("week", F.col("dtmodified")).cast("timestamp_ntz").alias("week"),
        F.size(F.array_except("bad", F.coalesce(prev, empty))).alias("added"),
        F.size(F.array_except(F.coalesce(prev, empty), "bad")).alias("removed"),
    )
    terms = _course_terms(t).select(F.col("course_pk1").alias("crsmain_pk1"), "term")
    return diffs.join(terms, "crsmain_pk1", "left").groupBy("term", "week").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("added").cast("bigint").alias("bad_added"),
        F.sum("removed").cast("bigint").alias("bad_removed"),
    )


def cross_course_links(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Links in current content that point into another course's folder.

    Only relative links and those to the LMS host count. They usually come from content copied out of an earlier course and
    break when that course is removed. The target is the path segment after
    ``/courses/`` in the normalised (lower-cased) URL, passing over an
    all-digit segment first (the LMS's ``/courses/1/<course id>/`` form); it is
    compared with the
    item's own course id without regard to case, and ``target_exists`` tells
    whether any course has that id (again without regard to case). Items of
    courses missing from the course table keep a null course_id and are always
    listed. Columns: course_id, item_pk1, position, url, target, target_exists.
    """
    t = LmsTables(spark, root)
    url = F.col("url")
    own = ~url.rlike(r"\A(?:[a-z][a-z0-9+.-]*:)?//") | url.startswith(site.links.lms_base_url)
    classified = _verdicts(t, site).where(url.isNotNull() & own)
    targeted = classified.select(
        "course_pk1", "item_pk1", "position", "url",
        F.regexp_extract(F.col("url"), r"/courses/(?:[0-9]+/)?([^/?#]+)/", 1).alias("target"),
    ).where(F.col("target") != "")
    courses = t.courses("course_id").select(F.col("pk1").alias("course_pk1"), "course_id")
    known = t.courses("course_id").select(F.lower("course_id").alias("target")).distinct().withColumn(
        "target_exists", F.lit(True)
    )
    return (
        targeted.join(courses, "course_pk1", "left")
        .where(F.col("course_id").isNull() | (F.lower(F.col("course_id")) != F.col("target")))
        .join(known, "target", "left")
        .select(
            "course_id", "item_pk1", "position", "url", "target",
            F.coalesce("target_exists", F.lit(False)).alias("target_exists"),
        )
    )
