"""Course, enrolment and instructor reports.

The instructor join (enrolment with role ``P``, course, user) is the backbone of
every notice the audits send; it is built once here as distinct (course, user)
pairs so repeated extract rows and several enrolments of one person collapse
before any wider join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile, validate_term
from coursesweep.functions.filters import body_search, content_type_filter, inactive_since, suffix_filter
from coursesweep.functions.terms import (
    course_kind,
    id_prefix,
    in_term,
    initial_in_range,
    is_valid_term,
    term_of,
)
from coursesweep.functions.text import strip_space
from coursesweep.operators.current import rows_at_group_max
from coursesweep.operators.relational import sorted_pairs
from coursesweep.sources.tables import LmsTables

# The extract ends on 2016-06-30; reports run "as of" the following day by default.
DEFAULT_AS_OF = dt.date(2016, 7, 1)


def instructor_pairs(t: LmsTables, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Distinct (course_pk1, users_pk1) of role-``P`` enrolments."""
    return (
        t["course_users"]
        .where(F.col("role") == site.instructor_role)
        .select(F.col("crsmain_pk1").alias("course_pk1"), "users_pk1")
        .distinct()
    )


def _roster(t: LmsTables, site: SiteProfile) -> DataFrame:
    enrol = (
        t["course_users"]
        .where(F.col("role") == site.instructor_role)
        .groupBy(F.col("crsmain_pk1").alias("course_pk1"), "users_pk1")
        .agg(F.max(F.col("available_ind") == "Y").alias("enrolment_available"))
    )
    courses = t.courses("course_id", "course_name").withColumnRenamed("pk1", "course_pk1")
    users = t["users"].select(F.col("pk1").alias("users_pk1"), "user_id", "firstname", "lastname", "email")
    return enrol.join(courses, "course_pk1").join(users, "users_pk1")


def course_instructor_roster(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Each course's instructors with contact details, one row per (course, user)."""
    return _roster(LmsTables(spark, root), site).select(
        "course_id", "course_name", "user_id", "firstname", "lastname", "email", "enrolment_available"
    )


# ---------------------------------------------------------------- stale courses

def stale_course_rows(t: LmsTables, as_of: dt.date, days: int, site: SiteProfile) -> DataFrame:
    """Stale-course rows plus the course key (``course_pk1``)."""
    courses = t.courses("course_id", "course_name", "dtcreated").where(
        suffix_filter(F.col("course_id"), exclude=(site.sis_suffix, site.content_suffix))
    )
    accesses = t.enrolments("crsmain_pk1", "last_access_date").where(F.col("last_access_date").isNotNull())
    maxima = (
        accesses.groupBy("crsmain_pk1")
        .agg(F.max("last_access_date").alias("_max"))
        .join(courses.withColumnRenamed("pk1", "crsmain_pk1"), "crsmain_pk1")
        .where(inactive_since(F.col("_max"), F.col("dtcreated"), as_of, days))
    )
    tied = rows_at_group_max(
        accesses, ["crsmain_pk1"], "last_access_date",
        maxima=maxima.select("crsmain_pk1", "_max"),
    )
    return tied.join(maxima.drop("_max"), "crsmain_pk1").select(
        F.col("crsmain_pk1").alias("course_pk1"),
        F.col("last_access_date").alias("last_access"),
        F.col("dtcreated").alias("date_created"),
        "course_id",
        "course_name",
    )


def stale_courses_report(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 365,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Non-credit courses whose latest access is at least ``days`` before ``as_of``.

    The cutoff is midnight of ``as_of`` minus ``days``, inclusive; the latest
    access must also be after the course was created. Enrolments tied at the
    latest access each give a row. Sorted by course id.
    """
    rows = stale_course_rows(LmsTables(spark, root), as_of, days, site)
    return rows.select("last_access", "date_created", "course_id", "course_name").orderBy("course_id")


# ---------------------------------------------------------------- force completion

def forced_tests(t: LmsTables, term: str | None, site: SiteProfile) -> DataFrame:
    """Current test items deploying a force-completion assessment, with the assessment's course.

    Columns: item_pk1, course_pk1, course_id, course_name, test_name.
    """
    items = t.current_contents(
        "title", where=content_type_filter(F.col("cnthndlr_handle"), site.test_handler_like)
    ).select(F.col("pk1").alias("item_pk1"), F.col("title").alias("test_name"))
    links = t.links("course_contents_pk1", "link_source_table", "link_source_pk1").where(
        F.col("link_source_table") == site.assessment_table
    ).select(F.col("course_contents_pk1").alias("item_pk1"), F.col("link_source_pk1").alias("assessment_pk1"))
    assessments = t["course_assessment"].where(F.col("force_completion_ind") == "Y").select(
        F.col("pk1").alias("assessment_pk1"), F.col("crsmain_pk1").alias("course_pk1")
    )
    courses = t.courses("course_id", "course_name").withColumnRenamed("pk1", "course_pk1").where(
        in_term(F.col("course_id"), term, site)
    )
    return (
        items.join(links, "item_pk1")
        .join(assessments, "assessment_pk1")
        .join(courses, "course_pk1")
        .select("item_pk1", "course_pk1", "course_id", "course_name", "test_name")
        .distinct()
    )


def forced_test_rows(t: LmsTables, term: str | None, site: SiteProfile, initials: bool = True) -> DataFrame:
    """Forced tests paired with each instructor of the test's course.

    With ``initials`` only user ids starting ``a``-``z`` are kept, as the
    per-initial batching of the notice run does.
    """
    return forced_tests(t, term, site).join(notified_instructors(t, site, initials), "course_pk1")


def notified_instructors(t: LmsTables, site: SiteProfile, initials: bool = True) -> DataFrame:
    """Each course's instructors as the forced tests' report names them."""
    users = t["users"].select(
        F.col("pk1").alias("users_pk1"), "user_id",
        F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "email",
    )
    if initials:
        users = users.where(initial_in_range(F.col("user_id"), 0, "a", "z"))
    return instructor_pairs(t, site).join(users, "users_pk1")


def forced_tests_by_instructor(t: LmsTables, term: str | None, site: SiteProfile, group: Column | None = None) -> DataFrame:
    """The rows of ``force_completion_report``.

    With ``group``, an expression of ``course_id``, they have it as ``term`` and are sorted by it
    first. Rows where it is null are left out.
    """
    from coursesweep.plans.content import item_paths

    tests = forced_tests(t, term, site)
    paths = item_paths(t.spark, t, site, tests.select(F.col("item_pk1").alias("id"))).select("item_pk1", "path")
    # Tests of a folder stay together, which makes the written report smaller.
    placed = tests.join(paths, "item_pk1", "left").select(
        "course_pk1", "course_id", "course_name", "test_name", F.coalesce("path", F.lit("")).alias("path")
    ).orderBy("course_pk1", "path", "test_name")
    people, on, order = notified_instructors(t, site), ["course_pk1"], ["user_id"]
    if group is not None:
        placed = placed.withColumn("term", group)
        terms = t.courses("course_id").select(F.col("pk1").alias("course_pk1"), group.alias("term")).distinct()
        people, on, order = people.join(terms, "course_pk1"), ["course_pk1", "term"], ["term", "user_id"]
    return sorted_pairs(people, placed, on, order).select(
        "user_id", "first_name", "last_name", "email", "course_id", "course_name", "test_name", "path", *on[1:]
    )


def force_completion_report(
    spark: SparkSession, root: str, term: str | None = None, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Force-completion tests, once per instructor of the test's course, with the test's folder path.

    The path is the breadcrumb of the item's ancestors (top first), from a walk
    over the folders. Sorted by user id.
    """
    return forced_tests_by_instructor(LmsTables(spark, root), validate_term(term), site)


def force_completion_summary(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per term prefix: forced tests, their courses, instructors to notify and report rows."""
    rows = forced_test_rows(LmsTables(spark, root), None, site)
    return rows.groupBy(id_prefix(F.col("course_id")).alias("term")).agg(
        F.countDistinct("item_pk1").alias("tests"),
        F.countDistinct("course_id").alias("courses"),
        F.countDistinct("user_id").alias("instructors"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- ad hoc usage reports

def items_with_instructors(t: LmsTables, items: DataFrame, site: SiteProfile) -> DataFrame:
    """Items (pk1, crsmain_pk1, title) joined to their course and its instructors."""
    courses = t.courses("course_id").withColumnRenamed("pk1", "course_pk1")
    users = t["users"].select(F.col("pk1").alias("users_pk1"), "user_id", "email")
    return (
        items.select(F.col("crsmain_pk1").alias("course_pk1"), "title")
        .distinct()
        .join(courses, "course_pk1")
        .join(instructor_pairs(t, site), "course_pk1")
        .join(users, "users_pk1")
        .select("user_id", "email", "course_id", "title")
        .distinct()
    )


def integration_usage_report(
    spark: SparkSession, root: str, handler: str = DEFAULT_SITE.integration_handler,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Instructors, courses and item titles using a content integration, in every term."""
    t = LmsTables(spark, root)
    items = t.current_contents("crsmain_pk1", "title", where=content_type_filter(F.col("cnthndlr_handle"), handler))
    return items_with_instructors(t, items, site).orderBy("user_id", "course_id")


def embedded_url_usage_report(
    spark: SparkSession, root: str, url: str = DEFAULT_SITE.retired_media_url,
    term: str = DEFAULT_SITE.example_term, site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Instructors, courses and items of one term whose body mentions a URL (case-sensitive)."""
    term = validate_term(term, required=True)
    t = LmsTables(spark, root)
    scoped = t.courses("course_id").where(in_term(F.col("course_id"), term, site)).select(
        F.col("pk1").alias("crsmain_pk1")
    )

    def mentions(versions: DataFrame) -> DataFrame:
        return versions.where(body_search(F.col("main_data"), url)).join(scoped, "crsmain_pk1", "left_semi")

    items = t.current_contents("crsmain_pk1", "title", where=mentions)
    return items_with_instructors(t, items, site).orderBy(
        F.col("course_id").asc_nulls_last(), F.col("title").asc_nulls_last()
    )


# ---------------------------------------------------------------- enrolment audits

def orphan_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments pointing to a course or user that does not exist."""
    t = LmsTables(spark, root)
    enrol = t.enrolments("crsmain_pk1", "users_pk1", "role")
    courses = t.courses().select(F.col("pk1").alias("crsmain_pk1"), F.lit(True).alias("_course"))
    users = t["users"].select(F.col("pk1").alias("users_pk1"), F.lit(True).alias("_user"))
    checked = enrol.join(courses, "crsmain_pk1", "left").join(users, "users_pk1", "left")
    missing = (
        F.when(F.col("_course").isNull() & F.col("_user").isNull(), "both")
        .when(F.col("_course").isNull(), "course")
        .when(F.col("_user").isNull(), "user")
    )
    return checked.select(
        F.col("pk1").alias("enrolment_pk1"), "crsmain_pk1", "users_pk1", "role", missing.alias("missing")
    ).where(F.col("missing").isNotNull())


def course_activity_summary(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per course: enrolments, instructors, students, latest access overall and by instructors."""
    t = LmsTables(spark, root)
    enrol = t.enrolments("crsmain_pk1", "users_pk1", "role", "last_access_date")
    is_p = F.col("role") == site.instructor_role
    per_course = enrol.groupBy(F.col("crsmain_pk1").alias("pk1")).agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.countDistinct(F.when(is_p, F.col("users_pk1"))).alias("instructors"),
        F.countDistinct(F.when(F.col("role") == site.student_role, F.col("users_pk1"))).alias("students"),
        F.max("last_access_date").alias("last_access"),
        F.max(F.when(is_p, F.col("last_access_date"))).alias("last_instructor_access"),
        F.count(F.when(F.col("last_access_date").isNull(), 1)).alias("never_accessed"),
    )
    out = t.courses("course_id").join(per_course, "pk1", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "course_id",
        F.coalesce("enrolments", zero).alias("enrolments"),
        F.coalesce("instructors", zero).alias("instructors"),
        F.coalesce("students", zero).alias("students"),
        "last_access",
        "last_instructor_access",
        F.coalesce("never_accessed", zero).alias("never_accessed"),
    )


def courses_without_instructor(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Courses with no instructor enrolment of an existing user."""
    t = LmsTables(spark, root)
    users = t["users"].select(F.col("pk1").alias("users_pk1"))
    taught = instructor_pairs(t, site).join(users, "users_pk1", "left_semi").select(
        F.col("course_pk1").alias("pk1")
    )
    counts = t.enrolments("crsmain_pk1").groupBy(F.col("crsmain_pk1").alias("pk1")).agg(
        F.count(F.lit(1)).alias("enrolments")
    )
    return (
        t.courses("course_id", "course_name")
        .join(taught, "pk1", "left_anti")
        .join(counts, "pk1", "left")
        .select("course_id", "course_name", F.coalesce("enrolments", F.lit(0).cast("bigint")).alias("enrolments"))
    )


def enrolment_activity_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Per term and role: enrolments, how many were ever used, and the latest access."""
    t = LmsTables(spark, root)
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), term_of(F.col("course_id")).alias("term"))
    enrol = t.enrolments("crsmain_pk1", "role", "last_access_date").join(courses, "crsmain_pk1")
    return enrol.groupBy("term", "role").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count("last_access_date").alias("accessed"),
        F.max("last_access_date").alias("last_access"),
    )


def active_users_by_term_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct people per term who ever accessed one of its courses.

    HyperLogLog++ at ``rsd`` 0.005: a 48 KB sketch per term, combined map-side,
    with a typical error of 0.5%, four standard deviations inside 2%.
    """
    t = LmsTables(spark, root)
    courses = t.courses("course_id").select(F.col("pk1").alias("crsmain_pk1"), term_of(F.col("course_id")).alias("term"))
    used = t["course_users"].where(F.col("last_access_date").isNotNull()).select("crsmain_pk1", "users_pk1")
    return used.join(courses, "crsmain_pk1").groupBy("term").agg(
        F.approx_count_distinct("users_pk1", rsd).cast("bigint").alias("users_estimate")
    )


def course_term_census(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Courses per id prefix and kind, with whether the prefix is a valid term code."""
    courses = LmsTables(spark, root).courses("course_id")
    prefix = id_prefix(F.col("course_id"))
    return courses.groupBy(
        prefix.alias("prefix"), is_valid_term(prefix).alias("valid"), course_kind(F.col("course_id"), site).alias("kind")
    ).agg(F.count(F.lit(1)).alias("courses"))


def batch_scope_gaps(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Courses and instructors that the per-initial scoping of the reports skips."""
    t = LmsTables(spark, root)
    cid = F.col("course_id")
    prefix_len = 4 + len(f"-{site.institution}-")
    in_inst = is_valid_term(F.substring(cid, 1, 4)) & (F.substring(cid, 5, prefix_len - 4) == f"-{site.institution}-")
    courses = t.courses("course_id").where(in_inst & ~initial_in_range(cid, prefix_len, "A", "Z")).select(
        F.lit("course").alias("kind"), cid.alias("id"), F.substring(cid, 1, 4).alias("term")
    )
    existing = t.courses().select(F.col("pk1").alias("course_pk1"))
    users = t["users"].select(F.col("pk1").alias("users_pk1"), "user_id").where(
        ~initial_in_range(F.col("user_id"), 0, "a", "z")
    )
    instructors = (
        instructor_pairs(t, site)
        .join(existing, "course_pk1", "left_semi")
        .join(users, "users_pk1")
        .select(F.lit("instructor").alias("kind"), F.col("user_id").alias("id"), F.lit(None).cast("string").alias("term"))
        .distinct()
    )
    return courses.unionByName(instructors)


def instructor_course_load(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Courses taught per instructor and term, to spot shared builder accounts."""
    roster = _roster(LmsTables(spark, root), site)
    return roster.groupBy("user_id", term_of(F.col("course_id")).alias("term")).agg(
        F.countDistinct("course_pk1").alias("courses")
    )


# ---------------------------------------------------------------- account audits

def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised email addresses held by two or more accounts, with the account ids."""
    users = LmsTables(spark, root)["users"]
    norm = F.lower(strip_space(F.col("email")))
    keyed = users.select(norm.alias("email"), "user_id").where(F.col("email").isNotNull() & (F.col("email") != ""))
    return keyed.groupBy("email").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
    ).where(F.col("accounts") >= 2)


def user_id_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose id the per-initial batching skips, that carry padding, or lack an email."""
    users = LmsTables(spark, root)["users"]

    def padded(c: str):
        return F.col(c) != strip_space(F.col(c))

    out = users.select(
        "user_id",
        (~initial_in_range(F.col("user_id"), 0, "a", "z")).alias("bad_initial"),
        F.coalesce(padded("user_id") | padded("firstname") | padded("lastname"), F.lit(False)).alias("padded"),
        (F.col("email").isNull() | (strip_space(F.col("email")) == "")).alias("no_email"),
    )
    return out.where(F.col("bad_initial") | F.col("padded") | F.col("no_email"))


# ---------------------------------------------------------------- digest

def _tests_by_courses(tests: DataFrame) -> DataFrame:
    """(course_pk1, courses, tests): of the test items (item_pk1, course_pk1), how many belong to exactly these ``courses``.

    Nearly all tests belong to one course. Counted this way they never meet each instructor of a
    large course one by one, and a test of several courses still counts once for who teaches them all.
    """
    items = tests.groupBy("item_pk1").agg(F.sort_array(F.collect_set("course_pk1")).alias("courses"))
    counts = items.groupBy("courses").agg(F.count(F.lit(1)).alias("tests"))
    return counts.select(F.explode("courses").alias("course_pk1"), "courses", "tests")


def instructor_action_digest(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """One line per instructor with everything the audits ask them to fix.

    forced_tests: distinct force-completion test items of their courses (all
    terms, no initial restriction); bad_link_courses: their courses with a bad
    link anywhere in current content; media_files: media-report files in their
    course folders. Instructors with nothing to fix are omitted.
    """
    from coursesweep.plans.links import bad_link_course_keys
    from coursesweep.plans.storage import media_file_rows
    from coursesweep.functions.paths import first_segment_after

    t = LmsTables(spark, root)
    pairs = _roster(t, site).select("course_pk1", "users_pk1", "user_id", "email", "course_id")
    people = pairs.groupBy("users_pk1", "user_id", "email").agg(F.countDistinct("course_pk1").alias("courses"))
    forced = (
        pairs.select("users_pk1", "course_pk1")
        .join(_tests_by_courses(forced_tests(t, None, site)), "course_pk1")
        .groupBy("users_pk1", "courses").agg(F.max("tests").alias("tests"))
        .groupBy("users_pk1").agg(F.sum("tests").alias("forced_tests"))
    )
    bad = (
        pairs.select("users_pk1", "course_pk1")
        .join(bad_link_course_keys(t, site), "course_pk1")
        .groupBy("users_pk1").agg(F.countDistinct("course_pk1").alias("bad_link_courses"))
    )
    media_per_course = (
        media_file_rows(t, None, site.media_mb_threshold, site.media_extensions, site)
        .groupBy(first_segment_after(F.col("full_path"), site.courses_root).alias("course_id"))
        .agg(F.count(F.lit(1)).alias("_files"))
    )
    media = (
        pairs.select("users_pk1", "course_id").distinct()
        .join(media_per_course, "course_id")
        .groupBy("users_pk1").agg(F.sum("_files").alias("media_files"))
    )
    zero = F.lit(0).cast("bigint")
    digest = (
        people.join(forced, "users_pk1", "left")
        .join(bad, "users_pk1", "left")
        .join(media, "users_pk1", "left")
        .select(
            "user_id", "email", "courses",
            F.coalesce("forced_tests", zero).alias("forced_tests"),
            F.coalesce("bad_link_courses", zero).alias("bad_link_courses"),
            F.coalesce("media_files", zero).cast("bigint").alias("media_files"),
        )
    )
    return digest.where((F.col("forced_tests") > 0) | (F.col("bad_link_courses") > 0) | (F.col("media_files") > 0))


def stale_course_notices(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 365,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Stale non-credit courses with each instructor to notify before the course is removed.

    One row per stale course and instructor (role ``P``, existing user); a
    stale course without instructors keeps one row with null contact columns
    so it is not silently dropped from the notice run. Sorted by course id,
    then user id.
    """
    t = LmsTables(spark, root)
    stale = stale_course_rows(t, as_of, days, site).select("course_pk1", "course_id", "course_name", "last_access").distinct()
    users = t["users"].select(F.col("pk1").alias("users_pk1"), "user_id", "firstname", "lastname", "email")
    contacts = instructor_pairs(t, site).join(users, "users_pk1")
    return (
        stale.join(contacts, "course_pk1", "left")
        .select("course_id", "course_name", "last_access", "user_id", "firstname", "lastname", "email")
        .orderBy("course_id", F.col("user_id").asc_nulls_last())
    )
