"""The audits' findings added up along the institutional hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions.paths import first_segment_after
from coursesweep.plans.domains import domains_above, placements
from coursesweep.plans.links import bad_link_course_keys
from coursesweep.plans.roster import DEFAULT_AS_OF, forced_test_rows, instructor_pairs, stale_course_rows
from coursesweep.plans.storage import course_usage, media_file_rows
from coursesweep.sources.tables import LmsTables


def domain_audit_rollup(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """For each domain the findings in its own courses and in those of all domains below it.

    A course counts once for a domain, however often it is placed there or below. Courses,
    stale courses, courses with bad links, media files and stored bytes are summed from one row a course;
    instructors and tests with force completion, which courses may share, are counted apart.
    """
    t = LmsTables(spark, root)
    courses = t.courses("course_id").withColumnRenamed("pk1", "course_pk1")
    covered = domains_above(spark, t).join(placements(t), "domain_pk1").select(F.col("above_pk1").alias("domain_pk1"), F.col("pk1").alias("course_pk1"))
    covered = covered.join(courses.select("course_pk1"), "course_pk1", "left_semi").distinct()

    stale = stale_course_rows(t, as_of, 365, site).select("course_pk1", F.lit(1).alias("stale")).distinct()
    bad = bad_link_course_keys(t, site).withColumn("bad", F.lit(1))
    media = media_file_rows(t, None, site.media_mb_threshold, site.media_extensions, site)
    media = media.groupBy(first_segment_after(F.col("full_path"), site.courses_root).alias("course_id")).agg(F.count("*").alias("media"))
    facts = courses.join(stale, "course_pk1", "left").join(bad, "course_pk1", "left").join(media, "course_id", "left").join(
        course_usage(t, site).select("course_pk1", "bytes"), "course_pk1", "left"
    )
    sums = covered.join(facts, "course_pk1").groupBy("domain_pk1").agg(
        F.count("*").alias("courses"), F.sum("stale").alias("stale_courses"), F.sum("bad").alias("bad_link_courses"),
        F.sum("media").alias("media_files"), F.sum("bytes").alias("bytes"),
    )
    people = instructor_pairs(t, site).join(t["users"].select(F.col("pk1").alias("users_pk1")), "users_pk1", "left_semi")
    people = covered.join(people, "course_pk1").groupBy("domain_pk1").agg(F.countDistinct("users_pk1").alias("instructors"))
    tests = forced_test_rows(t, None, site).select("course_pk1", "item_pk1").distinct()
    tests = covered.join(tests, "course_pk1").groupBy("domain_pk1").agg(F.countDistinct("item_pk1").alias("forced_tests"))

    found = t["domain"].select(F.col("pk1").alias("domain_pk1"), F.col("name").alias("domain_name"))
    for part in (sums, people, tests):
        found = found.join(part, "domain_pk1", "left")
    counts = ("courses", "instructors", "stale_courses", "forced_tests", "bad_link_courses", "media_files", "bytes")
    return found.select("domain_pk1", "domain_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
