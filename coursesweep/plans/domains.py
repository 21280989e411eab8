"""Institutional-domain queries: where courses sit and who administers them.

Courses are placed in domains (``domain_course_coll``). Most queries count direct
placement only; ``managed_hierarchy_courses`` also searches the domains above.
``domain_admin`` and ``domain`` are small and do not grow with the extract, so
the planner is free to broadcast them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.operators.hierarchy import ancestor_walk
from coursesweep.sources.tables import LmsTables


def placements(t: LmsTables) -> DataFrame:
    return t["domain_course_coll"].select(F.col("course_main_pk1").alias("pk1"), "domain_pk1").distinct()


def _role_domains(t: LmsTables, role: str) -> DataFrame:
    return t["domain_admin"].where(F.col("system_role") == role).select("domain_pk1").distinct()


def domain_course_coverage(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Per domain: its courses, zero-credit courses and administrator roles."""
    t = LmsTables(spark, root)
    placed = placements(t).join(t.courses("course_id"), "pk1")
    per_domain = placed.groupBy("domain_pk1").agg(
        F.countDistinct("pk1").alias("courses"),
        F.countDistinct(F.when(F.col("course_id").endswith(site.zero_credit_suffix), F.col("pk1"))).alias(
            "zero_credit_courses"
        ),
    )
    roles = t["domain_admin"].groupBy("domain_pk1").agg(F.sort_array(F.collect_set("system_role")).alias("roles"))
    domains = (
        t["domain_course_coll"].select("domain_pk1")
        .unionByName(t["domain_admin"].select("domain_pk1"))
        .distinct()
    )
    zero = F.lit(0).cast("bigint")
    roles_col = F.coalesce(F.col("roles"), F.array().cast("array<string>"))
    return domains.join(per_domain, "domain_pk1", "left").join(roles, "domain_pk1", "left").select(
        "domain_pk1",
        F.coalesce("courses", zero).alias("courses"),
        F.coalesce("zero_credit_courses", zero).alias("zero_credit_courses"),
        roles_col.alias("roles"),
        F.array_contains(roles_col, site.enrollment_manager_role).alias("has_enrollment_manager"),
    )


def domain_role_courses(
    spark: SparkSession, root: str, role: str = DEFAULT_SITE.enrollment_manager_role
) -> DataFrame:
    """Courses placed directly in a domain that has an administrator with ``role``."""
    t = LmsTables(spark, root)
    hits = placements(t).join(_role_domains(t, role), "domain_pk1")
    per_course = hits.groupBy("pk1").agg(F.countDistinct("domain_pk1").alias("domains"))
    return t.courses("course_id", "course_name").join(per_course, "pk1").select("course_id", "course_name", "domains")


def zero_credit_managed_courses(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Zero-credit courses placed in a domain that has an enrollment manager, by name."""
    t = LmsTables(spark, root)
    managed = placements(t).join(_role_domains(t, site.enrollment_manager_role), "domain_pk1").select("pk1")
    return (
        t.courses("course_id", "course_name")
        .where(F.col("course_id").endswith(site.zero_credit_suffix))
        .join(managed, "pk1", "left_semi")
        .select("course_id", "course_name")
        .distinct()
        .orderBy(F.col("course_name").asc_nulls_last())
    )


def domains_above(spark: SparkSession, t: LmsTables) -> DataFrame:
    """(domain_pk1, above_pk1, levels): each domain with itself (0) and every domain above it, by steps up.

    A parent that doesn't exist ends the way up; a cycle of parents is followed once round.
    """
    nodes = t["domain"].select(F.col("pk1").alias("id"), F.col("parent_pk1").alias("parent"), F.col("pk1").cast("string").alias("label"))
    walk = ancestor_walk(spark, nodes).select("id", F.concat(F.array(F.col("id").cast("string")), F.reverse("labels")).alias("way"))
    return walk.select(F.col("id").alias("domain_pk1"), F.posexplode("way").alias("levels", "above")).select(
        "domain_pk1", F.col("above").cast("long").alias("above_pk1"), "levels"
    )


def managed_hierarchy_courses(
    spark: SparkSession, root: str, role: str = DEFAULT_SITE.enrollment_manager_role
) -> DataFrame:
    """Courses that an administrator with ``role`` is responsible for, through any domain above them.

    Who manages a domain manages those below it too. One row per course and managing domain that covers it, with
    the domain's name and the fewest ``levels`` between that domain and one that holds the course.
    """
    t = LmsTables(spark, root)
    managing = t["domain"].select(F.col("pk1").alias("above_pk1"), F.col("name").alias("domain_name")).join(
        _role_domains(t, role).withColumnRenamed("domain_pk1", "above_pk1"), "above_pk1", "left_semi"
    )
    covered = domains_above(spark, t).join(managing, "above_pk1")
    per_course = placements(t).join(covered, "domain_pk1").groupBy("pk1", "above_pk1", "domain_name").agg(F.min("levels").alias("levels"))
    return t.courses("course_id", "course_name").join(per_course, "pk1").select(
        "course_id", "course_name", F.col("above_pk1").alias("domain_pk1"), "domain_name", "levels"
    )
