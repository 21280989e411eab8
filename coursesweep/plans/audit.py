"""All reports for all terms at once, over a validated and published extract.

Running the reports term by term would read the whole extract once a term. Here each report
is computed once for all terms and written by term. Content bodies, by far the largest
column, are read once for all reports that look into them.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions.filters import body_search
from coursesweep.functions.terms import has_valid_term_scope, id_prefix, in_any_scanned_scope, term_of
from coursesweep.operators.current import latest_versions
from coursesweep.plans import domains, links, roster, storage
from coursesweep.session import lasting_path
from coursesweep.sources.export import REPORTS_OF_PAIRS, stored_report, write_report_by_term
from coursesweep.sources.extract import load_lms_extract
from coursesweep.sources.tables import LmsTables

ALL = "all"
# Reports that don't go by terms.
TERMLESS = ("stale_courses_report", "orphaned_internal_report", "integration_usage_report", "zero_credit_managed_courses")


def _body_facts(t: LmsTables, site: SiteProfile) -> DataFrame:
    """What the reports want to know of each current item's body: its first bad link and whether it has the retired player's URL."""

    def facts(versions: DataFrame) -> DataFrame:
        uses_player = F.coalesce(body_search(F.col("main_data"), site.retired_media_url), F.lit(False))
        return versions.select("pk1", "dtmodified", "crsmain_pk1", "title", links.body_finding(site).alias("finding"), uses_player.alias("uses_player"))

    return latest_versions(t["course_contents"], "pk1", "dtmodified", ("crsmain_pk1", "title", "finding", "uses_player"), facts)


def reports_of_all_terms(spark: SparkSession, root: str, facts: DataFrame, as_of: dt.date, site: SiteProfile = DEFAULT_SITE) -> dict[str, DataFrame]:
    """Every report by name with the column ``term``: ``all``, or for reports of one term the term a row belongs to.

    ``facts`` is what ``_body_facts`` finds in the same tables. Rows outside any term have a null there.
    """
    t = LmsTables(spark, root)
    scanned = t.courses("course_id").where(in_any_scanned_scope(F.col("course_id"), site))
    hard = links.with_course_ids(links.first_findings(facts), scanned)
    players = roster.items_with_instructors(t, facts.where("uses_player"), site)
    of_course = F.when(has_valid_term_scope(F.col("course_id"), site), id_prefix(F.col("course_id")))

    def of_path(column: str) -> Column:
        return storage.term_of_path(F.col(column), site)

    every = F.lit(ALL)
    return {
        "stale_courses_report": roster.stale_courses_report(spark, root, as_of=as_of, site=site).withColumn("term", every),
        "orphaned_internal_report": storage.orphaned_internal_report(spark, root, site).withColumn("term", every),
        "integration_usage_report": roster.integration_usage_report(spark, root, site=site).withColumn("term", every),
        "zero_credit_managed_courses": domains.zero_credit_managed_courses(spark, root, site).withColumn("term", every),
        "force_completion_report": roster.forced_tests_by_instructor(t, None, site, of_course),
        "hardlinks_report": hard.withColumn("term", of_course),
        "hardlinks_greedy_report": links.html_file_markers(t, scanned, site).unionByName(hard).withColumn("term", of_course),
        "media_files_report": storage.media_files_report(spark, root, site=site).withColumn("term", of_path("file_path")),
        "embedded_url_usage_report": players.orderBy("course_id", "title").withColumn("term", of_course),
        "ereserve_html_files": storage.ereserve_rows(t, of_path("full_path").isNotNull(), site).withColumn("term", of_path("full_path")),
    }


def audit_all_terms(
    spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.date = roster.DEFAULT_AS_OF, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Publish the extract, run all ten reports on it for every term, write them, and count their rows.

    Terms are those of the published courses. ``out_dir`` (by default a folder of this extract on the shared
    storage) receives ``extract`` as ``load_lms_extract`` writes it, ``data/<report>`` with the column
    ``term``, and ``export`` with a headed CSV report for each term, also where it is empty. A rerun replaces them.
    Returns ``report, term, rows``, with the term ``all`` for reports that don't go by terms.
    """
    out_dir = (out_dir or lasting_path(spark, f"audit-{zlib.crc32(root.rstrip('/').encode()):08x}")).rstrip("/")
    load_lms_extract(spark, root, f"{out_dir}/extract")
    published = f"{out_dir}/extract/current"
    t = LmsTables(spark, published)
    found = t.courses("course_id").select(term_of(F.col("course_id")).alias("term")).where("term is not null").distinct()
    terms = sorted(row["term"] for row in found.collect())  # of 400 possible codes
    facts = stored_report(_body_facts(t, site), f"{out_dir}/data/body_facts")
    counts = None
    for report, rows in reports_of_all_terms(spark, published, facts, as_of, site).items():
        own = [ALL] if report in TERMLESS else terms
        rows = rows.where(F.col("term").isin(own))
        data = stored_report(rows, f"{out_dir}/data/{report}")
        in_order = rows if report in REPORTS_OF_PAIRS else None
        write_report_by_term(data, own, f"{out_dir}/export", report, dt.datetime.combine(as_of, dt.time()), in_order)
        expected = spark.createDataFrame([(report, term) for term in own], "report string, term string")
        counted = expected.join(data.groupBy("term").agg(F.count("*").alias("rows")), "term", "left")
        counts = counts.unionByName(counted) if counts else counted
    return counts.select("report", "term", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
