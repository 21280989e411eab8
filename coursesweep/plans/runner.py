"""Running the scheduled reports of a term as one resumable job.

The term is validated before any Spark work. Each report is written as its own
output (Parquet data plus the human-readable CSV export), then a manifest entry
records its row count; a report counts as done only once its manifest entry
exists. A rerun with the same output folder skips finished reports, so a job
stopped half-way resumes where it stopped and never writes a report twice.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, validate_term
from coursesweep.plans import domains, links, roster, storage
from coursesweep.session import lasting_path
from coursesweep.sources.export import PLACE, REPORTS_OF_PAIRS, stored_report, write_report
from coursesweep.sources.schemas import SCHEMAS
from coursesweep.sources.tables import files_digest, table_path

# Reports of a term run, and whether each one takes the term.
SCHEDULED_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "stale_courses_report": roster.stale_courses_report,
    "force_completion_report": roster.force_completion_report,
    "hardlinks_report": links.hardlinks_report,
    "hardlinks_greedy_report": links.hardlinks_greedy_report,
    "media_files_report": storage.media_files_report,
    "orphaned_internal_report": storage.orphaned_internal_report,
}
# Reports that are run when somebody asks for them; they can be exported like the others.
REQUESTED_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "integration_usage_report": roster.integration_usage_report,
    "embedded_url_usage_report": roster.embedded_url_usage_report,
    "ereserve_html_files": storage.ereserve_html_files,
    "zero_credit_managed_courses": domains.zero_credit_managed_courses,
}
TERMLESS = ("stale_courses_report", "orphaned_internal_report")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_reports_for_term(
    spark: SparkSession,
    root: str,
    term: str = DEFAULT_SITE.example_term,
    as_of: dt.date = roster.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Run, write and record every scheduled report for ``term``; returns the manifest.

    ``out_dir`` defaults to a lasting folder on the shared storage. Each extract, term and
    date has its own folder in it, so repeating the call resumes the same run, also
    from another application, and other terms run beside it. An extract whose files
    have changed is another extract.
    Manifest columns: ``report``, ``term`` (``all`` for reports that ignore it)
    and ``rows``.
    """
    term = validate_term(term, required=True)
    files = files_digest(spark, [table_path(root, name) for name in SCHEMAS])
    run = f"{term}-{as_of:%Y%m%d}-{zlib.crc32(root.rstrip('/').encode()):08x}-{files}"
    out_dir = f"{(out_dir or lasting_path(spark, 'term-runs')).rstrip('/')}/{run}"
    run_ts = dt.datetime.combine(as_of, dt.time())
    manifest = f"{out_dir}/_manifest"
    for report, build in SCHEDULED_REPORTS.items():
        entry = f"{manifest}/report={report}"
        if _exists(spark, f"{entry}/_SUCCESS"):
            continue
        report_term = "all" if report in TERMLESS else term
        if report == "stale_courses_report":
            df = build(spark, root, as_of=as_of)
        elif report == "orphaned_internal_report":
            df = build(spark, root)
        elif report == "hardlinks_greedy_report":
            df = build(spark, root, term=term, hardlinks=spark.read.parquet(f"{out_dir}/data/hardlinks_report").drop(PLACE))
        else:
            df = build(spark, root, term=term)
        written = stored_report(df, f"{out_dir}/data/{report}")
        in_order = df if report in REPORTS_OF_PAIRS else written.orderBy(PLACE).drop(PLACE)
        write_report(
            in_order, f"{out_dir}/export", report, None if report_term == "all" else term, run_ts, labelled=True, rows=written.count()
        )
        rows = written.agg(F.count(F.lit(1)).alias("rows"))
        rows.select(F.lit(report_term).alias("term"), "rows").write.mode("overwrite").parquet(entry)
    return spark.read.parquet(manifest).select("report", "term", F.col("rows").cast("bigint").alias("rows"))
