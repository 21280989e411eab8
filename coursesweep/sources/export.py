"""Writing reports for people: header row, ``N/A`` for nulls, a self-describing name.

A report lands in ``<out_dir>/<report>[_<mode>]_<term or all>_<YYYYmmdd-HHMMSS>/`` as
CSV part files. Part files keep the DataFrame's partition order, so a sorted
report reads back in order without funnelling it through one task.

Reports are stored as data first, with the place of each row in the report, and
exported from there in that order. Those in ``REPORTS_OF_PAIRS`` have far more rows
than the tables they are made of; they are made again in their order, as sorting
what was stored would move every row. Exports too long for a spreadsheet are
compressed with gzip.
"""

from __future__ import annotations

import datetime as dt
import inspect

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coursesweep.session import scratch_path

NULL_TEXT = "N/A"
SPREADSHEET_ROWS = 1_048_575  # below the header
REPORTS_OF_PAIRS = ("force_completion_report",)
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# Column headings of the exported reports, in output order.
REPORT_LABELS: dict[str, dict[str, str]] = {
    "stale_courses_report": {
        "last_access": "last access", "date_created": "date created",
        "course_id": "course id", "course_name": "course name",
    },
    "force_completion_report": {
        "user_id": "PI UID", "first_name": "PI First Name", "last_name": "PI Last Name",
        "email": "PI Email", "course_id": "Course ID", "course_name": "Course Name",
        "test_name": "Test Name", "path": "Path to Test",
    },
    "hardlinks_report": {"course_id": "course id", "link_found": "link found"},
    "hardlinks_greedy_report": {"course_id": "course id", "link_found": "link found"},
    "media_files_report": {
        "file_path": "file path", "file_name": "file name", "size_mb": "size (mb)", "mime_type": "mime type",
    },
    "orphaned_internal_report": {"course_id": "course id", "size_mb": "size (mb)", "path": "path"},
}


def label_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select, order and rename columns: ``labels`` maps column name to heading."""
    return df.select(*[F.col(name).alias(heading) for name, heading in labels.items()])


def report_name(report: str, term: str | None, run_ts: dt.datetime, mode: str | None = None) -> str:
    """``stale_courses_report_all_20160701-000000`` style name."""
    parts = [report] + ([mode] if mode else []) + [term or "all", run_ts.strftime("%Y%m%d-%H%M%S")]
    return "_".join(parts)


PLACE = "place_in_report"


def stored_report(report: DataFrame, path: str) -> DataFrame:
    """The report written to ``path`` as data, replacing what is there, with the column PLACE in the order of its rows.

    Version 2 of the format stores the steps between places, and what a text shares with the one before it only once.
    """
    writer = report.withColumn(PLACE, F.monotonically_increasing_id()).write.mode("overwrite")
    writer.options(**{"compression": "zstd", "parquet.writer.version": "v2"}).parquet(path)
    return report.sparkSession.read.parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    """Array columns as their elements joined by ``; ``."""
    return df.select(*[
        F.array_join(F.col(f.name), "; ").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def _csv(writer: DataFrameWriter, rows: int = 0) -> DataFrameWriter:
    if rows > SPREADSHEET_ROWS:
        writer = writer.option("compression", "gzip")
    return writer.options(header=True, nullValue=NULL_TEXT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_report_by_term(
    stored: DataFrame, terms: list[str], out_dir: str, report: str, run_ts: dt.datetime, in_order: DataFrame | None = None
) -> str:
    """Write a stored report (with PLACE and ``term``) as one headed CSV report per term, and return their folder.

    Each term's rows are in ``<report>_<YYYYmmdd-HHMMSS>/term=<term>``. A term without rows has a file with the header only.
    ``in_order`` may give the same rows sorted by term and place, so that they aren't sorted here.
    """
    path = f"{out_dir.rstrip('/')}/{report}_{run_ts:%Y%m%d-%H%M%S}"
    labels = REPORT_LABELS.get(report) or {c: c for c in stored.columns if c not in ("term", PLACE)}
    rows = stored.orderBy("term", PLACE) if in_order is None else in_order
    labelled = _as_text(label_columns(rows, labels | {"term": "term"}))
    conf = stored.sparkSession.conf
    before = conf.get(CONCURRENT_WRITERS)
    conf.set(CONCURRENT_WRITERS, str(len(terms) + 1))  # else each task sorts its rows by term once more
    try:
        _csv(labelled.write.mode("overwrite").partitionBy("term"), stored.count()).csv(path)
    finally:
        conf.set(CONCURRENT_WRITERS, before)
    found = {row["term"] for row in stored.select("term").distinct().collect()}  # a few hundred codes exist
    empty = [(term, ",".join(labels.values())) for term in terms if term not in found]
    if empty:
        spark = stored.sparkSession
        spark.createDataFrame(empty, "term string, header string").write.mode("append").partitionBy("term").text(path)
    return path


def write_report(
    df: DataFrame,
    out_dir: str,
    report: str,
    term: str | None = None,
    run_ts: dt.datetime | None = None,
    mode: str | None = None,
    labelled: bool = False,
    rows: int = 0,
) -> str:
    """Write ``df`` as a headed CSV report and return the folder written.

    Array columns are written as their elements joined by ``; ``. With
    ``labelled`` the report's human-readable headings are used when known.
    ``rows`` is the number of rows, if known; long reports are compressed.
    """
    if labelled and report in REPORT_LABELS:
        df = label_columns(df, REPORT_LABELS[report])
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    path = f"{out_dir.rstrip('/')}/{report_name(report, term, run_ts, mode)}"
    _csv(_as_text(df).write.mode("overwrite"), rows).csv(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report, all columns as text, ``N/A`` read back as null."""
    return (
        spark.read.option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("multiLine", True)
        .csv(path)
    )


def export_report(
    spark: SparkSession, root: str, report: str = "stale_courses_report", out_dir: str | None = None, term: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run one registered report over ``root``, write it, and return the file read back.

    ``term`` goes to reports that take one; without it they use their own default. The
    name carries the term that was used, and the greedy mode of the hard-link report as a mode.
    """
    from coursesweep.plans.runner import REQUESTED_REPORTS, SCHEDULED_REPORTS

    build = (SCHEDULED_REPORTS | REQUESTED_REPORTS)[report]
    taken = inspect.signature(build).parameters.get("term")
    if taken is None:
        term, df = None, build(spark, root)
    else:
        term = term or taken.default
        df = build(spark, root, term=term)
    name, mode = ("hardlinks_report", "greedy") if report == "hardlinks_greedy_report" else (report, None)
    path = write_report(df, out_dir or scratch_path(spark, "reports"), name, term, run_ts, mode)
    return read_report(spark, path)
