"""The audit of all terms against the single reports."""

from __future__ import annotations

import csv
import glob
import gzip

import pytest

from coursesweep.operators import relational
from coursesweep.plans import audit, links, roster, runner, storage
from coursesweep.sources import export
from coursesweep.sources.tables import LmsTables
from conftest import data_dir
from extract_builder import write_extract


def test_counts_equal_the_single_reports(spark, scratch):
    got = audit.audit_all_terms(spark, data_dir("odd"), scratch).collect()
    published = f"{scratch}/extract/current"
    terms = {r["course_id"][:4] for r in LmsTables(spark, published).courses("course_id").where("course_id rlike '^1[0-9]{2}[1478]-'").collect()}
    by_term = set(runner.SCHEDULED_REPORTS | runner.REQUESTED_REPORTS) - set(audit.TERMLESS)
    assert sorted((r["report"], r["term"]) for r in got) == sorted(
        [(report, "all") for report in audit.TERMLESS] + [(report, term) for report in by_term for term in terms]
    )
    rows = {(r["report"], r["term"]): r["rows"] for r in got}
    for report in audit.TERMLESS:
        assert rows[report, "all"] == (runner.SCHEDULED_REPORTS | runner.REQUESTED_REPORTS)[report](spark, published).count()
    busiest = [max(terms, key=lambda term: rows[report, term]) for report in sorted(by_term)]
    for report, term in zip(sorted(by_term), busiest):
        build = (runner.SCHEDULED_REPORTS | runner.REQUESTED_REPORTS)[report]
        assert rows[report, term] == build(spark, published, term=term).count(), (report, term)

    # Each report is written for each term, those without rows with their header.
    for (report, term), count in rows.items():
        lines = []
        for file in glob.glob(f"{scratch}/export/{report}_20160701-000000/term={term}/part-*"):
            with open(file, encoding="utf-8", newline="") as part:
                found = list(csv.reader(part, escapechar="\\"))
            assert len({tuple(found[0])}) == 1
            lines += found[1:]
        assert glob.glob(f"{scratch}/export/{report}_20160701-000000/term={term}/part-*")
        assert len(lines) == count, (report, term)


def test_greedy_report_starts_with_its_markers(spark, scratch):
    data = export.stored_report(links.hardlinks_greedy_report(spark, data_dir("sf0.01"), "1157"), f"{scratch}/greedy")
    marks = [r["link_found"] == links.HTML_FILE_MARKER for r in data.orderBy(export.PLACE).collect()]
    assert True in marks and False in marks
    assert marks == sorted(marks, reverse=True)


def test_orphans_are_exported_by_exact_size(spark, scratch):
    """Folders whose sizes are equal in megabytes but not in bytes."""
    sizes = [(k, 1_000_000 + (k * 7) % 11) for k in range(2, 11)]
    tables = {
        "xyf_urls": spark.createDataFrame(
            [(1, None, "courses", "/internal/courses"), *[(k, 1, f"gone{k}", f"/internal/courses/gone{k}") for k, _ in sizes]],
            "file_id long, parent_id long, file_name string, full_path string"),
        "xyf_files": spark.createDataFrame([(k, size, None) for k, size in sizes], "file_id long, file_size long, mime_type string"),
        "course_main": spark.createDataFrame([(1, "c")], "pk1 long, course_id string"),
    }
    data = export.stored_report(storage.orphaned_internal_report(spark, tables), f"{scratch}/orphans")
    assert [r["course_id"] for r in data.orderBy(export.PLACE).collect()] == [f"gone{k}" for k, _ in sorted(sizes, key=lambda s: -s[1])]


def test_export_is_named_by_the_term_used(spark, scratch):
    for report, name in [("hardlinks_greedy_report", "hardlinks_report_greedy_1157"), ("stale_courses_report", "stale_courses_report_all")]:
        back = export.export_report(spark, data_dir("sf0.001"), report, f"{scratch}/{report}", run_ts=roster.dt.datetime(2016, 7, 1))
        assert glob.glob(f"{scratch}/{report}/*") == [f"{scratch}/{report}/{name}_20160701-000000"]
        assert back.columns


@pytest.mark.parametrize("sent", [0, 1000])
def test_pairs_are_sorted_without_being_shuffled(spark, monkeypatch, sent):
    """A key with many rows on both sides; null keys meet nothing."""
    monkeypatch.setattr(relational, "MOST_SENT_ROWS", sent)
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 500)
    left = [(1, f"u{k * 37 % 100:02}") for k in range(100)] + [(2, "u05"), (2, "u05"), (3, "u06"), (None, "u07")]
    right = [(1, f"t{k}") for k in range(40)] + [(2, "t1"), (4, "t2"), (None, "t3")]
    pairs = relational.sorted_pairs(
        spark.createDataFrame(left, "k int, name string"), spark.createDataFrame(right, "k int, test string"), ["k"], ["name"])
    got = [tuple(r) for r in pairs.collect()]
    assert sorted(got) == sorted((k, name, test) for k, name in left for other, test in right if k is not None and k == other)
    assert [name for _, name, _ in got] == sorted(name for _, name, _ in got)
    if sent:
        assert pairs.rdd.getNumPartitions() > 4
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "partitioning(" not in plan and "Sort" not in plan


def test_long_reports_of_pairs_are_exported_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(export, "SPREADSHEET_ROWS", 20)
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 20)
    day = roster.dt.datetime(2013, 1, 1)
    root = write_extract(spark, f"{scratch}/extract", {
        "course_main": [(1, "1157-INST00-A", "A", "Y", day, day)],
        "users": [(k, f"{'abcdefghij'[k * 7 % 10]}{k}", "F", "L", None) for k in range(10)],
        "course_users": [(k, 1, k, "P", "Y", day, day) for k in range(10)],
        "course_contents": [(k, None, 1, f"Test {k}", "resource/x-bb-asmt-test-link", "Y", None, day, day) for k in range(9)],
        "course_assessment": [(k, 1, f"Test {k}", "Y") for k in range(9)],
        "link": [(k, k, "COURSE_ASSESSMENT", k) for k in range(9)],
    })
    expected = roster.force_completion_report(spark, root, "1157").collect()
    runner.run_reports_for_term(spark, root, "1157", out_dir=f"{scratch}/run")
    [path] = glob.glob(f"{scratch}/run/*/export/force_completion_report_1157_*")
    lines = []
    for file in sorted(glob.glob(f"{path}/part-*.csv.gz")):
        with gzip.open(file, "rt", encoding="utf-8", newline="") as part:
            lines += list(csv.reader(part, escapechar="\\"))[1:]
    assert len(lines) == len(expected) == 90
    assert [line[0] for line in lines] == [r["user_id"] for r in expected] == sorted(r["user_id"] for r in expected)
    assert export.read_report(spark, path).count() == len(expected)
