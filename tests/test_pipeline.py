"""Extract loading, report export, the resumable term run and the streaming job."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from conftest import data_dir
from coursesweep.plans import links, runner
from coursesweep.sources import export, extract
from coursesweep.sources.schemas import SCHEMAS
from coursesweep.sources.tables import load_tables
from coursesweep.streaming import hardlinks as stream
from extract_builder import write_extract

T = dt.datetime


def test_load_lms_extract_quarantines_and_publishes(spark, scratch):
    root = write_extract(spark, f"{scratch}/in", {
        "users": [(1, "ab1", "A", "B", ""), (2, None, "C", "D", "x@example.edu"), (3, "cd3", "", "F", None),
                  (1, "ab1", "A", "B", "")],
        "course_contents": [
            (1, None, 9, "old", "h", "Y", None, T(2012, 1, 1), T(2012, 1, 1)),
            (1, None, 9, "new", "h", "Y", "", T(2012, 1, 1), T(2013, 1, 1)),
            (1, None, 9, "new", "h", "Y", "", T(2012, 1, 1), T(2013, 1, 1)),
            (2, None, 9, "t", None, "Y", None, T(2012, 1, 1), T(2012, 1, 1)),
        ],
    })
    out = f"{scratch}/out"
    counts = {r.table_name: (r.rows_read, r.rows_bad, r.rows_current)
              for r in extract.load_lms_extract(spark, root, out).collect()}
    assert counts["users"] == (4, 2, 1)
    assert counts["course_contents"] == (4, 1, 1)
    assert counts["files"] == (0, 0, 0)
    current = spark.read.parquet(f"{out}/current/course_contents.parquet").collect()
    assert [(r.pk1, r.title, r.main_data) for r in current] == [(1, "new", None)]
    users = spark.read.parquet(f"{out}/current/users.parquet").collect()
    assert [(r.user_id, r.email) for r in users] == [("ab1", None)]
    bad = spark.read.parquet(f"{out}/quarantine").where(F.col("table_name") == "users").collect()
    assert len(bad) == 2
    # A rerun replaces the outputs instead of appending to them.
    again = {r.table_name: r.rows_current for r in extract.load_lms_extract(spark, root, out).collect()}
    assert again["users"] == 1
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    assert spark.read.parquet(f"{out}/current/users.parquet").count() == 1


def test_reports_read_published_tables_and_frames(spark, scratch):
    root = data_dir("sf0.001")
    expected = sorted(map(tuple, links.bad_links_by_item(spark, root).collect()))
    assert expected
    extract.load_lms_extract(spark, root, scratch, ("course_contents", "course_main"))
    assert sorted(map(tuple, links.bad_links_by_item(spark, f"{scratch}/current").collect())) == expected
    frames = load_tables(spark, root, names=("course_contents", "course_main"))
    assert sorted(map(tuple, links.bad_links_by_item(spark, frames).collect())) == expected


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame([("  a ", None, ["x", "y"]), ("b", 2, [])], "k string, v int, tags array<string>")
    path = export.write_report(df, scratch, "demo", "1157", T(2016, 7, 1), mode="greedy")
    assert os.path.basename(path) == "demo_greedy_1157_20160701-000000"
    back = sorted(tuple(r) for r in export.read_report(spark, path).collect())
    # Nulls are written as N/A and come back as nulls; blanks and empty fields stay as they are.
    assert back == [("  a ", None, "x; y"), ("b", "2", "")]
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    texts = [open(os.path.join(path, f), encoding="utf-8").read() for f in parts]
    assert all(t.splitlines()[0] == "k,v,tags" for t in texts)
    assert "  a ,N/A,x; y" in "".join(texts)


def test_run_reports_for_term_resumes(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/run"
    first = {r.report: (r.term, r.rows) for r in runner.run_reports_for_term(spark, root, "1157", out_dir=out).collect()}
    assert set(first) == set(runner.SCHEDULED_REPORTS)
    assert first["stale_courses_report"][0] == "all" and first["hardlinks_report"][0] == "1157"
    assert first["hardlinks_report"][1] == links.hardlinks_report(spark, root, "1157").count()
    [data] = glob.glob(f"{out}/1157-*/data/hardlinks_report")
    stamp = os.path.getmtime(data)
    second = {r.report: (r.term, r.rows) for r in runner.run_reports_for_term(spark, root, "1157", out_dir=out).collect()}
    assert second == first
    assert os.path.getmtime(data) == stamp


def _write_changes(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["course_contents"]).coalesce(1).write.mode("overwrite").parquet(folder)


def test_stream_keeps_newest_version_and_resumes(spark, scratch):
    root = write_extract(spark, f"{scratch}/extract", {
        "course_main": [(1, "1157-INST00-A", "A", "Y", T(2012, 1, 1), T(2012, 1, 1)),
                        (2, "1154-INST00-b", "B", "Y", T(2012, 1, 1), T(2012, 1, 1)),
                        (3, "MASTER-X", "C", "Y", T(2012, 1, 1), T(2012, 1, 1))],
    })
    changes = f"{scratch}/changes"
    bad = '<a href="/courses/bad">x</a>'
    good = '<a href="https://example.com">x</a>'

    def row(pk, crs, body, when):
        return (pk, None, crs, "t", "h", "Y", body, T(2012, 1, 1), when)

    _write_changes(spark, [row(10, 1, bad, T(2013, 1, 1)), row(20, 2, bad, T(2013, 1, 1)),
                           row(30, 3, bad, T(2013, 1, 1))], f"{changes}/part1")
    state = f"{scratch}/state"
    first = sorted(tuple(r) for r in stream.run_hardlinks_stream(spark, f"{changes}/*", root, state).collect())
    assert first == [("1154-INST00-b", "/courses/bad"), ("1157-INST00-A", "/courses/bad")]
    # A fix, then a late older version of the same item, then a repeat.
    _write_changes(spark, [row(10, 1, good, T(2014, 1, 1))], f"{changes}/part2")
    _write_changes(spark, [row(10, 1, bad, T(2012, 6, 1)), row(20, 2, bad, T(2013, 1, 1))], f"{changes}/part3")
    second = sorted(tuple(r) for r in stream.run_hardlinks_stream(spark, f"{changes}/*", root, state, files_per_batch=1).collect())
    assert second == [("1154-INST00-b", "/courses/bad")]


def test_replaced_extract_is_read_anew(spark, scratch, monkeypatch):
    root = f"{scratch}/extract"
    body = lambda name: f'<a href="/courses/{name}">x</a>'

    def replace(name, courses):
        new = write_extract(spark, f"{scratch}/{name}", {
            "course_main": [(k, f"1157-INST0{k}-A", "A", "Y", T(2012, 1, 1), T(2012, 1, 1)) for k in range(courses)],
            "course_contents": [(10, None, 0, "t", "h", "Y", body(name), T(2012, 1, 1), T(2013, 1, 1))],
        })
        for table in ("course_main", "course_contents"):
            os.makedirs(f"{root}/{table}.parquet", exist_ok=True)
            [part] = glob.glob(f"{new}/{table}.parquet/part-*.parquet")
            shutil.copyfile(part, f"{root}/{table}.parquet/part.parquet")

    monkeypatch.setattr(runner, "SCHEDULED_REPORTS", {
        "courses": lambda spark, root, term: spark.read.parquet(f"{root}/course_main.parquet").select("course_id")
    })
    contents, state = f"{root}/course_contents.parquet", f"{scratch}/state"
    for name, courses in (("old", 1), ("new", 2), ("new", 2)):
        if not os.path.exists(f"{scratch}/{name}"):
            replace(name, courses)
        expected = [("1157-INST00-A", f"/courses/{name}")]
        assert [tuple(r) for r in stream.hardlinks_stream(spark, root).collect()] == expected
        assert [tuple(r) for r in stream.run_hardlinks_stream(spark, contents, root, state).collect()] == expected
        assert [r.rows for r in runner.run_reports_for_term(spark, root, "1157", out_dir=f"{scratch}/run").collect()] == [courses]
    assert sorted(f for f in os.listdir(state) if "start" in f) == ["start=2"]


def test_stream_matches_batch_rule(spark):
    root = data_dir("sf0.01")
    streamed = {tuple(r) for r in stream.hardlinks_stream(spark, root).collect()}
    batch = set()
    for term in {r.prefix for r in spark.read.parquet(f"{root}/course_main.parquet")
                 .select(F.split("course_id", "-")[0].alias("prefix")).distinct().collect()}:
        if len(term) == 4 and term[0] == "1" and term[1:3].isdigit() and term[3] in "1478":
            batch |= {tuple(r) for r in links.hardlinks_report(spark, root, term).collect()}
    # The stream scans every id of a valid term scope; the batch report only ids continuing A-Z.
    assert batch <= streamed
    assert {c for c, _ in streamed - batch} == {
        c for c, _ in streamed if not ("A" <= c[12:13] <= "Z")
    }
