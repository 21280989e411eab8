"""The archive of stale courses against plain Python, and what an interrupted run leaves."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from coursesweep.plans import archive, roster
from coursesweep.sources.releases import Releases


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_archived_rows(spark, scratch, dataset):
    root = data_dir(dataset)
    read = lambda name: set(map(lambda r: tuple(r.items()), pq.read_table(f"{root}/{name}.parquet").to_pylist()))
    tables = {name: [dict(r) for r in read(name)] for name in (
        "course_main", "course_users", "course_contents", "course_assessment", "link", "course_contents_files", "files",
        "file_bodies", "domain_course_coll", "xyf_urls", "xyf_files")}
    expected = Counter()
    for course in {r["course_id"] for r in roster.stale_courses_report(spark, root).collect()}:
        pk = {r["pk1"] for r in tables["course_main"] if r["course_id"] == course}
        items = {r["pk1"] for r in tables["course_contents"] if r["crsmain_pk1"] in pk}
        files = {r["files_pk1"] for r in tables["course_contents_files"] if r["course_contents_pk1"] in items}
        folders = [f"/courses/{course}", f"/internal/courses/{course}"]
        inside = lambda path: any(path == f or path.startswith(f + "/") for f in folders)
        stored = {r["file_id"] for r in tables["xyf_urls"] if inside(r["full_path"])}
        keys = {
            "course_main": ("pk1", pk), "course_users": ("crsmain_pk1", pk), "course_contents": ("crsmain_pk1", pk),
            "course_assessment": ("crsmain_pk1", pk), "domain_course_coll": ("course_main_pk1", pk),
            "link": ("course_contents_pk1", items), "course_contents_files": ("course_contents_pk1", items),
            "files": ("pk1", files), "file_bodies": ("files_pk1", files), "xyf_files": ("file_id", stored),
        }
        for name, (key, values) in keys.items():
            expected[course, name] = sum(r[key] in values for r in tables[name])
        expected[course, "xyf_urls"] = sum(inside(r["full_path"]) for r in tables["xyf_urls"])
    got = {(r["course_id"], r["table_name"]): r["rows"] for r in archive.stale_course_archive(spark, root, path=scratch).collect()}
    assert got == +expected
    assert len(got) > 11
    body = archive.read_archive(spark, scratch, "course_contents")
    assert body.columns[0] == archive.COURSE and set(body.columns[1:]) == set(tables["course_contents"][0])


def test_interrupted_run_leaves_the_old_archive(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    first = archive.stale_course_archive(spark, root, path=scratch).count()
    users = archive.read_archive(spark, scratch, "course_users").count()
    with monkeypatch.context() as broken:
        broken.setattr(archive, "folder_prefixes", lambda path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.stale_course_archive(spark, root, as_of=roster.dt.date(2013, 1, 1), path=scratch)
    assert Releases(spark, scratch).last() == 1
    assert archive.read_archive(spark, scratch, "course_users").count() == users
    assert archive.stale_course_archive(spark, root, path=scratch).count() == first
    assert Releases(spark, scratch).last() == 2
    assert archive.read_archive(spark, scratch, "course_users").count() == users
