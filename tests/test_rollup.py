"""Findings along the domain hierarchy against the single reports and a plain walk."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from coursesweep.plans import links, rollup, roster, storage


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_totals_of_each_domain(spark, dataset):
    root = data_dir(dataset)
    read = lambda name: pq.read_table(f"{root}/{name}.parquet").to_pylist()
    domains = {r["pk1"]: r for r in read("domain")}
    ids = {r["pk1"]: r["course_id"] for r in read("course_main")}
    covers = defaultdict(set)
    for r in read("domain_course_coll"):
        at, seen = r["domain_pk1"], set()
        while at in domains and at not in seen and r["course_main_pk1"] in ids:
            seen.add(at)
            covers[at].add(ids[r["course_main_pk1"]])
            at = domains[at]["parent_pk1"]

    people, tests = defaultdict(set), defaultdict(set)
    for r in roster.course_instructor_roster(spark, root).collect():
        people[r["course_id"]].add(r["user_id"])
    t = roster.LmsTables(spark, root)
    for r in roster.forced_test_rows(t, None, roster.DEFAULT_SITE).collect():
        tests[r["course_id"]].add(r["item_pk1"])
    stale = {r["course_id"] for r in roster.stale_courses_report(spark, root).collect()}
    bad = {r["course_id"] for r in links.bad_links_by_item(spark, root).collect()}
    media = {r["course_id"]: r["files"] for r in storage.media_files_per_course(spark, root).collect()}
    used = {r["course_id"]: r["bytes"] for r in storage.course_storage_usage(spark, root).collect()}
    expected = {
        (pk, r["name"], len(c), len(set().union(*(people[x] for x in c))), len(c & stale), len(set().union(*(tests[x] for x in c))),
         len(c & bad), sum(media.get(x, 0) for x in c), sum(used[x] for x in c))
        for pk, r in domains.items() for c in [covers[pk]]
    }
    got = [tuple(r) for r in rollup.domain_audit_rollup(spark, root).collect()]
    assert len(got) == len(domains)
    assert set(got) == expected
    assert all(any(r[k] for r in got) for k in range(2, 9))
