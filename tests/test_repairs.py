"""Links into the content store, those of HTML files included, against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from coursesweep.functions.links import percent_decoded, with_links
from coursesweep.plans import links, repairs, storage

ERESERVE = re.compile("(DVD|VT|T)[0-9]{2,5}_(.+).html", re.IGNORECASE | re.DOTALL)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class Plain:
    """What the queries are made of, from whole tables held in memory."""

    def __init__(self, root: str):
        self.courses = {r["pk1"]: r["course_id"] for r in rows(root, "course_main")}
        self.items = {}
        for r in rows(root, "course_contents"):
            if r["pk1"] not in self.items or r["dtmodified"] > self.items[r["pk1"]]["dtmodified"]:
                self.items[r["pk1"]] = r
        names = {r["pk1"]: r["link_name"] for r in rows(root, "files")}
        self.deployed = set()  # (item, file, file name)
        for r in rows(root, "course_contents_files"):
            item, name = self.items.get(r["course_contents_pk1"]), names.get(r["files_pk1"])
            if item and name and (item["available_ind"], item["cnthndlr_handle"]) == ("Y", "resource/x-bb-file"):
                if ".htm" in name and not ERESERVE.search(name):
                    self.deployed.add((item["pk1"], r["files_pk1"], name))
        bodies = {r["files_pk1"]: r["body"] for r in rows(root, "file_bodies")}
        texts = [("item", pk, r["main_data"]) for pk, r in self.items.items()]
        texts += [("file", pk, bodies.get(pk)) for pk in {file for _, file, _ in self.deployed}]
        self.links = []  # (source, key, position, raw, url, rule)
        for source, pk, text in texts:
            for position, (_, raw) in enumerate(brute.extract_links(text or "")):
                url = brute.normalize(raw)
                self.links.append((source, pk, position, raw, url, brute.rule_of(url)))
        self.paths = {r["full_path"]: r["file_id"] for r in rows(root, "xyf_urls")}
        self.kinds = {r["file_id"]: r["mime_type"] for r in rows(root, "xyf_files")}


def store_path(raw: str) -> str | None:
    found = re.search("bbcswebdav([^?#]*)", raw, re.IGNORECASE)
    return found and unquote(found[1].rstrip())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plain(request):
    root = data_dir(request.param)
    return root, Plain(root)


def test_html_file_courses(spark, plain):
    root, p = plain
    got = [tuple(r) for r in links.html_file_courses(spark, root).collect()]
    assert len(got) == len(p.deployed) > 0
    assert set(got) == {(p.courses.get(p.items[item]["crsmain_pk1"]), item, file, name) for item, file, name in p.deployed}


def test_greedy_file_links(spark, plain):
    root, p = plain
    bad = defaultdict(list)
    for source, pk, position, _, url, rule in p.links:
        if source == "file" and brute.is_bad(rule):
            bad[pk].append((position, url, rule))
    expected = {
        (p.courses.get(p.items[item]["crsmain_pk1"]), item, file, name, *link) for item, file, name in p.deployed for link in bad[file]
    }
    got = [tuple(r) for r in repairs.greedy_file_links(spark, root).collect()]
    assert len(got) == len(expected) > 0
    assert set(got) == expected


def test_hardlink_repairs(spark, plain):
    root, p = plain
    expected = set()
    for source, pk, position, raw, url, rule in p.links:
        if brute.is_bad(rule) and "bbcswebdav" in raw.lower():
            path = store_path(raw)
            file = p.paths.get(path)
            status = "missing" if file not in p.kinds else "trash" if p.kinds[file] == "trash" else "repairable"
            managed = f"@X@EmbeddedFile.requestUrlStub@X@bbcswebdav/xid-{file}_1" if status == "repairable" else None
            expected.add((source, pk, position, url, path, file, status, managed))
    got = [tuple(r) for r in repairs.hardlink_repairs(spark, root).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected
    assert {r[6] for r in got} >= {"missing", "repairable"}


def test_repaired_content(spark, plain):
    """Each repaired link is now managed, the others are as before, and outside the values nothing has changed."""
    root, p = plain
    bodies = {r["files_pk1"]: r["body"] for r in rows(root, "file_bodies")}
    new = defaultdict(dict)
    for r in repairs.hardlink_repairs(spark, root).where("status = 'repairable'").collect():
        new[r["source"], r["source_pk1"]][r["position"]] = r["managed_url"]
    found = {(r["source"], r["source_pk1"]): r for r in repairs.repaired_content(spark, root).collect()}
    assert set(found) == set(new)
    for (source, pk), row in found.items():
        old = p.items[pk]["main_data"] if source == "item" else bodies[pk]
        before, after = brute.extract_links(old), brute.extract_links(row["text"])
        assert after == [(tag, new[source, pk].get(k, raw)) for k, (tag, raw) in enumerate(before)]
        assert row["repaired"] == len(new[source, pk])
        pieces = re.split("@X@EmbeddedFile.requestUrlStub@X@bbcswebdav/xid-[0-9]+_1", row["text"])
        at = 0
        for piece in pieces:
            at = old.index(piece, at) + len(piece)


def test_only_values_of_links_change(spark):
    """Made-up bodies with the same address in every kind of place."""
    bodies = {
        "<a title='href=\"u\"' a HREF = u>u</a><!-- <a href='u'> --><img src='u'/><A href=\"u\">": {0: "N", 2: "M"},
        "<script>'<a href=u>'</script><img alt=x SRC='u'>$0 \\ \x00<a name=u><a href='u&amp;v'>": {1: "N", 0: "M"},
        "plain u": {},
    }
    want = [
        "<a title='href=\"u\"' a HREF = N>u</a><!-- <a href='u'> --><img src='M'/><A href=\"u\">",
        "<script>'<a href=u>'</script><img alt=x SRC='N'>$0 \\ \x00<a name=u><a href='M'>",
        "plain u",
    ]
    df = spark.createDataFrame(list(bodies.items()), "body string, new map<int,string>")
    assert [r[0] for r in df.select(with_links(F.col("body"), F.col("new"))).collect()] == want


def test_media_file_usage(spark, plain):
    root, p = plain
    users = defaultdict(lambda: (set(), set(), set()))
    holders = defaultdict(set)
    for item, file, _ in p.deployed:
        holders[file].add(p.items[item]["crsmain_pk1"])
    for source, pk, _, raw, url, rule in p.links:
        number = re.search("xid-([0-9]+)", url or "")
        targets = {int(number[1])} if rule == "managed" and number else set()
        if rule != "external" and store_path(raw) in p.paths:
            targets.add(p.paths[store_path(raw)])
        for file in targets:
            items, files, courses = users[file]
            (items if source == "item" else files).add(pk)
            courses |= {p.items[pk]["crsmain_pk1"]} if source == "item" else holders[pk]
    got = [tuple(r) for r in repairs.media_file_usage(spark, root).collect()]
    assert sorted(r[0] for r in got) == sorted(r["file_path"] for r in storage.media_files_report(spark, root).collect())
    assert {r[0]: (r[1], *r[3:]) for r in got} == {r[0]: (p.paths[r[0]], *map(len, users[p.paths[r[0]]])) for r in got}
    assert any(r[3] for r in got)


def test_percent_decoding_of_odd_escapes(spark):
    """Random text of escapes, cut-off characters, plus signs and stray percent signs."""
    rng = random.Random(1)
    pieces = ["%", "%%", "%2", "%zz", "+", "%2B", "%25", "%2541", "a", " ", "é", "%C3%A9", "%c3", "%E6%9D%B1", "%F0%9F%98%80", "%41", "/", "%00"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(500)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", percent_decoded(F.col("t")).alias("decoded")).collect()
    assert {r["t"]: r["decoded"] for r in got} == {t: unquote(t) for t in texts}
