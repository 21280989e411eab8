"""Link extraction, normalisation and verdicts, checked by hand and against a brute force."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from coursesweep.config import DEFAULT_SITE, LinkRules
from coursesweep.functions import links as L
from coursesweep.plans import links

RULES = LinkRules()

# Raw link, expected rule, expected normalised URL (None: same as the lower-cased input).
VERDICT_CASES = [
    ("https://mail.example.edu/owa/redir.aspx?u=1", "webmail_redirect", None),
    ("About:Blank", "blank", "about:blank"),
    ("@X@EmbeddedFile.requestUrlStub@X@bbcswebdav/xid-12_1", "managed", "https://bblearn.example.edu/bbcswebdav/xid-12_1"),
    ("https://example.com/courses/1", "external", None),
    ("/images/ci/smile.gif", "editor_image", None),
    ("https://bblearn.example.edu/bbcswebdav/courses/X/a.pdf", "internal", None),
    ("@X@EmbeddedFile.requestUrlStub@X@webapps/tool", "internal", "https://bblearn.example.edu/webapps/tool"),
    ("www.example.com/courses/1", "internal", None),
    ("mailto:courses@example.edu", "internal", None),
    ("/bbcswebdav/institution/a.pdf", "relative", None),
    ("%20Week 1/Notes.PDF%20", "relative", "week%201/notes.pdf"),
    ("tel:5550100", "relative", None),
    ("/webapps/login", "other", None),
    ("https://bblearn.example.edu/bbcswebdav/institution/a.pdf", "other", None),
    ("#top", "other", None),
    ("javascript:void(0)", "other", None),
    ("data:image/png;base64,AAAA", "other", None),
    ("notes.network.pdf", "other", None),
    ("%20%20", "dropped", "<null>"),
    ("", "dropped", "<null>"),
    (" /courses/x\t", "internal", "/courses/x"),
]


def test_verdict_cases(spark):
    rows = [(raw,) for raw, _, _ in VERDICT_CASES] + [(None,)]
    df = spark.createDataFrame(rows, "raw_url string")
    found = df.select(F.array(F.struct(F.lit("a").alias("tag"), "raw_url")).alias("links"))
    classified = links.exploded_links(found, DEFAULT_SITE).collect()
    got = {r.raw_url: (r.url, r.rule, r.bad) for r in classified}
    for raw, rule, url in VERDICT_CASES:
        expected_url = None if url == "<null>" else (url or raw.lower())
        assert got[raw] == (expected_url, rule, rule in L.BAD_RULES), raw
        assert brute.rule_of(brute.normalize(raw)) == rule
    assert got[None] == (None, "dropped", False)


# Bodies made up for the test.
EXTRACTION_CASES = [
    ('<p><a href="x">1</a><img src="i.png"><A HREF=\'y\'>2</A></p>', [("a", "x"), ("a", "y"), ("img", "i.png")]),
    ("<img src=a.gif><a href=b>b</a>", [("a", "b"), ("img", "a.gif")]),
    ('<a name="n">no href</a><a href="">empty</a><a href="  ">blank</a>', [("a", ""), ("a", "  ")]),
    ('<!-- <a href="/courses/old">old</a> --><a href="/live">x</a>', [("a", "/live")]),
    ("<script>var s = \"<a href='/webapps/x'>\";</script><a href='ok'>", [("a", "ok")]),
    ("<style>a{}</style><a href=u1>", [("a", "u1")]),
    ('<a title="href=bad" href="good">', [("a", "good")]),
    ('<a data-href="no" href="yes">', [("a", "yes")]),
    ('<a href="a?x=1&amp;y=2&lt;&gt;&quot;&#39;&amp;lt;">', [("a", "a?x=1&y=2<>\"'&lt;")]),
    ('<abbr href="no"><article><img src="/courses/a.png"></article>', [("img", "/courses/a.png")]),
    ('<a\nhref="multi\nline">', [("a", "multi\nline")]),
    ('<a href="1" href="2">', [("a", "1")]),
    ('<a title=">" href="after">', [("a", "after")]),
    ("<a href='x'><!-- unterminated <a href='y'>", [("a", "x")]),
    ("<a href=it's.html>1</a> it's <a href='next'>", [("a", "it's.html"), ("a", "next")]),
    ('<a title="<!--" href="shown">1</a><a href="too">', [("a", "shown"), ("a", "too")]),
    ("plain text, no markup", []),
]


@pytest.mark.parametrize("body, expected", EXTRACTION_CASES)
def test_extraction_cases(spark, body, expected):
    row = spark.createDataFrame([(body,)], "b string").select(L.link_array(F.col("b")).alias("l")).first()
    assert [(x.tag, x.raw_url) for x in row.l] == expected
    assert brute.extract_links(body) == expected


def test_large_body_is_parsed_whole(spark):
    # A made-up 200 KB body with the only bad link at the very end.
    filler = "<p>" + "word " * 40_000 + "</p>"
    body = filler + '<a href="https://example.com/ok">x</a>' + filler + '<a href="/courses/last">y</a>'
    row = spark.createDataFrame([(body,)], "b string").select(
        L.first_bad_link(F.col("b"), RULES).alias("f")
    ).first()
    assert row.f == "/courses/last"


def _current_bodies(root):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT DISTINCT c.pk1, c.crsmain_pk1, c.title, c.main_data FROM read_parquet('{root}/course_contents.parquet') c
            WHERE c.dtmodified = (SELECT max(dtmodified) FROM read_parquet('{root}/course_contents.parquet') c2
                                  WHERE c2.pk1 = c.pk1)"""
    ).fetchall()
    courses = dict(con.execute(f"SELECT pk1, course_id FROM read_parquet('{root}/course_main.parquet')").fetchall())
    return rows, courses


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_inventory_and_verdicts_match_brute_force(spark, dataset):
    root = data_dir(dataset)
    items, _ = _current_bodies(root)
    inventory, verdicts = [], []
    for pk, crs, _, body in items:
        if body is None:
            continue
        for i, (tag, raw) in enumerate(brute.extract_links(body)):
            inventory.append((pk, crs, i, tag, raw))
            url = brute.normalize(raw)
            rule = brute.rule_of(url)
            verdicts.append((pk, i, url, rule, brute.is_bad(rule)))
    assert Counter(tuple(r) for r in links.link_inventory(spark, root).collect()) == Counter(inventory)
    assert Counter(tuple(r) for r in links.link_verdicts(spark, root).collect()) == Counter(verdicts)


def _brute_hardlinks(root, term, any_term=False):
    items, courses = _current_bodies(root)
    prefix = f"{term}-INST00-"
    best = {}
    for pk, crs, _, body in items:
        cid = courses.get(crs)
        if cid is None or body is None or "<a" not in body:
            continue
        if not any_term:
            if not (cid.startswith(prefix) and len(cid) > len(prefix) and "A" <= cid[len(prefix)] <= "Z"):
                continue
        found = brute.first_bad(body)
        if found is not None and (cid not in best or pk < best[cid][0]):
            best[cid] = (pk, found)
    return {(cid, url) for cid, (_, url) in best.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hardlinks_report_matches_brute_force(spark, dataset):
    root = data_dir(dataset)
    got = [tuple(r) for r in links.hardlinks_report(spark, root, "1157").collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_hardlinks(root, "1157")
    assert len(got) > 0


def test_bad_links_by_item_matches_brute_force(spark):
    root = data_dir("sf0.01")
    items, courses = _current_bodies(root)
    expected = Counter()
    for pk, crs, title, body in items:
        if body is None:
            continue
        for i, (_, raw) in enumerate(brute.extract_links(body)):
            url = brute.normalize(raw)
            rule = brute.rule_of(url)
            if brute.is_bad(rule):
                expected[(courses.get(crs), pk, title, i, url, rule)] += 1
    assert Counter(tuple(r) for r in links.bad_links_by_item(spark, root).collect()) == expected


def test_host_and_rule_counts_match_brute_force(spark):
    root = data_dir("sf0.01")
    items, courses = _current_bodies(root)
    hosts, rules = {}, {}
    for pk, crs, _, body in items:
        if body is None:
            continue
        cid = courses.get(crs)
        prefix = cid.split("-")[0] if cid else None
        term = prefix if prefix and len(prefix) == 4 and prefix[0] == "1" and prefix[1:3].isdigit() and prefix[3] in "1478" else None
        for i, (_, raw) in enumerate(brute.extract_links(body)):
            url = brute.normalize(raw)
            rule = brute.rule_of(url)
            links_, items_, courses_ = rules.setdefault((term, rule), [0, set(), set()])
            rules[(term, rule)][0] += 1
            items_.add(pk)
            courses_.add(crs)
            if url and (url.startswith("http://") or url.startswith("https://")):
                rest = url.split("://", 1)[1]
                host = rest
                for stop in "/?#:":
                    host = host.split(stop, 1)[0]
                h = hosts.setdefault(host, [0, set(), set()])
                h[0] += 1
                h[1].add(pk)
                h[2].add(crs)
    got_rules = {(r.term, r.rule): (r.links, r.items, r.courses) for r in links.link_rule_counts(spark, root).collect()}
    assert got_rules == {k: (v[0], len(v[1]), len(v[2])) for k, v in rules.items()}
    got_hosts = {r.host: (r.links, r.items, r.courses) for r in links.embedded_host_usage(spark, root).collect()}
    assert got_hosts == {k: (v[0], len(v[1]), len(v[2])) for k, v in hosts.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hardlink_rate_matches_brute_force(spark, dataset):
    root = data_dir(dataset)
    items, courses = _current_bodies(root)
    scanned = {crs for _, crs, _, body in items if body is not None and "<a" in body}
    expected = {}
    for key, cid in courses.items():
        term = (cid or "").split("-")[0]
        if not re.fullmatch("1[0-9]{2}[1478]", term):
            continue
        counts = expected.setdefault(term, [0, 0])
        if cid.startswith(f"{term}-INST00-"):
            counts[0] += 1
            counts[1] += key in scanned and "A" <= cid[12:13] <= "Z"
    rates = {r.term: r for r in links.hardlink_rate_by_term(spark, root).collect()}
    assert {term: [r.courses, r.scanned] for term, r in rates.items()} == expected
    for term, r in rates.items():
        assert r.flagged == len(_brute_hardlinks(root, term))
        assert r.share == (pytest.approx(r.flagged / r.scanned) if r.scanned else None)


def test_distinct_hosts_estimate_within_tolerance(spark):
    root = data_dir("sf0.01")
    verdicts = links.link_verdicts(spark, root)
    est = {r.term: r.hosts_estimate for r in links.distinct_link_hosts_approx(spark, root).collect()}
    assert est
    inv = links.link_inventory(spark, root).select("item_pk1", "course_pk1").distinct()
    terms = spark.read.parquet(f"{root}/course_main.parquet").select(
        F.col("pk1").alias("course_pk1"), F.split("course_id", "-")[0].alias("prefix")
    )
    exact = (
        verdicts.join(inv, "item_pk1")
        .join(terms, "course_pk1", "left")
        .select(F.when(F.col("prefix").rlike(r"\A1[0-9]{2}[1478]\z"), F.col("prefix")).alias("term"),
                L.url_host(F.col("url")).alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("term").agg(F.countDistinct("host").alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(est[r.term] - r.n) <= 0.05 * r.n
