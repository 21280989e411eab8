"""Queries without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from conftest import data_dir
from coursesweep.plans import content, links, roster, storage
from coursesweep.sources import extract

TERM = re.compile(r"\A1[0-9]{2}[1478]\Z")


def _con(root):
    con = duckdb.connect()
    for name in ("course_main", "users", "course_users", "course_contents", "course_assessment", "link",
                 "files", "course_contents_files", "xyf_urls", "xyf_files", "domain_course_coll", "domain_admin"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    con.execute("""CREATE VIEW current_item AS SELECT DISTINCT * FROM course_contents c
                   WHERE dtmodified = (SELECT max(dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)""")
    return con


def _bad_links(con):
    """(course_pk1, item_pk1, position, url, rule) of every bad link of current items."""
    out = []
    for pk, crs, body in con.execute("SELECT pk1, crsmain_pk1, main_data FROM current_item WHERE main_data IS NOT NULL").fetchall():
        for i, (_, raw) in enumerate(brute.extract_links(body)):
            url = brute.normalize(raw)
            out.append((crs, pk, i, url, brute.rule_of(url)))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_broken_managed_links(spark, dataset):
    root = data_dir(dataset)
    con = _con(root)
    store = defaultdict(list)
    for fid, mime in con.execute("SELECT file_id, mime_type FROM xyf_files").fetchall():
        store[fid].append(mime)
    courses = dict(con.execute("SELECT pk1, course_id FROM course_main").fetchall())
    expected = set()
    for crs, pk, pos, url, rule in _bad_links(con):
        if rule != "managed":
            continue
        m = re.search(r"xid-([0-9]+)", url)
        if not m:
            continue
        fid = int(m.group(1))
        if fid not in store:
            expected.add((courses.get(crs), pk, pos, url, fid, "missing"))
        elif all(x == "trash" for x in store[fid]):
            expected.add((courses.get(crs), pk, pos, url, fid, "trash"))
    got = [tuple(r) for r in links.broken_managed_links(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_instructor_action_digest(spark, dataset):
    root = data_dir(dataset)
    con = _con(root)
    pairs = con.execute("""SELECT DISTINCT cm.pk1, cm.course_id, u.pk1, u.user_id, u.email
                           FROM course_users cu JOIN course_main cm ON cm.pk1 = cu.crsmain_pk1
                           JOIN users u ON u.pk1 = cu.users_pk1 WHERE cu.role = 'P'""").fetchall()
    forced = defaultdict(set)
    for course_pk, item_pk in con.execute("""
            SELECT DISTINCT ca.crsmain_pk1, ci.pk1 FROM current_item ci
            JOIN (SELECT DISTINCT course_contents_pk1, link_source_table, link_source_pk1 FROM link) l
              ON l.course_contents_pk1 = ci.pk1 AND l.link_source_table = 'COURSE_ASSESSMENT'
            JOIN course_assessment ca ON ca.pk1 = l.link_source_pk1 AND ca.force_completion_ind = 'Y'
            JOIN course_main cm ON cm.pk1 = ca.crsmain_pk1
            WHERE ci.cnthndlr_handle LIKE 'resource/x-bb-asmt-%-link'""").fetchall():
        forced[course_pk].add(item_pk)
    bad_courses = {crs for crs, _, _, _, rule in _bad_links(con) if brute.is_bad(rule)}
    media = {r[0]: r[1] for r in storage.media_files_per_course(spark, root).collect()}
    per_user = {}
    for course_pk, course_id, user_pk, user_id, email in pairs:
        u = per_user.setdefault(user_pk, [user_id, email, set(), set(), set(), set()])
        u[2].add(course_pk)
        u[3] |= forced.get(course_pk, set())
        if course_pk in bad_courses:
            u[4].add(course_pk)
        u[5].add(course_id)
    expected = set()
    for user_id, email, courses, items, bad, course_ids in per_user.values():
        media_files = sum(media.get(c, 0) for c in course_ids)
        if items or bad or media_files:
            expected.add((user_id, email, len(courses), len(items), len(bad), media_files))
    got = {tuple(r) for r in roster.instructor_action_digest(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hardlinks_greedy_report(spark, dataset):
    root = data_dir(dataset)
    con = _con(root)
    table = lambda sql: con.execute(sql).fetchall()
    names = dict(table("SELECT pk1, link_name FROM files"))
    ereserve = re.compile(r"(DVD|VT|T)[0-9]{2,5}_.+.html", re.IGNORECASE | re.DOTALL)
    html = {pk for pk, name in names.items() if ".htm" in name and not ereserve.search(name)}
    items = {item for item, file in table("SELECT course_contents_pk1, files_pk1 FROM course_contents_files") if file in html}
    courses = {
        course for item, course, handler, available in table("SELECT pk1, crsmain_pk1, cnthndlr_handle, available_ind FROM current_item")
        if item in items and handler == "resource/x-bb-file" and available == "Y"
    }
    markers = {
        name for course, name in table("SELECT pk1, course_id FROM course_main")
        if course in courses and re.match(r"1157-INST00-[A-Z]", name)
    }
    report = {tuple(r) for r in links.hardlinks_report(spark, root, "1157").collect()}
    rows = [tuple(r) for r in links.hardlinks_greedy_report(spark, root, "1157").collect()]
    assert Counter(rows) == Counter([(c, "HTML FILE") for c in markers] + list(report))
    first_links = [i for i, r in enumerate(rows) if r[1] != "HTML FILE"]
    assert all(rows[i][1] == "HTML FILE" for i in range(len(rows) - len(first_links)))


def test_active_users_estimate_within_two_percent(spark):
    root = data_dir("sf0.1")
    con = _con(root)
    exact = {}
    for course_id, n in con.execute("""
            SELECT cm.course_id, cu.users_pk1 FROM course_users cu JOIN course_main cm ON cm.pk1 = cu.crsmain_pk1
            WHERE cu.last_access_date IS NOT NULL""").fetchall():
        prefix = course_id.split("-")[0]
        exact.setdefault(prefix if TERM.match(prefix) else None, set()).add(n)
    got = {r.term: r.users_estimate for r in roster.active_users_by_term_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for term, users in exact.items():
        assert abs(got[term] - len(users)) <= 0.02 * len(users), term


def test_file_size_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.1")
    con = _con(root)
    sizes = defaultdict(list)
    for term, size in con.execute("""
            SELECT substr(u.full_path, 10, 4), f.file_size FROM xyf_urls u JOIN xyf_files f ON f.file_id = u.file_id
            WHERE regexp_matches(u.full_path, '^/courses/1[0-9]{2}[1478]-INST00-')
              AND f.file_size IS NOT NULL AND f.mime_type IS NOT NULL AND f.mime_type <> 'trash'""").fetchall():
        sizes[term].append(size)
    got = {r.term: r for r in storage.file_size_quantiles_by_term(spark, root).collect()}
    assert set(got) == set(sizes)
    for term, values in sizes.items():
        values.sort()
        n = len(values)
        slack = math.ceil(0.01 * n)
        assert got[term].files == n
        for q, value in ((0.5, got[term].p50), (0.9, got[term].p90), (0.99, got[term].p99)):
            rank = math.ceil(q * n)
            allowed = set(values[max(0, rank - 1 - slack): rank + slack])
            assert value in allowed, (term, q)


def test_load_lms_extract_counts(spark, scratch):
    root = data_dir("odd")
    con = _con(root)
    counts = {r.table_name: (r.rows_read, r.rows_bad, r.rows_current)
              for r in extract.load_lms_extract(spark, root, f"{scratch}/out").collect()}
    read = con.execute("SELECT count(*) FROM course_contents").fetchone()[0]
    bad = con.execute("""SELECT count(*) FROM course_contents WHERE pk1 IS NULL OR crsmain_pk1 IS NULL
        OR nullif(available_ind, '') IS NULL OR nullif(cnthndlr_handle, '') IS NULL
        OR dtcreated IS NULL OR dtmodified IS NULL""").fetchone()[0]
    current = con.execute("""SELECT count(DISTINCT pk1) FROM course_contents WHERE pk1 IS NOT NULL AND crsmain_pk1 IS NOT NULL
        AND nullif(available_ind, '') IS NOT NULL AND nullif(cnthndlr_handle, '') IS NOT NULL
        AND dtcreated IS NOT NULL AND dtmodified IS NOT NULL""").fetchone()[0]
    assert counts["course_contents"] == (read, bad, current)
    users_read = con.execute("SELECT count(*) FROM users").fetchone()[0]
    assert counts["users"][0] == users_read
    assert set(counts) == {"course_main", "users", "course_users", "course_contents", "course_assessment", "link",
                           "files", "course_contents_files", "xyf_urls", "xyf_files", "domain_course_coll",
                           "domain_admin"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_term_link_trend(spark, dataset):
    import datetime as dt

    root = data_dir(dataset)
    con = _con(root)
    courses = dict(con.execute("SELECT pk1, course_id FROM course_main").fetchall())
    rows = con.execute("SELECT DISTINCT pk1, crsmain_pk1, dtmodified, main_data FROM course_contents").fetchall()
    by_item = defaultdict(list)
    for pk, crs, when, body in rows:
        by_item[pk].append((when, crs, body))
    agg = defaultdict(lambda: [0, 0, 0])
    for versions in by_item.values():
        versions.sort(key=lambda v: v[0])
        prev = set()
        for when, crs, body in versions:
            bad = set()
            for _, raw in brute.extract_links(body) if body is not None else []:
                url = brute.normalize(raw)
                if brute.is_bad(brute.rule_of(url)):
                    bad.add(url)
            cid = courses.get(crs)
            prefix = cid.split("-")[0] if cid else None
            term = prefix if prefix and TERM.match(prefix) else None
            week = dt.datetime.combine(when.date() - dt.timedelta(days=when.weekday()), dt.time())
            a = agg[(term, week)]
            a[0] += 1
            a[1] += len(bad - prev)
            a[2] += len(prev - bad)
            prev = bad
    got = {(r.term, r.week): [r.versions, r.bad_added, r.bad_removed] for r in links.term_link_trend(spark, root).collect()}
    assert got == dict(agg)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cross_course_links(spark, dataset):
    root = data_dir(dataset)
    con = _con(root)
    courses = dict(con.execute("SELECT pk1, course_id FROM course_main").fetchall())
    known = {c.lower() for c in courses.values() if c is not None}
    expected = Counter()
    for pk, crs, body in con.execute("SELECT pk1, crsmain_pk1, main_data FROM current_item WHERE main_data IS NOT NULL").fetchall():
        for i, (_, raw) in enumerate(brute.extract_links(body)):
            url = brute.normalize(raw)
            if url is None:
                continue
            m = re.search(r"/courses/(?:[0-9]+/)?([^/?#]+)/", url)
            if not m:
                continue
            target = m.group(1)
            cid = courses.get(crs)
            if cid is None or cid.lower() != target:
                expected[(cid, pk, i, url, target, target in known)] += 1
    got = Counter(tuple(r) for r in links.cross_course_links(spark, root).collect())
    assert got == expected


def test_cross_course_links_cases(spark, scratch):
    import datetime as dt

    from extract_builder import write_extract

    T = dt.datetime(2013, 1, 1)
    # Made-up bodies: own-course links, links into another course, the shard form, a missing course.
    body = (
        '<a href="@X@EmbeddedFile.requestUrlStub@X@bbcswebdav/courses/1157-INST00-A/x.pdf">own</a>'
        '<a href="/bbcswebdav/courses/1154-INST00-B/y.pdf">other</a>'
        '<a href="https://bblearn.example.edu/courses/1/1154-INST00-B/content/z">shard</a>'
        '<a href="/courses/1157-inst00-a/lower.pdf">own, other case</a>'
        '<a href="/courses/GONE-1/old.pdf">gone</a>'
    )
    root = write_extract(spark, scratch, {
        "course_main": [(1, "1157-INST00-A", "A", "Y", T, T), (2, "1154-INST00-B", "B", "Y", T, T)],
        "course_contents": [(10, None, 1, "t", "resource/x-bb-document", "Y", body, T, T)],
    })
    got = sorted((r.position, r.target, r.target_exists) for r in links.cross_course_links(spark, root).collect())
    assert got == [(1, "1154-inst00-b", True), (2, "1154-inst00-b", True), (4, "gone-1", False)]
