"""Report edge cases on small hand-made extracts (all names and ids made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from coursesweep.config import DEFAULT_SITE, InvalidTermError, validate_term
from coursesweep.plans import domains, links, roster, storage
from coursesweep.sources.tables import LmsTables
from extract_builder import write_extract

T = dt.datetime
AS_OF = dt.date(2016, 7, 1)
CUTOFF = T(2015, 7, 2)  # midnight of as_of minus 365 days


def course(pk, cid, name="N", created=T(2012, 1, 1)):
    return (pk, cid, name, "Y", created, created)


def enrol(pk, crs, user, role="S", last=None, available="Y"):
    return (pk, crs, user, role, available, T(2012, 1, 1), last)


def item(pk, crs, parent=None, title="t", handler="resource/x-bb-document", body=None, avail="Y",
         modified=T(2013, 1, 1)):
    return (pk, parent, crs, title, handler, avail, body, T(2012, 1, 1), modified)


def user(pk, uid, email=None):
    return (pk, uid, "First", "Last", email)


def test_term_validation():
    assert validate_term("1157") == "1157"
    assert validate_term(None) is None
    for bad in ("1152", "1157%", "2157", "115", "11577", ""):
        with pytest.raises(InvalidTermError):
            validate_term(bad)
    with pytest.raises(InvalidTermError):
        validate_term(None, required=True)


def test_stale_courses_edges(spark, scratch):
    root = write_extract(spark, scratch, {
        "course_main": [
            course(1, "1151-INST00-A-1"), course(2, "1151-INST00-B-2"), course(3, "1151-INST00-C-3", created=T(2014, 1, 1)),
            course(4, "1151-INST00-D-4"), course(5, "1151-INST00-E-5"), course(6, "1151-INST00-F-6"),
            course(7, "1151-INST00-G-7"), course(8, "1151-INST00-H-8.INST-SIS"), course(9, "1151-INST00-I-9.CONTENT"),
        ],
        "course_users": [
            enrol(10, 1, 1, last=CUTOFF),                      # exactly at the cutoff: kept
            enrol(11, 2, 1, last=CUTOFF + dt.timedelta(seconds=1)),  # one second later: dropped
            enrol(12, 3, 1, last=T(2014, 1, 1)),               # equals creation: dropped
            enrol(13, 4, 1, last=None),                        # only null accesses: dropped
            enrol(14, 6, 1, last=T(2013, 1, 1)), enrol(15, 6, 2, last=T(2016, 1, 1)),  # one recent: dropped
            enrol(16, 7, 1, last=T(2013, 1, 1)), enrol(17, 7, 2, last=T(2013, 1, 1)),  # tie: two rows
            enrol(17, 7, 2, last=T(2013, 1, 1)),               # repeated extract row counts once
            enrol(18, 8, 1, last=T(2013, 1, 1)), enrol(19, 9, 1, last=T(2013, 1, 1)),  # excluded kinds
        ],
    })
    rows = roster.stale_courses_report(spark, root, as_of=AS_OF).collect()
    assert [(r.course_id, r.last_access) for r in rows] == [
        ("1151-INST00-A-1", CUTOFF), ("1151-INST00-G-7", T(2013, 1, 1)), ("1151-INST00-G-7", T(2013, 1, 1)),
    ]


def test_force_completion_paths_and_initials(spark, scratch):
    test = "resource/x-bb-asmt-test-link"
    root = write_extract(spark, scratch, {
        "course_main": [course(1, "1157-INST00-ABC-1", "Course one"), course(2, "1154-INST00-ABC-2")],
        "users": [user(1, "ab1"), user(2, "Ab2"), user(3, "9c")],
        "course_users": [enrol(1, 1, 1, "P"), enrol(2, 1, 2, "P"), enrol(3, 1, 3, "P"), enrol(4, 2, 1, "P")],
        "course_contents": [
            item(100, 1, None, "VISTA_ORGANIZER_PAGES.label", "resource/x-bb-folder"),
            item(101, 1, 100, "Week 1", "resource/x-bb-folder"),
            item(102, 1, 101, "Quiz", test), item(103, 1, 101, "Quiz", test),   # same name, same folder
            item(104, 1, None, "Top quiz", test),                                # top level
            item(105, 1, 999, "Lost", test),                                     # parent missing
            item(106, 2, None, "Other term", test),
            item(107, 1, None, "Old version", test, modified=T(2012, 6, 1)),
            item(107, 1, None, "Not forced now", "resource/x-bb-document", modified=T(2013, 6, 1)),
        ],
        "course_assessment": [(200 + i, 1 if i < 6 else 2, f"A{i}", "Y") for i in range(8)],
        "link": [(300 + i, item_pk, "COURSE_ASSESSMENT", a_pk) for i, (item_pk, a_pk) in enumerate(
                    [(102, 200), (103, 201), (104, 202), (105, 203), (106, 206), (107, 205)])]
                + [(310, 102, "COURSE_ASSESSMENT", 200)],
    })
    rows = roster.force_completion_report(spark, root, term="1157").collect()
    got = sorted((r.user_id, r.test_name, r.path) for r in rows)
    assert got == [
        ("ab1", "Lost", ""), ("ab1", "Quiz", "Course Content > Week 1"), ("ab1", "Quiz", "Course Content > Week 1"),
        ("ab1", "Top quiz", ""),
    ]
    everything = roster.force_completion_report(spark, root).collect()
    assert {r.course_id for r in everything} == {"1157-INST00-ABC-1", "1154-INST00-ABC-2"}
    with pytest.raises(InvalidTermError):
        roster.force_completion_report(spark, root, term="1157%")


FILE = "resource/x-bb-file"


def test_hardlink_edges(spark, scratch):
    bad_a = '<a href="/courses/bad-anchor">x</a>'
    bad_img = '<img src="/courses/bad-image.png">'
    root = write_extract(spark, scratch, {
        "course_main": [course(i, f"1157-INST00-{c}-{i}") for i, c in enumerate("ABCDEF", start=1)]
                       + [course(7, "1157-INST00-lower-7"), course(8, "1154-INST00-G-8")],
        "course_contents": [
            item(10, 1, body=bad_img + bad_a, handler=FILE),        # anchor before image in link order
            item(20, 2, body=bad_img),                              # no "<a": skipped
            item(30, 3, body='<A HREF="/courses/upper">x</A>'),     # only upper case: skipped
            item(40, 4, body="<article>" + bad_img + "</article>"),  # "<a" of <article>: image checked
            item(51, 5, body='<a href="/courses/second">'), item(50, 5, body='<a href="/courses/first">'),
            item(60, 6, body='<a href="https://example.com">ok</a>', handler=FILE),
            item(70, 7, body=bad_a), item(80, 8, body=bad_a),       # out of the scanned scope
        ],
        "course_contents_files": [(1, 60, 1), (2, 60, 2), (3, 10, 3)],
        "files": [(1, "page.html", 10), (2, "test12_a.html", 10), (3, "PAGE.HTML", 10)],
    })
    found = dict(tuple(r) for r in links.hardlinks_report(spark, root, "1157").collect())
    assert found == {
        "1157-INST00-A-1": "/courses/bad-anchor",
        "1157-INST00-D-4": "/courses/bad-image.png",
        "1157-INST00-E-5": "/courses/first",
    }
    greedy = sorted(tuple(r) for r in links.hardlinks_greedy_report(spark, root, "1157").collect())
    assert ("1157-INST00-F-6", "HTML FILE") in greedy
    assert ("1157-INST00-A-1", "HTML FILE") not in greedy
    assert len(greedy) == 4
    with pytest.raises(InvalidTermError):
        links.hardlinks_report(spark, root, None)


def test_media_thresholds(spark, scratch):
    urls = [(i, None, name, f"/courses/1157-INST00-X/{name}") for i, name in enumerate(
        ["a.MP3", "b.mp3", "c.mp4", "d.mp4", "e.mp3", "f.mp3", ".mp3", "g.mp3\n", "h.wav"], start=1)]
    files = [(1, 1_000_000, "audio"), (2, 1_000_001, "audio"), (3, 50_000_000, "video"), (4, 50_000_001, "video"),
             (5, 90_000_000, "trash"), (6, 90_000_000, None), (7, 5_000_000, "audio"), (8, 5_000_000, "audio"),
             (9, None, "audio")]
    root = write_extract(spark, scratch, {"xyf_urls": urls, "xyf_files": files})
    got = {r.file_name: r.size_mb for r in storage.media_files_report(spark, root).collect()}
    assert got == {"b.mp3": 1.0, "d.mp4": 50.0}


def test_orphan_edges(spark, scratch):
    base = {
        "course_main": [course(1, "1157-INST00-LIVE")],
        "xyf_urls": [
            (1, None, "courses", "/internal/courses"),
            (2, 1, "1157-INST00-LIVE", "/internal/courses/1157-INST00-LIVE"),
            (3, 1, "1157-INST00-GONE", "/internal/courses/1157-INST00-GONE"),
            (4, 3, "attachments", "/internal/courses/1157-INST00-GONE/attachments"),
            (5, 1, "1157-INST00-NOOBJ", "/internal/courses/1157-INST00-NOOBJ"),
        ],
        "xyf_files": [(1, 0, None), (2, 10, None), (3, 2_500_000, None), (4, 7, "text/plain")],
    }
    root = write_extract(spark, f"{scratch}/a", base)
    rows = [tuple(r) for r in storage.orphaned_internal_report(spark, root).collect()]
    assert rows == [("1157-INST00-GONE", 2.5, "/internal/courses/1157-INST00-GONE")]
    total = [tuple(r) for r in storage.orphaned_internal_total_size(spark, root).collect()]
    assert total == [("1157-INST00-GONE", "/internal/courses/1157-INST00-GONE", 2, 2_500_007)]

    with_null = dict(base, course_main=base["course_main"] + [(2, None, "N", "Y", T(2012, 1, 1), T(2012, 1, 1))])
    root = write_extract(spark, f"{scratch}/b", with_null)
    assert storage.orphaned_internal_report(spark, root).count() == 0

    no_root = dict(base, xyf_urls=base["xyf_urls"][1:])
    root = write_extract(spark, f"{scratch}/c", no_root)
    assert storage.orphaned_internal_report(spark, root).count() == 0

    two_roots = dict(base, xyf_urls=base["xyf_urls"] + [(9, None, "courses", "/internal/courses")])
    root = write_extract(spark, f"{scratch}/d", two_roots)
    with pytest.raises(Exception):
        storage.orphaned_internal_report(spark, root).collect()


def test_ereserve_and_managed_domains(spark, scratch):
    names = ["DVD12_a.html", "dvd12_a.html", "T1_a.html", "xT12_a.html", "VT12345_b.html\n", "T12_c.html"]
    root = write_extract(spark, scratch, {
        "xyf_urls": [(i, None, n, f"/courses/1157-INST00-X/{n}") for i, n in enumerate(names)]
                    + [(99, None, "T12_c.html", "/courses/1154-INST00-X/T12_c.html")],
        "course_main": [course(1, "1157-INST00-Z.ZERO-CREDIT", "Zed"), course(2, "1157-INST00-Y", "Why")],
        "domain_course_coll": [(1, 10), (1, 11), (2, 10)],
        "domain_admin": [(1, 10, 5, "ENROLLMENT-MANAGER"), (2, 10, 6, "ENROLLMENT-MANAGER"),
                         (3, 11, 7, "enrollment-manager")],
    })
    got = sorted(r.file_name for r in storage.ereserve_html_files(spark, root).collect())
    assert got == ["DVD12_a.html", "T12_c.html"]
    assert [tuple(r) for r in domains.zero_credit_managed_courses(spark, root).collect()] == [
        ("1157-INST00-Z.ZERO-CREDIT", "Zed")
    ]
    per_course = {r.course_id: r.domains for r in domains.domain_role_courses(spark, root).collect()}
    assert per_course == {"1157-INST00-Z.ZERO-CREDIT": 1, "1157-INST00-Y": 1}


def test_usage_reports_collapse_duplicates(spark, scratch):
    handler = "resource/x-bbgs-nbc-contentintegration"
    root = write_extract(spark, scratch, {
        "course_main": [course(1, "1157-INST00-A")],
        "users": [user(1, "ab1", "a@example.edu"), user(2, "cd2")],
        "course_users": [enrol(1, 1, 1, "P"), enrol(2, 1, 1, "P"), enrol(3, 1, 2, "P"), enrol(4, 1, 2, "S")],
        "course_contents": [item(10, 1, title="Video", handler=handler), item(11, 1, title="Video", handler=handler)],
    })
    rows = sorted(tuple(r) for r in roster.integration_usage_report(spark, root).collect())
    assert rows == [("ab1", "a@example.edu", "1157-INST00-A", "Video"), ("cd2", None, "1157-INST00-A", "Video")]


def test_stale_cutoff_ignores_session_time_zone(spark):
    from conftest import data_dir

    root = data_dir("sf0.01")
    base = sorted(tuple(r) for r in roster.stale_courses_report(spark, root).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = sorted(tuple(r) for r in roster.stale_courses_report(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == base


def test_digest_counts_tests_once_without_meeting_each_instructor(spark, scratch):
    handler = "resource/x-bb-asmt-test-link"
    placed = [(i, 1) for i in range(100, 130)] + [(200, 1), (200, 2), (201, 2)]  # test 200 belongs to both courses
    root = write_extract(spark, scratch, {
        "course_main": [course(1, "1157-INST00-A-1"), course(2, "1157-INST00-B-2")],
        "users": [user(1, "both"), user(2, "first"), user(3, "second")],
        "course_users": [enrol(1, 1, 1, "P"), enrol(2, 2, 1, "P"), enrol(3, 1, 2, "P"), enrol(4, 2, 3, "P")],
        "course_contents": [item(pk, 1, handler=handler) for pk in sorted({pk for pk, _ in placed})],
        "course_assessment": [(k, crs, "t", "Y") for k, (_, crs) in enumerate(placed)],
        "link": [(k, pk, "COURSE_ASSESSMENT", k) for k, (pk, _) in enumerate(placed)],
    })
    found = {r.user_id: r.forced_tests for r in roster.instructor_action_digest(spark, root).collect()}
    assert found == {"both": 32, "first": 31, "second": 2}
    counts = roster._tests_by_courses(roster.forced_tests(LmsTables(spark, root), None, DEFAULT_SITE)).collect()
    assert sorted(map(tuple, counts)) == [(1, [1], 30), (1, [1, 2], 1), (2, [1, 2], 1), (2, [2], 1)]
