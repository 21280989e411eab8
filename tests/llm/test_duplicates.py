"""Duplicate operators against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import sys
import time
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, WORDS, documents, passage, words_of

from corpus_pipeline import without_near_duplicates
from coursesweep.llm.components import components
from coursesweep.llm.exact_dedup import DigestIndex, new_index
from coursesweep.llm import jaccard_join
from coursesweep.llm.jaccard_join import near_duplicates
from coursesweep.llm.line_dedup import remove_boilerplate
from coursesweep.llm.sharding import assign_shards
from coursesweep.llm.stored import stored
from coursesweep.llm.substring_dedup import remove_repeats
from coursesweep.session import checkpoint_dir, file_system


def _groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = _groups(pairs, {n for a, b in pairs if a != b for n in (a, b)})
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _near(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {doc: (len(sets[doc]), group) for doc, group in _groups(links, sets).items()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = documents()
    base = passage(rng, 150).split(" ")
    for i in range(60):  # copies of one text, each with its own changes, so that many pairs are near the limit
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((10_000 - i, " ".join(words), None, 0))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _near(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    only = near_duplicates(spark.createDataFrame([(1, None, None, 0), (None, "a text", None, 0)], SCHEMA)).collect()
    assert [tuple(r) for r in only] == [(1, 0, 1)]


def test_texts_are_not_moved_to_find_near_duplicates(spark, monkeypatch):
    plans, store = [], jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", lambda df, name: plans.append((name, df._jdf.queryExecution().simpleString())) or store(df, name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many documents
    try:
        rows = documents(50)
        found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _near(rows)
    assert "SortMergeJoin" not in dict(plans)["possible"]
    assert "SortMergeJoin" not in dict(plans)["rare-cells"]  # nor are the shingle sets


def test_near_duplicates_leave_only_their_result_on_disk(spark):
    def tables():
        files, place = file_system(spark, checkpoint_dir(spark))
        return {status.getPath().getName() for status in files.listStatus(place)} if files.exists(place) else set()

    before = tables()
    rows = documents(50)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert [name.rsplit("-", 1)[0] for name in tables() - before] == ["near-duplicates"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _near(rows)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    counted = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
    for _ in range(50):  # Spark deletes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert sum(r["count"] for r in counted.collect()) == 1000


def test_repeated_passages_equal_brute_force(spark):
    rows = documents()
    first, expected = {}, {}
    for doc, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc)
    for doc, text, *_ in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc for k in range(50)}
        expected[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected
    assert sum(n for *_, n in expected.values()) > 500


def test_repeated_passages_need_wide_windows_and_may_be_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(empty, width=20)


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_exact_duplicates_equal_brute_force_and_can_be_repeated(spark):
    rows = documents()
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[_digest(text)].append((-len(text or ""), doc))
    expected = {}
    for digest, members in groups.items():
        keep = min(members)[1]
        expected |= {doc: (keep, len(members), doc == keep, digest) for _, doc in members}
    index, docs = new_index(spark), spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):
        assert {r.doc_id: tuple(r)[1:] for r in index.add(docs).collect()} == expected
    assert index.read().count() == len(groups)
    assert index.add(docs.limit(0)).count() == 0


def test_digest_index_is_kept_between_sessions(spark, scratch):
    later = [(1, "same text", None, 0), (2, "a new  text", None, 0), (2, "a new  text", None, 0), (None, "no id", None, 0)]
    path = f"{scratch}/index"
    DigestIndex(spark, path, 4).add(spark.createDataFrame([(50, "same  text", None, 0)], SCHEMA)).count()
    found = DigestIndex(spark, path, 4).add(spark.createDataFrame(later, SCHEMA)).collect()
    assert sorted(tuple(r)[:4] for r in found if r.doc_id) == [(1, 50, 2, False), (2, 2, 1, True)]
    assert [tuple(r)[:4] for r in found if not r.doc_id] == [(None, None, 1, True)]


def test_digest_index_is_joined_without_python_or_moving_it(spark):
    index = new_index(spark)
    plan = index.add(spark.createDataFrame(documents(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert "Bucketed: true" in plan


def test_boilerplate_lines_by_share_of_the_site(spark):
    rows = [(i, f" Menu \nown text {i}\n\nFooter {i % 2}", "big", 0) for i in range(40)]
    rows += [(100 + i, f"Menu\nother {i}", "small", 0) for i in range(4)]
    rows += [(200 + i, "copied line\nof one page", "copies", 0) for i in range(30)]
    rows += [(300, None, "big", 0), (301, "", None, 0), (302, " Menu ", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_total long")
    found = {r.doc_id: (r.text, r.lines_total, r.lines_removed) for r in remove_boilerplate(docs, ratio=0.6, least_pages=10).collect()}
    assert len(found) == len(rows)
    assert found[3] == ("own text 3\n\nFooter 1", 4, 1)
    assert found[101] == ("Menu\nother 1", 2, 0)
    assert found[205] == ("copied line\nof one page", 2, 0)
    assert found[300][0] is None and found[301] == ("", 1, 0) and found[302] == ("", 1, 1)
    assert remove_boilerplate(docs.limit(0)).count() == 0


def _lines_left(spark, pages):
    """The lines left of each page of one site."""
    docs = spark.createDataFrame([(i, text, "site", 0) for i, text in enumerate(pages)], SCHEMA)
    return {r.doc_id: r.text.split("\n") for r in remove_boilerplate(docs).collect()}


def test_near_copies_keep_the_lines_they_share(spark):
    menu, copied = ["Home", "About us", "Contact"], [f"line {k} of a page that has near copies" for k in range(20)]
    copies = [[f"line changed in copy {i}" if k == i else line for k, line in enumerate(copied)] for i in range(20)]
    others = [[f"sentence {k} of page {i}" for k in range(5)] for i in range(380)]
    left = _lines_left(spark, ["\n".join(menu + page) for page in copies + others])
    assert [left[i] for i in range(400)] == copies + others


def test_pages_that_are_mostly_menu_lose_it(spark):
    menu = [f"menu entry {k}" for k in range(30)]
    left = _lines_left(spark, ["\n".join([*menu, f"text of page {i}"]) for i in range(200)])
    assert left == {i: [f"text of page {i}"] for i in range(200)}


def test_columns_may_have_any_name(spark):
    names = ["row", "host", "lines", "all", "kept", "cell", "at", "key", "rank", "found", "number", "_row", "_host", "a.b"]
    docs = spark.createDataFrame(
        [(i, f"Menu\ntext of page {i}", "site", *[i + k for k in range(len(names))]) for i in range(6)],
        ["doc_id", "text", "source", *names],
    )
    others = {(i, *[i + k for k in range(len(names))]) for i in range(6)}
    for result in (remove_boilerplate(docs), assign_shards(docs, [docs.doc_id], 2), without_near_duplicates(spark, docs, "")):
        assert {tuple(r) for r in result.select("doc_id", *[f"`{c}`" for c in names]).collect()} == others


def test_small_sites_lose_their_menu(spark):
    left = _lines_left(spark, [f"Home\nAbout us\ntext of page {i}\nmore of page {i}" for i in range(5)])
    assert left == {i: [f"text of page {i}", f"more of page {i}"] for i in range(5)}


def test_white_space_around_lines_does_not_matter(spark):
    ends = ["", "\r", "\t", "\v\f"]
    left = _lines_left(spark, [f"Menu{ends[i % 4]}\n\r\ntext of page {i}\r" for i in range(8)])
    assert left == {i: ["\r", f"text of page {i}\r"] for i in range(8)}


def test_one_row_of_each_near_duplicate_stays_whatever_the_ids(spark):
    one, two, three = (passage(random.Random(seed), 100) for seed in (1, 2, 3))
    rows = [(9, one), (1, one + " end"), (1, two), (5, two), (5, two), (None, three), (None, three), (7, None), (8, None)]
    docs = spark.createDataFrame([(doc, text, None, 0) for doc, text in rows], SCHEMA)
    left = [(r.doc_id, r.text) for r in without_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, one + " end"), (1, two), (None, three), (7, None), (8, None)], key=str)
