"""The Merkle manifest against a plain one, and against changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coursesweep.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each node the (before, after) of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            before, after = nodes[i - 1] if i % 2 else "", "".join(nodes[i + 1 : i + 2]) if i % 2 == 0 else ""
            paths[k].append((before, after))
            at[k] = i // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 3, "de": 257, "é": 1, "z": 256}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 3 - 5, lang, f"text {i} ü" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    manifest = merkle.build(leaves, "lang", "doc_id")
    got = merkle.prove(manifest).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = {lang: [leaf(*r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])] for lang in langs}
    trees = {lang: plain_tree(nodes) for lang, nodes in groups.items()}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    expected = {
        (lang, node): (trees[lang][0], trees[lang][1][k] + above[g])
        for g, lang in enumerate(langs) for k, node in enumerate(groups[lang])
    }
    assert manifest.root == root
    assert {(r["row"]["lang"], r["leaf"]): (r["subroot"], [tuple(s) for s in r["path"]]) for r in got} == expected
    assert len(got) == len(rows) and {r["folded"] for r in got} == {r["root"] for r in got} == {root}


def test_changed_rows_do_not_verify(spark):
    """Repeated rows, nulls in every column and columns named as the manifest's own."""
    rows = [(1, "a", 5), (1, "a", 5), (None, None, None), (2, "a", None), (2, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, rank string, n int")
    digests = lambda n: merkle.leaf_digest(F.col("doc_id"), F.col("rank"), n)
    leaves = docs.withColumn("leaf", digests(F.col("n"))).withColumn("shown", digests(F.col("n") + F.col("doc_id") % 2))
    found = merkle.prove(merkle.build(leaves, "rank", "doc_id"))
    found = found.select("row.doc_id", "row.n", (merkle.folded(F.col("row.shown"), F.col("path")) == F.col("root")).alias("ok"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 5, False), (1, 5, False), (None, None, True), (2, None, True), (2, 7, True)], key=str
    )


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest = merkle.build(docs, "lang", "doc_id")
    assert manifest.root is None
    assert merkle.prove(manifest).count() == 0
