"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from corpus import SCHEMA, documents, words_of

from coursesweep.llm import simhash_dedup


def plain_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], differ: int) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= differ and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = documents()
    prints = {doc: plain_fingerprint(text) for doc, text, *_ in rows}
    expected = plain_groups(prints, 3)
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert len(set(expected.values())) < len(rows)


def test_chains_and_crowded_places_lose_no_link(spark):
    """Prints around a few centres, filed in pages far smaller than the crowds."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in centres:
        for _ in range(60):
            centre ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(centre)
    prints = {i: p for i, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints.values()], "fingerprint long")
    links = simhash_dedup.close_prints(table, page=5).collect()
    number = {p: i for i, p in prints.items()}
    group = {i: i for i in prints}
    for a, b in ((number[r["a"] % (1 << 64)], number[r["b"] % (1 << 64)]) for r in links):
        assert (prints[a] ^ prints[b]).bit_count() <= 3
        one, other = group[a], group[b]
        group = {i: min(one, other) if g in (one, other) else g for i, g in group.items()}
    assert group == plain_groups(prints, 3)


def test_odd_rows(spark):
    """Nulls in every column, repeated rows, clashing names and an empty table."""
    rows = [(1, None, 5), (1, None, 5), (None, "a b c d", 1), (7, "A  b\nc d", 2), (None, "quite another text", None), (9, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash_dedup.near_duplicates(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted(((r["doc_id"], r["component_id"]) for r in found.collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (None, 7), (7, 7), (None, None), (9, 1)], key=str)
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0
