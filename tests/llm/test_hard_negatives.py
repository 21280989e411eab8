"""Hard negatives against a plain search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursesweep.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple], every: int) -> set[tuple]:
    rows = {
        i: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, vector, label in rows
        if None not in (label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = set()
    for anchor in (i for i in rows if i % every == 0):
        label, point = rows[anchor]
        scores = sorted((-sum(a * b for a, b in zip(point, vector)), i) for i, (_, vector) in rows.items() if i != anchor)
        same = [(-s, i) for s, i in scores if rows[i][0] == label][:5]
        other = [(-s, i) for s, i in scores if rows[i][0] != label]
        for positive, p in same:
            fitting = [(s, i) for s, i in other if 30 * positive <= 100 * s <= 90 * positive][:10]
            out |= {(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(fitting, 1)}
    return out


def vectors(seed: int, count: int) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties, nulls and components that aren't finite."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        vector = [round(c + rng.gauss(0, 0.3), 1) for c in centre] if rng.random() < 0.8 else list(centres[0])
        rows.append((i, vector, rng.randrange(4)))
    rows += [(count, None, 1), (count + 1, [1.0, None], 1), (count + 2, [math.nan] * 8, 1), (count + 3, [-math.inf] * 8, 2), (count + 4, [1.0] * 8, None)]
    return rows + [(count + 5, [2.0, 1.0], 1), (count + 6, [], 2)]


@pytest.mark.parametrize("tree, part", [(2048, 1 << 16), (7, 100)])
def test_equal_to_a_plain_search(spark, monkeypatch, tree, part):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "PART", part)
    rows = vectors(5, 400)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = plain(rows, 10)
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_bounds_save_scoring():
    """Anchors close to one another leave far rows out."""
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(0, 2, (50, 16)) + 1000)
    rows = np.round(rng.normal(0, 2, (300, 16)) + np.where(np.arange(300) % 10, -1000, 1000)[:, None])
    looking = hard_negatives.Search(np.arange(50), np.zeros(50, int), points, np.zeros((50, 1)), np.full((50, 1), np.inf), 10, True)
    looking.add(np.arange(100, 400), np.ones(300, int), rows)
    scores = rows @ points.T
    assert sorted(looking.score[looking.place == 7].tolist()) == sorted(np.sort(scores[:, 7])[-10:].tolist())
    assert looking.scored < scores.size / 4


def test_odd_tables(spark):
    """No rows, one row, repeated rows, and columns with the operator's own names."""
    rows = [(0, [1.0, 0.0], 1, "x"), (0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "y"), (2, [0.5, 1.0], 2, None)]
    table = spark.createDataFrame(rows, SCHEMA + ", anchor string")
    mined = lambda t: [tuple(r) for r in hard_negatives.mine_hard_negatives(t, F.col("vec_id") == 0).collect()]
    assert mined(table) == [(0, 1, 1, 2, 65536, 32768)]
    assert mined(table.where("vec_id = 0")) == []
    assert mined(table.limit(0)) == []
