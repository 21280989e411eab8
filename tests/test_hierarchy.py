"""The ancestor walk against a plain loop over random forests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from coursesweep.operators import hierarchy
from coursesweep.operators.hierarchy import ancestor_walk


def walk_one(node, parent, label):
    """Follow parents from ``node`` until a null or missing parent, or a repeat."""
    visited = [node]
    labels = []
    cur = node
    broken = False
    while True:
        p = parent[cur]
        if p is None:
            break
        if p not in parent:
            broken = True
            break
        if p in visited:
            broken = True
            return len(labels), cur, labels[::-1], broken, True
        visited.append(p)
        labels.append(label[p])
        cur = p
    return len(labels), cur, labels[::-1], broken, False


forest = st.integers(min_value=1, max_value=40).flatmap(
    lambda n: st.tuples(
        st.just(n),
        st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=n + 3)), min_size=n, max_size=n),
    )
)


@settings(max_examples=12, deadline=None)
@given(forest)
def test_walk_matches_plain_loop(spark, data):
    n, parents = data
    parent = {i: parents[i] for i in range(n)}
    label = {i: f"t{i}" if i % 5 else None for i in range(n)}
    nodes = spark.createDataFrame(
        [(i, parent[i], label[i] or "") for i in range(n)], "id bigint, parent bigint, label string"
    )
    walk = ancestor_walk(spark, nodes)
    got = {r.id: (r.depth, r.top_id, list(r.labels), r.broken, r.in_cycle) for r in walk.collect()}
    expected = {}
    for i in range(n):
        depth, top, labels, broken, cyc = walk_one(i, parent, {k: v or "" for k, v in label.items()})
        expected[i] = (depth, top, labels, broken, cyc)
    assert got == expected


def test_chain_dangling_and_cycle(spark):
    # 1 <- 2 <- 3 ; 4 -> 99 (missing) ; 5 <-> 6 ; 7 -> 5 ; 8 -> 8
    rows = [(1, None, "root"), (2, 1, "A"), (3, 2, "B"), (4, 99, "D"), (5, 6, "C5"), (6, 5, "C6"), (7, 5, "T"), (8, 8, "S")]
    nodes = spark.createDataFrame(rows, "id bigint, parent bigint, label string")
    walk = ancestor_walk(spark, nodes)
    got = {r.id: (r.depth, r.top_id, list(r.labels), r.broken, r.in_cycle) for r in walk.collect()}
    assert got[1] == (0, 1, [], False, False)
    assert got[3] == (2, 1, ["root", "A"], False, False)
    assert got[4] == (0, 4, [], True, False)
    assert got[5] == (1, 6, ["C6"], True, True)
    assert got[7] == (2, 6, ["C6", "C5"], True, True)
    assert got[8] == (0, 8, [], True, True)


def test_only_wanted_nodes(spark):
    nodes = spark.createDataFrame([(1, None, "root"), (2, 1, "A"), (3, 2, "B"), (4, 2, "C")], "id bigint, parent bigint, label string")
    walk = ancestor_walk(spark, nodes, spark.createDataFrame([(2,), (4,)], "id bigint"))
    assert {r.id: list(r.labels) for r in walk.collect()} == {2: ["root"], 4: ["root", "A"]}


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    saved = []
    original = hierarchy._saved
    monkeypatch.setattr(hierarchy, "_saved", lambda df: saved.append(df) or original(df))
    rounds = []
    for depth in (16, 64):
        saved.clear()
        nodes = spark.range(depth).select("id", F.expr("if(id = 0, null, id - 1)").alias("parent"), F.col("id").cast("string").alias("label"))
        assert ancestor_walk(spark, nodes).agg(F.max("depth")).first()[0] == depth - 1
        rounds.append(len(saved))
    assert rounds[1] - rounds[0] == 2
