"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is scored against all rows. Anchors come in trees of TREE, each anchor a child
of the one it is nearest to (a minimum spanning tree). What a row scores at a child
differs from its score at the parent by no more than the distance between the two
anchors times the length of the row. A row is scored anew at a child only if
the scores that this leaves possible overlap what is still looked for there: at first whole
windows of scores, then only what lies above the last of the best rows found.

Trees meet rows in parts of PART rows, so memory is bounded whatever the numbers of either,
and each part answers with its own best rows for an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursesweep.llm.stored import numbered, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90
TREE = 2048
PART, TILE = 1 << 16, 512


def _vectors(column: pa.Array) -> np.ndarray:
    """A matrix of the lists; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of a minimum spanning tree from point 0 down: (points, their parents, the distances between them)."""
    squares = (points * points).sum(axis=1)
    near, parent, depth = np.full(len(points), np.inf), np.full(len(points), -1), np.zeros(len(points), int)
    outside, at = np.ones(len(points), bool), 0
    for _ in range(len(points)):
        outside[at] = False
        depth[at] = depth[parent[at]] + 1 if parent[at] >= 0 else 0
        distance = squares + squares[at] - 2 * (points @ points[at])
        closer = outside & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.where(outside, near, np.inf).argmin())
    length = np.sqrt(((points - points[parent]) ** 2).sum(axis=1))
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    return [(level, parent[level], length[level]) for level in levels]


class Search:
    """The ``best`` rows found for each anchor in each of its windows [low, high] of scores, highest first, then by id.

    Rows have the anchor's label or, with ``other``, any other. An anchor never finds its own id.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, best: int, other: bool):
        self.ids, self.labels, self.points, self.best, self.other = ids, labels, points, best, other
        self.tree = spanning_tree(points)
        self.low, self.high = low, high
        none = np.zeros(0, np.int64)
        self.scored = 0
        # Place (anchor and window), score and id of what is found so far.
        self.place, self.score, self.found = none, none, none

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        width = max(rows.shape[1], self.points.shape[1])
        points, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (self.points, rows))
        # A little longer than the rows are, so that rounding never narrows a bound.
        length = np.sqrt((rows * rows).sum(axis=1)) * (1 + 1e-9) + 1e-9
        least, most = np.full((2, len(rows), len(points)), np.inf)
        low, high = self.low.min(axis=1), self.high.max(axis=1)
        hits = []
        for level, parents, distance in self.tree:
            if len(hits):
                reach = length[:, None] * distance
                least[:, level], most[:, level] = least[:, parents] - reach, most[:, parents] + reach
            else:
                least[:, level] = -np.inf
            possible = (most[:, level] >= low[level]) & (least[:, level] <= high[level])
            again = np.flatnonzero(possible.any(axis=1))
            scores = rows[again] @ points[level].T
            self.scored += scores.size
            least[np.ix_(again, level)] = most[np.ix_(again, level)] = scores
            fits = (scores >= low[level]) & (scores <= high[level])
            fits &= (labels[again, None] != self.labels[level]) == self.other
            row, anchor = np.nonzero(fits)
            hits.append((level[anchor], again[row], scores[row, anchor].astype(np.int64)))
        anchor, row, score = (np.concatenate(column) for column in zip(*hits))
        others = ids[row] != self.ids[anchor]
        self._keep(anchor[others], score[others], ids[row[others]])

    def _keep(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Takes in what was found for anchors, and raises what is looked for to the last of the best."""
        windows = self.low.shape[1]
        fits = (score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor])
        at, window = np.nonzero(fits)
        place = np.append(self.place, anchor[at] * windows + window)
        score, ids = np.append(self.score, score[at]), np.append(self.found, ids[at])
        order = np.lexsort((ids, -score, place))
        place, score, ids = place[order], score[order], ids[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.best - 1
        self.low[np.divmod(place[last], windows)] = score[last]
        keep = rank < self.best
        self.place, self.score, self.found = place[keep], score[keep], ids[keep]


_FOUND = "anchor long, window long, score long, found long"


def _search(best: int, other: bool):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return table.column("id").to_numpy(), table.column("label").to_numpy(), _vectors(table.column("vector").combine_chunks())

        columns = [np.zeros(0, np.int64)] * 4
        if rows.num_rows and anchors.num_rows:
            low, high = (np.stack(anchors.column(name).to_numpy()) for name in ("low", "high"))
            looking = Search(*read(anchors), low, high, best, other)
            for start in range(0, rows.num_rows, TILE):
                looking.add(*read(rows.slice(start, TILE)))
            anchor, window = np.divmod(looking.place, low.shape[1])
            columns = [looking.ids[anchor], window, looking.score, looking.found]
        return pa.table(dict(zip(("anchor", "window", "score", "found"), columns)))

    return search


def _best(rows: DataFrame, anchors: DataFrame, parts: int, trees: int, best: int, other: bool) -> DataFrame:
    """(anchor, window, rank, score, found): the ``best`` of ``rows`` for each window of the anchors, from rank 1."""
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    one, all_ = rows.withColumn("tree", every(trees)), anchors.withColumn("part", every(parts))
    found = one.groupBy("part", "tree").cogroup(all_.groupBy("part", "tree")).applyInArrow(_search(best, other), _FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low: int = LOW, high: int = HIGH, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``rows`` (vec_id, embedding, label).

    Anchors are the rows for which the column ``anchor`` is true. An anchor's positives are
    the ``positives`` other rows of its label that score highest, its negatives for each of them
    the first ``negatives`` rows of other labels that score from ``low`` to ``high`` hundredths of it.
    Scores are inner products of components floor(``scale`` * x), exact up to 2^53; of equal scores the smaller id comes first.

    Rows with a null id or label, a null vector, or a component that is null or not finite take
    no part. Of several rows with one id the one with the smallest label, then vector, counts.
    A shorter vector counts as if zeros followed. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = rows.where("vec_id is not null and label is not null").where(finite).groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"), anchor.alias("anchor"))).alias("row")
    )
    whole = stored(whole.select("id", "row.*"), "vectors")
    parts = max(1, -(-whole.count() // PART))
    signs = F.transform(F.slice("vector", 1, 16), lambda x: x < 0)
    anchors = numbered(whole.where("anchor").withColumn("signs", signs), "signs", "id").select(
        "id", "label", "vector", F.floor(F.col("place") / TREE).cast("int").alias("tree")
    )
    trees = (anchors.agg(F.max("tree")).first()[0] or 0) + 1
    whole = whole.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))

    endless = [F.array(F.lit(float(x))).alias(name) for name, x in (("low", "-inf"), ("high", "inf"))]
    found = stored(_best(whole, anchors.select("*", *endless), parts, trees, positives, other=False), "positives")
    ranked = found.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("s"))
    # Anchors with fewer positives have windows that nothing fits.
    bound = lambda k, edge, none: F.coalesce(edge(F.get("s", F.lit(k))["score"]), F.lit(float(none)))
    windows = [
        F.array(*[bound(k, lambda s: F.ceil(s * low / 100).cast("double"), "inf") for k in range(positives)]).alias("low"),
        F.array(*[bound(k, lambda s: F.floor(s * high / 100).cast("double"), "-inf") for k in range(positives)]).alias("high"),
    ]
    hard = _best(whole, anchors.join(ranked, "id").select(*anchors.columns, *windows), parts, trees, negatives, other=True)
    hard = hard.select("anchor", (F.col("window") + 1).alias("window"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    found = found.select("anchor", F.col("rank").cast("long").alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(found, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
