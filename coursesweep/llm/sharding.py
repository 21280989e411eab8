"""Rows dealt to shards on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns points on a ring, every row a place between them, and a row
belongs to the next point clockwise. A shard takes no more than its share;
what overflows continues clockwise to the next shard with room. So shards are
balanced, and when one is added only rows that it takes over or that
give way move.

The ring is cut into CELLS cells. Spark counts the rows of each; where the rows of
a cell go is settled on those counts, a table of bounded size, and each row
finds its place by its rank in the cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 15
POINTS = 128


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    hashes = {(shard, k): xxhash.xxh3_64_intdigest(f"{shard}/{k}") for shard in range(shards) for k in range(points)}
    return sorted((h % CELLS, shard) for (shard, _), h in hashes.items())


def deal(counts: np.ndarray, shards: int, slack: float) -> np.ndarray:
    """Rows (cell, first rank, shard, first slot): where the rows of each cell go, by their rank.

    No shard takes more than its equal share times 1 + ``slack``; without slack
    the shares differ by one at most.
    """
    total = int(counts.sum())
    if slack:
        free = [-int(-total * (1 + slack) // shards)] * shards
    else:
        free = [total // shards + (s < total % shards) for s in range(shards)]
    nodes = ring(shards)
    home = np.searchsorted([cell for cell, _ in nodes], np.arange(CELLS)) % len(nodes)
    onward = list(range(len(nodes)))  # from each node the next one clockwise that may have room
    used, out, waiting = [0] * shards, [], []

    def put(cell: int, rank: int, shard: int, rows: int) -> None:
        out.append((cell, rank, shard, used[shard]))
        used[shard] += rows
        free[shard] -= rows

    for cell in np.flatnonzero(counts):
        shard, rows = nodes[home[cell]][1], int(counts[cell])
        if taken := min(rows, free[shard]):
            put(int(cell), 0, shard, taken)
        if rows > taken:
            waiting.append((int(cell), taken, rows - taken))
    for cell, rank, rows in waiting:
        while rows:
            path, at = [], int(home[cell])
            while not free[nodes[at][1]]:
                path.append(at)
                at = onward[at] if onward[at] != at else (at + 1) % len(nodes)
            for node in path:
                onward[node] = at
            taken = min(rows, free[nodes[at][1]])
            put(cell, rank, nodes[at][1], taken)
            rank, rows = rank + taken, rows - taken
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def assign_shards(rows: DataFrame, key: list[Column], shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with the columns shard and slot, the row's place in its shard from 0 without gaps.

    ``key`` should tell rows apart; it decides a row's place on the ring
    and its order. Rows equal in it are spread too, in any order, and may be null.
    Columns of ``rows`` that are called shard or slot are replaced.
    An empty table stays empty.
    """
    place = F.xxhash64(*key)
    names = rows.drop("shard", "slot").columns
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),  # so that no column has a name used here
        F.pmod(place, F.lit(CELLS)).cast("int").alias("cell"),
        place.alias("at"),
        F.struct(*key).alias("key"),
    )
    counts = np.zeros(CELLS, np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most CELLS rows
        counts[row["cell"]] = row["count"]
    dealt = deal(counts, shards, slack)
    start = (dealt[:, 0] << 40) + dealt[:, 1]

    @F.pandas_udf("shard int, slot long")
    def find(cell: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = (cell.to_numpy().astype(np.int64) << 40) + rank.to_numpy() - 1
        at = np.searchsorted(start, own, "right") - 1
        return pd.DataFrame({"shard": dealt[at, 2].astype(np.int32), "slot": dealt[at, 3] + own - start[at]})

    rank = F.row_number().over(Window.partitionBy("cell").orderBy("at", "key"))
    found = placed.select("row", "cell", rank.alias("rank")).select("row", find("cell", "rank").alias("found"))
    return found.select(*[F.col(f"row.`{c}`") for c in names], "found.shard", "found.slot")
