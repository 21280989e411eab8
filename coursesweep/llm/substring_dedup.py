"""Long passages that repeat across documents, found by recompression and removed.

Recompression shortens every text in the same steps: runs of equal words get a
name, then pairs of neighbours, then pairs of those. A name is a hash
of what it stands for and a pair is merged or not by its two names alone, so
all tasks give equal passages equal names inside, whatever surrounds
them. Only near the ends of a passage may names differ.

Every window of WIDTH words therefore has one name from its middle that stands out: the
longest, and of those the one with the largest hash. Equal windows have it in the same
place, so they share the CORE of words around it that no window with
that name there can lack.

1. Each document lists its cores, a small part of its words,
2. cores that only one document has are dropped,
3. the windows around the others are hashed whole and compared exactly,
4. words in windows that a document with a smaller id has too are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.stored import stored
from coursesweep.llm.words import Coded, hashed, mixed, rolling, slices, words

WIDTH = 50
# Longest run that gets a name, then the most words that a name stands for after each round of pairs.
RUN, PAIRS = 4, (4, 8)
# Names may differ this near to the ends of equal passages: a run, and in each round one name that could still grow.
EDGE = RUN + sum(most - 1 for most in PAIRS)
LEAST_WIDTH = 2 * EDGE + 2 * PAIRS[-1]


class Names(NamedTuple):
    name: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray


def _runs(x: Names) -> Names:
    """Runs of at most RUN equal words become one name."""
    first = np.ones(len(x.name), bool)
    first[1:] = (x.name[1:] != x.name[:-1]) | (x.row[1:] != x.row[:-1])
    count = np.diff(np.append(np.flatnonzero(first), len(first)))
    of = np.repeat(count, count)
    keep = first | (of > RUN)
    length = np.where(of > RUN, 1, of)[keep]
    name = x.name[keep]
    return Names(np.where(length > 1, mixed(name + length.astype(np.uint64)), name), x.start[keep], length, x.row[keep])


def _pairs(x: Names, most: int) -> Names:
    """Neighbours become one name if the first one's hash is even, the second one's odd, and they have at most ``most`` words."""
    side = mixed(x.name + np.uint64(most)) & np.uint64(1)
    join = np.zeros(len(x.name), bool)
    join[:-1] = (side[:-1] < side[1:]) & (x.row[:-1] == x.row[1:]) & (x.length[:-1] + x.length[1:] <= most)
    follows = np.append(False, join[:-1])[: len(join)]
    name, length = x.name.copy(), x.length.copy()
    at = np.flatnonzero(join)
    name[at] = mixed(mixed(x.name[at]) + x.name[at + 1])
    length[at] += x.length[at + 1]
    return Names(name[~follows], x.start[~follows], length[~follows], x.row[~follows])


def cores(coded: Coded, hashes: np.ndarray, width: int) -> np.ndarray:
    """For each word the hash of the core of the window that starts there. Those that leave their row mean nothing."""
    row = np.repeat(np.arange(len(coded.rows) - 1), np.diff(coded.rows))
    names = _runs(Names(hashes, np.arange(len(hashes)), np.ones(len(hashes), np.int64), row))
    for most in PAIRS:
        names = _pairs(names, most)
    rank, core = np.zeros(len(hashes) + width, np.uint64), np.zeros(len(hashes) + width, np.uint64)
    rank[names.start] = (names.length.astype(np.uint64) << np.uint64(60)) | (names.name >> np.uint64(4))
    # The name begins at one of ``places`` words of the window, so all windows that have it there share the rest.
    places = width - 2 * EDGE - PAIRS[-1] + 1
    around = rolling(hashes, width - places + 1)
    core[EDGE : EDGE + len(around)] = around
    reach = 1
    while reach < places:
        step = min(reach, places - reach)
        higher = rank[step:] > rank[:-step]
        for x in (core, rank):
            x[:-step] = np.where(higher, x[step:], x[:-step])
        reach += step
    return core[EDGE : EDGE + len(hashes)]


def _cores(width: int):
    def own_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            coded = words(batch.column("text"))
            core = cores(coded, hashed(coded), width).view(np.int64)
            own = [np.unique(core[a : max(a, b - width + 1)]) for a, b in zip(coded.rows[:-1], coded.rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "cores"])

    return own_cores


def _windows(width: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            coded = words(batch.column("text"))
            hashes = hashed(coded)
            core, whole = cores(coded, hashes, width).view(np.int64), rolling(hashes, width).view(np.int64)
            columns = {"start": [], "window": [], "earlier": []}
            for a, b, shared, earlier in zip(coded.rows[:-1], coded.rows[1:], batch.column("shared"), batch.column("earlier")):
                own = core[a : max(a, b - width + 1)]
                at = np.flatnonzero(np.isin(own, shared.values.to_numpy()))
                columns["start"].append(at.astype(np.int32))
                columns["window"].append(whole[a + at])
                columns["earlier"].append(np.isin(own[at], earlier.values.to_numpy()))
            kinds = (pa.int32(), pa.int64(), pa.bool_())
            lists = [pa.array(column, pa.list_(kind)) for column, kind in zip(columns.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", *columns])

    return windows


def _kept(width: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            coded = words(batch.column("text"))
            change = np.zeros(len(coded.codes) + 1, np.int64)
            starts = batch.column("starts")
            if starts.null_count < len(starts):
                flat = starts.flatten().to_numpy() + np.repeat(coded.rows[:-1], pc.fill_null(pc.list_value_length(starts), 0))
                np.add.at(change, flat, 1)
                np.add.at(change, flat + width, -1)
            stay = np.cumsum(change)[:-1] == 0
            rows = np.append(0, np.cumsum(stay))[coded.rows]
            lists = pa.ListArray.from_arrays(rows.astype(np.int32), coded.values.take(pa.array(coded.codes[stay])))
            total = np.diff(coded.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_join(lists, " "), pa.array(total), pa.array(total - np.diff(rows))],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return kept


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, text, n_words, n_removed): ``docs`` (doc_id, text) without passages that a smaller id has too.

    A word goes when it lies in ``width`` consecutive words that also stand
    somewhere in a document with a smaller id, as given, not as cleaned. The
    text is the words left, joined by one space. Texts that are null, empty
    or shorter than ``width`` words lose nothing; a null text comes out empty.
    Passages repeated inside one document stay, as do those of rows
    without an id. Rows that share an id each lose what smaller ids have.
    Other columns are ignored.
    """
    if width < LEAST_WIDTH:
        raise ValueError(f"windows need at least {LEAST_WIDTH} words")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.where("doc_id is not null").mapInArrow(_cores(width), "doc_id long, cores array<long>").where("size(cores) > 0")
    each = stored(found, "cores").select("doc_id", F.explode("cores").alias("core"))
    shared = each.groupBy("core").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    own = each.join(shared.select("core", "low"), "core").groupBy("doc_id").agg(
        F.collect_set("core").alias("shared"), F.collect_set(F.when(F.col("low") < F.col("doc_id"), F.col("core"))).alias("earlier")
    )
    shape = "doc_id long, start array<int>, window array<long>, earlier array<boolean>"
    compared = stored(docs.join(own, "doc_id").mapInArrow(_windows(width), shape), "windows")
    compared = compared.select("doc_id", F.explode(F.arrays_zip("start", "window", "earlier")).alias("w")).select("doc_id", "w.*")
    first = compared.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    compared = compared.where("earlier").drop("earlier")  # the others' cores are in no smaller document
    covered = compared.join(first, "window").where("low < doc_id").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return docs.join(covered, "doc_id", "left").mapInArrow(_kept(width), "doc_id long, text string, n_words long, n_removed long")
