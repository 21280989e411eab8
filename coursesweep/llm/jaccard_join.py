"""Near-duplicate documents: an exact Jaccard similarity join on word shingles through parity sketches.

A document is the set of its distinct word shingles. Its sketch is a row of
cells: each shingle belongs to one cell by its hash, and a cell holds the XOR
of its shingles' hashes. A shingle that two documents share cancels out, so
the number of cells in which their sketches differ never exceeds the number of
shingles that only one of them has. Similarity t allows at most
(1 - t) / (1 + t) times the sum of both sizes of those, which is less than the number of
filled cells; by the pigeonhole principle similar documents share cells.

1. Cells are ordered by their values, which are hashes. If two documents share n
   cells, the first of those come within the first cells of either: as many as
   may differ, and n. So of every document as many as may differ and ENOUGH
   are counted among all documents. If fewer than ENOUGH of them are shared, it
   has no partner. This removes most documents.
2. The others join on their rarest cells only: as many as the similarity allows
   to differ, and one more.
3. Candidates are verified with their whole shingle sets. First each document is
   compared with the central one of those it shares cells with; what that
   links is one group. Then all that share a cell and are in different groups
   are compared, unless a second sketch of BITS single bits, the parities of
   the shingles that fall on them, differs in too many. So a large group of
   copies never becomes all its pairs, and no link between groups is lost.

Sizes are kept apart in bands [2^k, 2^(k+1)), each with a fixed number of cells.
A document whose partners may be in the next band also has a sketch for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursesweep.llm.components import components
from coursesweep.llm.stored import stored, stored_alone
from coursesweep.llm.words import hashed, mixed, slices, windows, words

WIDTH = 5
PERCENT = 80
BITS = 1024
# Shared cells that a document must have to be compared, if its size allows to ask for as many.
ENOUGH = 8
# Bytes of text that a task works on at once.
SLICE = 2 << 20
# Numbers of 64 bits in which the documents to be compared are marked; every task gets them.
MARKS = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer words has one, all of them."""
    coded = words(texts, lower=True)
    single = hashed(coded)
    wide = windows(single, width)
    out = []
    for start, stop in zip(coded.rows[:-1], coded.rows[1:]):
        if stop - start >= width:
            out.append(np.unique(wide[start : stop - width + 1]))
        elif stop > start:
            out.append(windows(single[start:stop], int(stop - start)) ^ np.uint64(stop - start))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _cells(band: int) -> int:
    """Cells of a sketch for sizes below 2^(band + 1): one for each shingle of small sets, fewer for large ones."""
    top = 2 << band
    return 1 << 32 if top <= 64 else top // 2 + 1 if top <= 256 else top // 3 + 1


def sketches(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(band, values of the filled cells, how many shingles at most may differ from a partner in that band)."""
    size = len(shingles)
    if not size:
        return
    own = size.bit_length() - 1
    largest = size * 100 // percent
    scrambled = mixed(shingles)
    for band in range(own, largest.bit_length()):
        count = np.uint64(_cells(band))
        cell = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)  # never falls along sorted hashes
        starts = np.append(0, np.flatnonzero(cell[1:] != cell[:-1]) + 1)
        value = mixed(np.bitwise_xor.reduceat(scrambled, starts) + mixed(cell[starts] + np.uint64(band << 40)))
        partner = min(largest, (2 << band) - 1)
        yield band, value, (100 - percent) * (size + partner) // (100 + percent)


def _repeats(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted numbers, which equal the one before, and which equal any other."""
    again = np.zeros(len(ranked), bool)
    again[1:] = ranked[1:] == ranked[:-1]
    shared = again.copy()
    shared[:-1] |= again[1:]
    return again, shared


_FIRST = "doc_id long, n_shingles long, band int, missing int, cells array<long>"


def _first_cells(width: int, percent: int):
    """Of each sketch the first cells in the order of their values, and how many more of them another document must have.

    Cells that several documents of a slice have are settled here: they are sent once, for no document. So
    no cell is sent more often than there are slices, however many copies of a text there are.
    """

    def first_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            heads, values = [], []
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), width)):
                for band, value, differ in sketches(shingles, percent):
                    heads.append((doc, len(shingles), band, min(ENOUGH, len(value) - differ)))
                    values.append(np.sort(value)[: differ + ENOUGH])
                if not len(shingles):
                    heads.append((doc, 0, -1, ENOUGH))
                    values.append(shingles)
            nobody = len(heads)
            heads = np.array([*heads, (0, 0, -1, 0)], np.int64)
            cells = np.concatenate([*values, np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(nobody), [len(v) for v in values])
            order = np.argsort(cells)
            again, shared = _repeats(cells[order])
            missing = heads[:, 3] - np.bincount(owner[order[shared]], minlength=len(heads))
            owner[order[shared]] = nobody
            owner[missing[owner] <= 0] = nobody
            keep = np.ones(len(cells), bool)
            keep[order[again]] = False
            cells, owner = cells[keep], owner[keep]
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(heads) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(heads[:, 0], mask=np.arange(len(heads)) == nobody),
                    pa.array(heads[:, 1]),
                    pa.array(heads[:, 2].astype(np.int32)),
                    pa.array(missing.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(cells[order].view(np.int64))),
                ],
                ["doc_id", "n_shingles", "band", "missing", "cells"],
            )

    return first_cells


def _possible(first: DataFrame) -> DataFrame:
    """(doc_id) of documents that share as many of their first cells with others as similar ones do."""
    cells = first.select("doc_id", "band", "missing", F.explode("cells").alias("cell"))
    shared = cells.withColumn("docs", F.count("*").over(Window.partitionBy("cell"))).where("docs > 1 and doc_id is not null")
    enough = shared.groupBy("doc_id", "band", "missing").agg(F.count("*").alias("n")).where("n >= missing")
    settled = first.where("missing <= 0 and doc_id is not null")
    return enough.select("doc_id").union(settled.select("doc_id")).distinct()


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is among ``ids`` (one column that both have), and few others, without moving any text or set between tasks.

    Ids are marked in MARKS numbers at most, so what each task gets of them is bounded. A document that
    shares another's mark is compared in vain, which changes no result.
    """
    place = F.xxhash64(*ids.columns)
    slot = F.pmod(place, F.lit(MARKS)).alias("slot")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, 58).cast("int"))
    marks = ids.groupBy(slot).agg(F.bit_or(mark).alias("marks"))
    return docs.withColumn("slot", slot).join(F.broadcast(marks), "slot").where(F.col("marks").bitwiseAND(mark) != 0).select(docs.columns)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """Of each bit whether an odd number of shingles falls on it. Sets differ by no fewer shingles than their bits do."""
    return np.packbits(np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS).astype(np.uint8) & 1).view(np.int64)


_SETS = "doc_id long, shingles binary, sketches array<struct<differ:int,cells:array<long>>>, bits array<long>"


def _sets(width: int, percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            found = shingle_sets(batch.column("text"), width)
            cells = [
                [{"differ": differ, "cells": value.view(np.int64)} for _, value, differ in sketches(shingles, percent)]
                for shingles in found
            ]
            kind = pa.list_(pa.struct([("differ", pa.int32()), ("cells", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.tobytes() for x in found], pa.binary()), pa.array(cells, kind), pa.array(map(_bits, found), pa.list_(pa.int64()))],
                ["doc_id", "shingles", "sketches", "bits"],
            )

    return sets


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    least = F.least(F.length("one"), F.length("other")) * 100 >= F.greatest(F.length("one"), F.length("other")) * percent
    return pairs.join(one, "a").join(other, "b").where(least).mapInArrow(_similar(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``docs`` (doc_id, text).

    Two documents are linked when the shingles they share are at least
    ``percent`` hundredths of all that either has. component_id is the
    smallest doc_id that links lead to, the document's own if it has none.
    A text with fewer than ``width`` words has one shingle, the words
    it has; a null, empty or blank text has none and is linked with nothing.
    Repeated ids count as one document with any of the texts; a row
    without an id is left out. Other columns are ignored.
    """
    return stored_alone(lambda: _grouped(docs, width, percent), "near-duplicates")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    first = stored(docs.mapInArrow(_first_cells(width, percent), _FIRST), "first-cells")
    sizes = first.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    every = stored(
        _marked(docs, stored(_possible(first), "possible-ids"))
        .mapInArrow(_sets(width, percent), _SETS)
        .withColumns({"digest": F.unhex(F.sha2("shingles", 256)), "row": F.monotonically_increasing_id()}),
        "possible",
    )
    smallest = every.groupBy("digest").agg(F.min("doc_id").alias("first"))
    member = stored(
        every.select("doc_id", "digest", "row").join(smallest, "digest").groupBy("doc_id", "first").agg(F.min("row").alias("row")), "equal-sets"
    )
    # One row for each set and id, found by its number: the sets themselves are neither grouped nor moved.
    sets = _marked(every, member.where("doc_id = first").select("row")).drop("row")
    member = member.drop("row")
    cells = _rare_cells(sets)
    group = components(_verified(_nearest(cells), sets, percent))
    links = _verified(_across(cells, group, sets, percent), sets, percent)
    group = components(links.union(group.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return (
        sizes.join(member, "doc_id", "left")
        .join(group.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def _rare_cells(sets: DataFrame) -> DataFrame:
    """(doc_id, central, cell): of each sketch the rarest cells, one more than may differ, without those that no other has.

    central is how often documents meet this one in any cell. The text that copies were made from leads there.
    """
    own = sets.select("doc_id", F.posexplode("sketches").alias("sketch", "s")).select(
        "doc_id", "sketch", (F.col("s.differ") + 1 - F.size("s.cells")).alias("spare"), F.explode("s.cells").alias("cell")
    )
    counted = own.withColumn("docs", F.count("*").over(Window.partitionBy("cell"))).where("docs > 1")
    common = counted.groupBy("doc_id", "sketch", "spare").agg(
        F.sort_array(F.collect_list(F.struct("docs", "cell"))).alias("common"), F.sum("docs").alias("central")
    )
    room = F.greatest(F.lit(0), F.col("spare") + F.size("common"))
    rare = F.explode(F.slice("common", F.lit(1), room)).alias("c")
    return stored(common.select("doc_id", "central", rare).select("doc_id", "central", "c.cell"), "rare-cells")


def _nearest(cells: DataFrame) -> DataFrame:
    """(a, b): for each document the one it shares most cells with, among the most central one of each cell."""
    pivots = cells.groupBy("cell").agg(F.max(F.struct("central", F.col("doc_id").alias("b"))).alias("p")).select("cell", "p.b")
    pairs = cells.withColumnRenamed("doc_id", "a").join(pivots, "cell").where("a != b").groupBy("a", "b").agg(F.count("*").alias("n"))
    return pairs.groupBy("a").agg(F.max(F.struct("n", "b")).alias("m")).select("a", "m.b")


def _across(cells: DataFrame, group: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): every two documents that share a cell, are in different groups, and whose bits leave them a chance.

    In each cell all documents meet only those outside its largest group.
    """
    placed = cells.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "cell", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    several = placed.groupBy("cell", "component").agg(F.count("*").alias("n")).groupBy("cell")
    several = several.agg(F.count("*").alias("groups"), F.max(F.struct("n", "component")).alias("most")).where("groups > 1")
    size = (F.length("shingles") / 8).alias("size")
    placed = stored(
        placed.join(several.select("cell", F.col("most.component").alias("largest")), "cell").join(sets.select("doc_id", size, "bits"), "doc_id"),
        "cells-of-several-groups",
    )
    differ = sum((F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])) for k in range(BITS // 64)), F.lit(0))
    close = differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)
    outside = placed.where("component != largest")
    pairs = outside.alias("x").join(placed.alias("y"), (F.col("x.cell") == F.col("y.cell")) & (F.col("x.component") != F.col("y.component")) & close)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
