"""Near-duplicate documents by SimHash fingerprints of 64 bits.

A bit of a text's fingerprint is what most hashes of its word shingles have there, so
similar texts have fingerprints that differ in few bits.

A fingerprint is cut into BLOCKS blocks. If two differ in DIFFER bits at most, these lie
in as many blocks at most, and the other blocks are equal. So close fingerprints
meet under at least one choice of that many equal blocks: each is filed under the
blocks of every choice, and only those filed together are compared bit by bit.

Equal fingerprints count once. Those filed together give no table of all their pairs
but the links of a spanning forest, found by a search that leaves out what it has reached.
Places with more than PAGE fingerprints are dealt to pages, and every two
pages are searched in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.components import components
from coursesweep.llm.stored import stored
from coursesweep.llm.words import slices

WIDTH = 3
SEED = 42
DIFFER = 3
BLOCKS = 6
PAGE = 4096
# Hashes whose bits are counted at once, and fingerprints from which a search goes on at once.
COUNTED, FRONT = 1 << 16, 256


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The majority of the bits of all shingles' hashes; 0 without words.

    Letters A-Z count as a-z and words are joined by one space. Fewer words than ``width`` are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - width + 1)
    stops = ends[width - 1 :] if len(words) >= width else ends[-1:]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())), np.uint64, last
    )
    ones = np.zeros(64, np.int64)
    for k in range(0, last, COUNTED):
        bits = np.unpackbits(hashes[k : k + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def _fingerprints(width: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(text or b"", width) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return fingerprints


def spanning_links(prints: np.ndarray, differ: int) -> list[tuple[int, int]]:
    """Links that join all ``prints`` which chains of steps of at most ``differ`` bits join."""
    out, rest, front = [], prints[1:], prints[:1]
    while len(rest):
        if not len(front):
            front, rest = rest[:1], rest[1:]
            continue
        near = np.bitwise_count(front[:FRONT, None] ^ rest[None, :]) <= differ
        met = near.any(axis=0)
        reached = rest[met]
        out += zip(front[near.argmax(axis=0)[met]].tolist(), reached.tolist())
        front, rest = np.append(front[FRONT:], reached), rest[~met]
    return out


def _links(differ: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filed = batch.column("filed")
            flat, ends = filed.flatten().to_numpy().view(np.uint64), np.cumsum(filed.value_lengths().to_numpy())
            found = [pair for a, b in zip(np.append(0, ends[:-1]), ends) for pair in spanning_links(flat[a:b], differ)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return links


def _masks(differ: int, blocks: int) -> list[int]:
    """For each choice of blocks that may be the equal ones, a number with their bits set, as a signed long."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << stop) - (1 << start) for start, stop in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - differ)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_prints(prints: DataFrame, differ: int = DIFFER, blocks: int = BLOCKS, page: int = PAGE) -> DataFrame:
    """(a, b): links of at most ``differ`` bits that connect all of ``prints`` (fingerprint, distinct) that such links can."""
    equal = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _masks(differ, blocks)])
    filed = prints.select("fingerprint", F.posexplode(equal).alias("choice", "place"))
    shared = filed.groupBy("choice", "place").agg(F.count("*").alias("n")).where("n > 1")
    pages = F.ceil(F.col("n") / page).cast("int")
    filed = filed.join(shared, ["choice", "place"]).select(
        "choice", "place", "fingerprint", pages.alias("pages"), F.pmod(F.xxhash64("fingerprint"), pages).cast("int").alias("own")
    )
    # With several pages each meets every other one, and so its own prints too.
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("pages") - 1), lambda p: (p != F.col("own")) | (F.col("pages") == 1)))
    met = filed.select("choice", "place", "fingerprint", "own", other.alias("other"))
    together = met.groupBy("choice", "place", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return together.agg(F.collect_list("fingerprint").alias("filed")).select("filed").mapInArrow(_links(differ), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, differ: int = DIFFER) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints (long) differ in ``differ`` bits at most.
    component_id is the smallest doc_id that links lead to, the document's own included.
    A null, empty or blank text has the fingerprint 0 and is linked like any other. Rows
    keep their id, repeated or null; a null is never a component_id unless its group has
    no other id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    own = stored(docs.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"), "fingerprints")
    first = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    group = components(close_prints(first.select("fingerprint"), differ))
    placed = first.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
