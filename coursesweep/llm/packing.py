"""Documents packed into training sequences by shortest-pack-first over the histogram of their lengths.

The packing is planned on counts only: how many pieces there are of each
length, never which. So the plan has the same bounded size for any corpus, and
one join by a piece's rank among those of its length turns it into places.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursesweep.llm.stored import stored
from coursesweep.llm.tokens import PieceEncoder
from coursesweep.llm.words import slices

CAPACITY = 4096
# Tokenized pieces of text that a worker remembers: at some 40 bytes each about 40 MB.
REMEMBERED = 1 << 20
# Bytes of text that a task works on at once.
SLICE = 4 << 20
# Ranks are counted in so many parts of each length, so that one frequent length is no single task.
CELLS = 64


class Plan(NamedTuple):
    """Piece ``rank`` of ``length`` goes to the last row whose key is at most length << 40 | rank."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packs(counts: dict[int, int], capacity: int) -> Plan:
    """Places for ``counts[length]`` pieces of each length, the longest first, each into the emptiest pack begun.

    Packs with equal content are one pattern with a count. A new pack is begun when no other has room.
    """
    patterns: list[dict[tuple[int, ...], int]] = [defaultdict(int) for _ in range(capacity + 1)]
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while room >= length and not patterns[room]:
                room -= 1
            if room >= length:
                pattern, packs = patterns[room].popitem()
                taken = min(packs, left)
                if packs > taken:
                    patterns[room][pattern] = packs - taken
                patterns[room - length][(*pattern, length)] += taken
            else:
                taken = left
                patterns[capacity - length][(length,)] += taken
                room = max(room, capacity - length)
            left -= taken
    rows, rank, sequence = [], defaultdict(int), 0
    for same_room in patterns:
        for pattern, packs in same_room.items():
            offset = 0
            for length in pattern:
                rows.append((length << 40 | rank[length], sequence, offset))
                rank[length] += packs
                offset += length
            sequence += packs
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def _plain(pieces: pa.Array) -> pa.Array:
    """Without what this kind of tokenizer drops: white space before words, and capitals where only ASCII is concerned."""
    bare = pc.ascii_ltrim_whitespace(pieces)
    return pc.if_else(pc.string_is_ascii(bare), pc.ascii_lower(bare), bare)


@lru_cache(1)
def _encoder(tokenizer: str) -> PieceEncoder:
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True  # their strings in a text are ordinary text
    return PieceEncoder(loaded, _plain, REMEMBERED)


def _cut(tokenizer: str, end: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        for batch in slices(batches, "text", SLICE):
            ids, rows = _encoder(tokenizer).encode(batch.column("text"))
            ids, rows = np.insert(ids, rows[1:], end), rows + np.arange(len(rows))
            tokens = np.diff(rows)
            count = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(count)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            begins = np.append(rows[doc] + start, len(ids))
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins[:-1], begins[1:])]
            parts = pa.ListArray.from_arrays(begins.astype(np.int32), ids.view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, np.diff(begins))), pa.array(crc, pa.int64()), pa.array(tokens[doc]), parts],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    return cut


def tokenized(docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids): each text as token ids and ``end``, cut to ``capacity``.

    ``tokenizer`` is the content of a tokenizer file that ignores case and white space. A null or empty text is
    the end token alone. Other columns of ``docs`` (doc_id, text) are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shape = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    return docs.mapInArrow(_cut(tokenizer, end, capacity), shape)


def pack(docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``tokenized`` with the sequence_id and the offset in it at which each belongs.

    The pieces of a sequence follow one another from offset 0 and have at most
    ``capacity`` tokens. Every row is packed, repeated ones and those without an id
    too. An empty table gives no rows.
    """
    cell = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(CELLS)).cast("int")
    parts = stored(tokenized(docs, tokenizer, end, capacity).withColumn("cell", cell), "token-pieces")
    count = np.zeros((capacity + 1, CELLS), np.int64)
    for row in parts.groupBy("length", "cell").count().collect():  # at most capacity * CELLS rows
        count[row["length"], row["cell"]] = row["count"]
    before = np.cumsum(count, axis=1) - count
    plan = plan_packs({length: int(n) for length, n in enumerate(count.sum(axis=1)) if n}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, cell: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 40) + before[length, cell] + rank.to_numpy() - 1
        at = np.searchsorted(plan.key, key, "right") - 1
        return pd.DataFrame({"sequence_id": plan.sequence[at] + key - plan.key[at], "offset": plan.offset[at]})

    rank = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "start", "ids_crc32"))
    return (
        parts.withColumn("rank", rank)
        .withColumn("place", place("length", "cell", "rank"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", "ids")
    )
