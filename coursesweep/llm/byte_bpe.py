"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from coursesweep.llm.tokens import PieceEncoder
from coursesweep.llm.words import slices


# Text that is encoded at once. Tokens and offsets take several times its memory.
ENCODED_BYTES = 2 << 20


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token with its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(1)
def byte_characters() -> list[str]:
    """The character that stands for each byte inside the tokenizer: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _parts(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that this one is merged from: those left when only lower ranks are merged."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: r if (r := ranks.get(parts[i] + parts[i + 1], 1 << 40)) < ranks[token] else 1 << 40)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(2)
def encoder(ranks: bytes) -> PieceEncoder:
    by_bytes = {token: rank for rank, token in token_bytes(ranks).items()}
    character = byte_characters()
    shown = {token: "".join(character[b] for b in token) for token in by_bytes}
    merges = [tuple(shown[p] for p in _parts(token, by_bytes)) for token in sorted(by_bytes, key=by_bytes.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({shown[t]: r for t, r in by_bytes.items()}, merges, ignore_merges=True))
    # Splits into words, numbers, other signs and white space, each with one leading space.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return PieceEncoder(tokenizer)


def character_offsets(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of tokens of ``lengths`` bytes. Tokens that share a split character both have it."""
    if not len(lengths):
        return lengths, lengths
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    ends = np.cumsum(lengths)
    return character[ends - lengths] - 1, character[ends - 1]


def _encode(ranks: bytes, offsets: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        to_ids = encoder(ranks)
        size = np.array([len(token_bytes(ranks).get(i, b"")) for i in range(max(token_bytes(ranks)) + 1)])
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, rows = to_ids.encode(batch.column("text"))
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(rows.astype(np.int32), ids.astype(np.int32))]
            if offsets:
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                both = [character_offsets(t or b"", size[ids[a:b]]) for t, a, b in zip(texts, rows[:-1], rows[1:])]
                columns += [pa.array([x[k] for x in both], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends"][: len(columns)])

    return encode


def encode(docs: DataFrame, ranks: bytes, offsets: bool = True) -> DataFrame:
    """(doc_id, ids, starts, ends): the tokens of each text of ``docs`` (doc_id, text).

    Token k covers the characters from starts[k] up to ends[k]. A character
    whose bytes lie in several tokens is covered by each. Without
    ``offsets`` only the ids are returned. A null or empty text has no tokens.
    Strings that look like special tokens are ordinary text. Rows keep their
    id, repeated or null; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    more = ", starts array<int>, ends array<int>" if offsets else ""
    return docs.mapInArrow(_encode(ranks, offsets), "doc_id long, ids array<int>" + more)


def _decode(ranks: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in batches:
            ids = batch.column("ids")
            data = [b"".join([table[i] for i in x.values.to_numpy().tolist()]) if x.is_valid else b"" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return decode


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, data, text) of ``tokens`` (doc_id, ids): the bytes the ids stand for, and those read as UTF-8.

    Bytes are joined before they are read, so characters split over tokens
    come out whole; one cut off at either end shows as U+FFFD. Null ids count
    as none. An id that the ranks don't have is an error. Offsets (starts, ends) are kept behind the text.
    """
    offsets = [c for c in ("starts", "ends") if c in tokens.columns]
    found = tokens.select(F.col("doc_id").cast("long"), *[F.col(c).cast("array<int>") for c in ("ids", *offsets)])
    lists = "".join(f", {c} array<int>" for c in ("ids", *offsets))
    found = found.mapInArrow(_decode(ranks), f"doc_id long{lists}, data binary")
    return found.select("doc_id", "ids", "data", F.make_valid_utf8(F.col("data").cast("string")).alias("text"), *offsets)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha(texts: Iterable[bytes]) -> pa.Array:
        return pa.array([sha256(text).hexdigest() for text in texts], pa.string())

    def listed(batch: pa.RecordBatch, column: str) -> list[bytes]:
        lists = batch.column(column)
        numbers = pa.ListArray.from_arrays(lists.offsets, lists.values.cast(pa.string()))
        return pc.binary_join(numbers, ",").cast(pa.binary()).to_pylist()

    for batch in batches:
        offsets = map(b";".join, zip(listed(batch, "starts"), listed(batch, "ends")))
        counts = batch.column("ids").value_lengths().cast(pa.int64())
        columns = [batch.column("doc_id"), counts, sha(listed(batch, "ids")), sha(batch.column("data").to_pylist()), sha(offsets)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "offsets_sha256"])


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The texts of ``docs`` encoded and decoded again, to be compared with what another encoder makes of them.

    For each row of ``encode`` the number of tokens and SHA-256 digests (lowercase hex) of the ids, joined by commas, of the
    decoded bytes, and of the offsets. Both steps run in one pass, so tokens never leave the worker.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded, decoded = _encode(ranks, offsets=True), _decode(ranks)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, offsets_sha256 string"
    return docs.mapInArrow(lambda batches: _digests(decoded(encoded(batches))), schema)
