"""Words of whole Arrow batches as numbers, without a Python loop over them.

Words are runs of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20

# What a byte is, for finding where pieces begin.
_OTHER, _SPACE, _MARK, _LETTER = range(4)
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[list(b'!"#$%&()*+,-./:;<=>?@[]^_{|}~')] = _MARK
_KIND[list(range(65, 91)) + list(range(97, 123))] = _LETTER


class Coded(NamedTuple):
    """``values[codes[rows[i]:rows[i + 1]]]`` are the pieces of row i."""

    values: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``limit`` bytes of text, or a single longer row.

    After each, Arrow gives back the memory it has finished with: workers outlive their tasks, and would keep it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()


def pieces(texts: pa.Array, marks: bool = False) -> Coded:
    """Each text cut before every run of white space, so that a piece is a word with what separates it.

    With ``marks`` also between an ASCII letter and a following ASCII
    punctuation mark other than an apostrophe. Joined, the pieces of a row
    give its text again. A null has no pieces.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    begins = kind == _SPACE
    begins[1:] &= kind[:-1] != _SPACE
    if marks:
        begins[1:] |= (kind[1:] == _MARK) & (kind[:-1] == _LETTER)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(begins)
    bounds = np.append(at, len(data)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    coded = found.dictionary_encode()
    return Coded(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(at, offsets))


def words(texts: pa.Array, lower: bool = False) -> Coded:
    """The words of each text; with ``lower`` the letters A-Z count as a-z."""
    cut = pieces(texts)
    bare = pc.ascii_ltrim_whitespace(cut.values)
    coded = (pc.ascii_lower(bare) if lower else bare).dictionary_encode()
    codes = coded.indices.to_numpy()[cut.codes]
    blank = coded.dictionary.index("").as_py()
    if blank < 0:
        return Coded(coded.dictionary, codes, cut.rows)
    real = codes != blank
    return Coded(coded.dictionary, codes[real], np.append(0, np.cumsum(real))[cut.rows])


def hashed(coded: Coded) -> np.ndarray:
    """A 64-bit hash for each word, the same in every task."""
    own = np.fromiter(
        (xxhash.xxh3_64_intdigest(w) for w in coded.values.cast(pa.binary()).to_pylist()), np.uint64, len(coded.values)
    )
    return own[coded.codes]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive numbers; it ignores where rows end."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + count]
    return mixed(out)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """As ``windows``, in a number of passes that grows with log(width), for long windows."""
    factor, length, done, left = 0x9E3779B97F4A7C15, 1, 0, width
    parts, total = hashes, np.zeros(len(hashes) + 1, np.uint64)
    while left:
        if left & 1:
            count = max(0, min(len(total), len(parts) - done))
            total = total[:count] * np.uint64(pow(factor, length, 1 << 64)) + parts[done : done + count]
            done += length
        left >>= 1
        if left:
            count = max(0, len(parts) - length)
            parts = parts[:count] * np.uint64(pow(factor, length, 1 << 64)) + parts[length:]
            length *= 2
    return mixed(total)
