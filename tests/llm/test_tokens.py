"""Tokens, packing and shards: exact round trips and the laws that placements keep."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, documents

from coursesweep.llm import byte_bpe, packing, queries, sharding, words
from coursesweep.llm.tokens import PieceEncoder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = ["<|endoftext|> don't we'll", "🙂🙂 é é İ", "a" * 300 + "!" * 90 + " " * 33, "\n\n  x \t\r\n", "3.14,15;9"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_join_to_the_text_and_words_split_at_ascii_space():
    texts = [None, "", " ", "a  b\n", " x y", "end."] + ODD_TEXTS
    cut, found = words.pieces(pa.array(texts), marks=True), words.words(pa.array(texts))
    for i, text in enumerate(texts):
        own = lambda c: [c.values[int(k)].as_py() for k in c.codes[c.rows[i] : c.rows[i + 1]]]
        assert "".join(own(cut)) == (text or "")
        assert own(found) == [w for w in (text or "").translate({k: " " for k in range(9, 14)}).split(" ") if w]


def test_rolling_hashes_depend_on_the_window_alone():
    x = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    for width in (1, 2, 3, 7, 50):
        found = words.rolling(x, width)
        by_window = defaultdict(set)
        for i in range(len(x) - width + 1):
            by_window[x[i : i + width].tobytes()].add(int(found[i]))
        assert len(found) == len(x) - width + 1
        assert all(len(v) == 1 for v in by_window.values()) and len(set(found.tolist())) == len(by_window)
    assert len(words.rolling(x[:3], 50)) == 0


def test_byte_tokens_equal_another_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(_file("byte_bpe_multi_50k.tiktoken"))
    table = byte_bpe.token_bytes(ranks)
    other = tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks={v: k for k, v in table.items()}, special_tokens={})
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("aab \n\t.,'sé日🙂12<|>") for _ in range(rng.randrange(50))) for _ in range(300)]
    rows = documents() + [(5000 + i, t, None, 0) for i, t in enumerate(texts)]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, SCHEMA), ranks).collect()
    text_of = {doc: text or "" for doc, text, *_ in rows}
    assert len(encoded) == len(rows)
    for row in encoded:
        text = text_of[row.doc_id]
        assert row.ids == other.encode_ordinary(text)
        for token, start, end in zip(row.ids, row.starts, row.ends):
            assert table[token] in text[start:end].encode()
    back = byte_bpe.decode(spark.createDataFrame(encoded, "doc_id long, ids array<int>, starts array<int>, ends array<int>"), ranks)
    assert {r.doc_id: r.text for r in back.collect()} == text_of
    cut = byte_bpe.decode(spark.createDataFrame([(1, other.encode_ordinary("🙂")[:1]), (2, None)], "doc_id long, ids array<int>"), ranks)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "�", 2: ""}


def test_round_trip_digests_are_those_of_the_tokens(spark):
    ranks = byte_bpe.read_ranks(_file("byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame(documents(), SCHEMA)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    listed = lambda numbers: ",".join(map(str, numbers)).encode()
    text_of = {doc: text or "" for doc, text, *_ in documents()}
    expected = {
        (r.doc_id, len(r.ids), sha(listed(r.ids)), sha(text_of[r.doc_id].encode()), sha(listed(r.starts) + b";" + listed(r.ends)))
        for r in byte_bpe.encode(docs, ranks).collect()
    }
    assert {tuple(r) for r in byte_bpe.round_trip(docs, ranks).collect()} == expected


def test_packed_sequences_hold_every_token_once(spark):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    rows = documents() + [(9, "repeated", None, 0), (9, "repeated", None, 0), (None, "no id", None, 0)]
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), content, end=2, capacity=512).collect()
    tokenizer = Tokenizer.from_str(content)
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32).tobytes())
        tokens[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text, *_ in documents():
        if doc != 9:
            assert sum((ids for _, ids in sorted(tokens[doc])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert packing.pack(spark.createDataFrame([], SCHEMA), content, end=2).count() == 0


def test_a_worker_remembers_pieces_in_little_memory():
    encoder = PieceEncoder(Tokenizer.from_file(_file("word_bpe_49k.json")))
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(200)) for i in range(100)])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert len(encoder.known) == 20_000 and kept < 80 * 20_000


def test_tokens_stay_the_same_when_pieces_are_forgotten():
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    encoder, rng = PieceEncoder(tokenizer, remembered=40), random.Random(5)
    for _ in range(30):
        texts = [" ".join(rng.choice(["one", "two", "x" * 70, str(rng.randrange(99))]) for _ in range(rng.randrange(9))) for _ in range(6)]
        ids, rows = encoder.encode(pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
        assert len(encoder.known) <= 40


def test_packs_waste_little():
    rng = random.Random(4)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(4096, int(rng.lognormvariate(6, 1)) + 1)] += 1
    plan = packing.plan_packs(counts, 4096)
    tokens = sum(length * n for length, n in counts.items())
    assert tokens / 4096 / (plan.sequence.max() + 1) > 0.97


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = documents() + [(9, "again", None, 0)] * 3 + [(None, None, None, None)] * 2
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, slot string, n long"), ["doc_id", "text"], 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(7)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), ["doc_id"], 7).count() == 0


def test_a_further_shard_moves_few_rows(spark):
    rows = spark.range(20_000)
    old, new = (sharding.assign_shards(rows, ["id"], n, slack=0.2).withColumnRenamed("shard", f"s{n}").drop("slot") for n in (10, 11))
    assert old.groupBy("s10").count().agg({"count": "max"}).first()[0] <= 2400
    assert old.join(new, "id").where("s10 != s11").count() < 0.3 * 20_000
