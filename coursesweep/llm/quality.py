"""Quality of documents: plain rules, and how much more likely the text is in a trusted corpus than in the raw one.

Words and pairs of words are hashed to BINS. Two multinomials over
the bins, one of trusted documents and one of all documents, give
each of a text's n-grams a log-likelihood ratio; their mean is the score. A
document stays if it scores at least what nearly all trusted ones do when
their own n-grams are left out of the trusted counts, as those of a new document are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.samples import labelled_sample
from coursesweep.llm.stored import stored
from coursesweep.llm.words import hashed, slices, windows, words

BINS = 1 << 16
# Trusted documents that the multinomial is learnt from, at most.
TRUSTED_ROWS = 20_000
# Share of the trusted documents that may fall below the threshold, and the steps in which it is found.
LOST, STEP = 0.01, 0.001

LEAST_WORDS = 50
MOST_REPEATED = 0.5


def _bins(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all words and of all pairs inside a row, and the row of each."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = row[1:] == row[:-1]
    both = np.concatenate([hashes, windows(hashes, 2)[inside]])
    return (both % np.uint64(BINS)).astype(np.int64), np.concatenate([row, row[1:][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bin that a task has met."""
    total = np.zeros(BINS, np.int64)
    for batch in slices(batches, "text"):
        coded = words(batch.column("text"))
        total += np.bincount(_bins(hashed(coded), coded.rows)[0], minlength=BINS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bin", "n"])


def occurrences(docs: DataFrame) -> np.ndarray:
    """How often each bin occurs in the texts of ``docs``, with one occurrence added to each."""
    counts = np.ones(BINS)
    for row in docs.select("text").mapInArrow(_count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row["bin"]] += row["n"]
    return counts


def _unseen(bins: np.ndarray, row: np.ndarray, grams: np.ndarray, trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """The score of each trusted text by the counts of the other trusted ones; without meaning for other texts."""
    own, n = np.unique(row * BINS + bins, return_counts=True)
    row, bins = own // BINS, own % BINS
    others = np.maximum(1, trusted[bins] - n) / np.maximum(BINS, trusted.sum() - grams)[row]
    return np.bincount(row, n * (np.log(others) - raw[bins]), len(grams)) / np.maximum(1, grams)


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row how many words lie in 3-word windows that it has twice or more."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    window = windows(hashes, 3)
    at = np.flatnonzero(row[2:] == row[:-2])
    key = windows(np.column_stack([window[at], row[at].astype(np.uint64)]).ravel(), 2)[::2]
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(order) else at
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(row[covered[: len(row)]], minlength=len(rows) - 1)


def _repeated_lines(texts: pa.Array) -> list[int]:
    out = []
    for text in texts.to_pylist():
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        out.append(len(lines) - len(set(lines)))
    return out


_MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double, unseen double"


def _measure(trusted: np.ndarray, corpus: np.ndarray):
    raw = np.log(corpus / corpus.sum())
    ratio = np.log(trusted / trusted.sum()) - raw

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            coded = words(texts)
            hashes, count = hashed(coded), len(texts)
            bins, row = _bins(hashes, coded.rows)
            grams = np.bincount(row, minlength=count)
            score = np.bincount(row, ratio[bins], count) / np.maximum(1, grams)
            own = np.repeat(np.arange(count), np.diff(coded.rows))
            chars = np.bincount(own, pc.utf8_length(coded.values).to_numpy()[coded.codes], count)
            columns = [
                np.diff(coded.rows), chars.astype(np.int64), pc.count_substring_regex(texts, r"[#*$%&|<>]"),
                _repeated_lines(texts), _repeated(hashes, coded.rows),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c).cast(pa.int64()) for c in columns], pa.array(score),
                 pa.array(_unseen(bins, row, grams, trusted, raw))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "unseen"],
            )

    return measure


def judge_quality(docs: DataFrame, labels: DataFrame, lost: float = LOST, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """Measures, score and verdict for every document of ``docs`` (doc_id, text).

    n_words words with word_chars characters, n_symbols signs of markup,
    n_dup_lines lines that repeat an earlier one, n_repeat_words words in
    repeated triples. base_failed: fewer than LEAST_WORDS words, or more than
    MOST_REPEATED of them in repeated triples. kept: not so, and the score reaches the
    threshold that all but ``lost`` of the trusted documents reach without their own n-grams.

    Trusted are documents with quality 1 in ``labels``. Their multinomial is learnt from ``trusted_rows`` of them at
    most, always the same ones; the raw corpus is counted whole, and the threshold comes from all trusted documents.
    Without any the rules decide alone. A null text is empty and fails.
    Rows keep their id, repeated or null; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.where("quality = 1")
    learnt = labelled_sample(docs, labels, "quality", trusted_rows)
    measure = _measure(occurrences(learnt), occurrences(docs))
    measured = stored(docs.mapInArrow(measure, _MEASURES), "quality")
    trusted = labels.select(F.col("doc_id").cast("long")).distinct()
    own = F.broadcast(learnt.select("doc_id", F.lit(True).alias("learnt")).distinct())  # trusted_rows at most
    found = measured.join(trusted, "doc_id", "left_semi").where(f"n_words >= {LEAST_WORDS}").join(own, "doc_id", "left")
    steps = F.floor(F.when(F.col("learnt"), F.col("unseen")).otherwise(F.col("score")) / STEP)
    scores = sorted((row["step"], row["count"]) for row in found.groupBy(steps.alias("step")).count().collect())
    below, threshold = 0, -np.inf
    for step, count in scores:
        below += count
        if below > lost * sum(n for _, n in scores):
            threshold = step * STEP
            break
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.drop("unseen").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= float(threshold))
    )
