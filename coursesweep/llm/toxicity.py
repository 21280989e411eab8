"""Toxicity from a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first: letters of other scripts and digits that pass for Latin
letters become those, everything else that is no letter becomes a space.
The lexicon holds whole words and word beginnings with the weight that labelled documents
give them. A word counts once, with its heaviest entry, unless it is part of an
exception phrase. The sum is set against the length of the text and
turned into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.samples import labelled_sample
from coursesweep.llm.stored import stored
from coursesweep.llm.words import slices

TRAINING_ROWS = 20_000
TERMS = 5_000
THRESHOLD = 0.7
# An entry stands in at least so many toxic documents, and is so many times (as a logarithm) more frequent there.
LEAST_DOCUMENTS, LEAST_WEIGHT = 4, 2.5
BEGINNINGS = range(3, 9)

# Cyrillic and Greek letters and digits that look like the Latin letter below them.
LOOKALIKES = str.maketrans(
    "авеіјкмнорсѕтухԁԛԝαεικνορτυχ013457@",
    "abeijkmhopcstyxdqwaeiknoptuxoieasta",
)
# Harmless phrases with words that are an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser", "pond scum")


class _Signs(dict):
    """Translation of characters that keeps letters and turns all others into spaces."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LM" else 32
        return self[code]


_SIGNS = _Signs(LOOKALIKES)


def fold(text: str) -> str:
    """Lower-case words with one space before, between and after them."""
    return f" {' '.join(unicodedata.normalize('NFKC', text).lower().translate(_SIGNS).split())} "


class Model(NamedTuple):
    """Entries begin with a space; those of whole words end with one too."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def _entries(words: set[str]) -> set[str]:
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            (toxic if label else clean).update(_entries(set(fold(text or "").split())))
        terms = list(toxic | clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())],
            ["term", "toxic", "clean"],
        )


def _lexicon(sample: DataFrame, terms: int) -> dict[str, float]:
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    counts = sample.mapInArrow(_count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = lambda name, label: (F.col(name) + 0.5) / (sizes.get(label, 0) + 1)
    weighted = counts.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", F.log(rate("toxic", 1) / rate("clean", 0)))
    best = weighted.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(terms)
    return {row["term"]: row["weight"] for row in best.collect()}


def _automaton(model: Model) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        found.add_word(term, (len(term), weight))
    for phrase in model.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), -math.inf))
    found.make_automaton()
    return found


def weight(text: str, automaton: ahocorasick.Automaton) -> float:
    """The weights of the lexicon's words in a text, set against the logarithm of its length."""
    if not len(automaton):
        return 0.0
    folded, best, spared = fold(text), {}, []
    for end, (length, value) in automaton.iter(folded):
        start = end + 1 - length
        if value == -math.inf:
            spared.append((start, end))
        else:
            best[start] = max(best.get(start, 0.0), value)
    spared.sort()
    starts, ends = [a for a, _ in spared], list(accumulate((b for _, b in spared), max))
    within = lambda at: (k := bisect_right(starts, at)) and ends[k - 1] > at
    total = sum(v for start, v in best.items() if not within(start))
    return total / (1 + math.log1p(len(folded) / 1000))


def _weights(texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
    return np.array([weight(t or "", automaton) for t in texts.to_pylist()], float)


def _probability(weights: np.ndarray, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * weights + model.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression by Newton's method, kept finite by a small penalty."""
    inputs, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        pull = np.array([0.01, 0.01])
        slope = inputs.T @ (inputs * (p * (1 - p))[:, None]) + np.diag(pull)
        beta = beta + np.linalg.solve(slope, inputs.T @ (y - p) - pull * beta)
    return float(beta[0]), float(beta[1])


def train(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, terms: int = TERMS, exceptions: tuple[str, ...] = EXCEPTIONS
) -> Model:
    """A model learnt from at most ``rows`` documents that ``labels`` (doc_id, toxic) marks.

    Only the text and the label are learnt from. The lexicon has at most ``terms`` entries.
    Without toxic examples it is empty, and every text scores low.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", rows), "toxicity-sample")
    model = Model(_lexicon(sample, terms), exceptions, 1.0, -5.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model)
        for batch in slices(batches, "text"):
            weights = _weights(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(weights)], ["label", "weight"])

    pairs = sample.mapInArrow(weigh, "label int, weight double").collect()
    if not any(row["label"] for row in pairs):
        return model
    slope, offset = _logistic(np.array([row["weight"] for row in pairs]), np.array([row["label"] for row in pairs]))
    return model._replace(slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the probability that a text is toxic.

    A null or empty text scores like one without any entry of the lexicon. Rows
    keep their id, repeated or null; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model)
        for batch in slices(batches, "text"):
            scores = _probability(_weights(batch.column("text"), automaton), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def remove_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns stay as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_probability(_weights(batch.column("text"), automaton), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)
