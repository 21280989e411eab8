"""Personal data in texts, found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers in their standard form are always
personal data. Other spans are candidates: addresses spelled out, numbers
without a country code, short cards, credentials. Labelers vote on every span,
each for, against or not at all: one on the form, one on checksums and
digits, one on known names, one on the words before it.
Expectation-maximisation over how often each pattern of votes occurs
estimates how reliable each labeler is, without any labelled text, and the
probabilities it gives train the classifier that decides on the candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "credential")
THRESHOLD = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Begun only at the first digit of a number and without going back, so long numbers take no longer than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Spans that may be personal data but lack the standard form.
_SPELLED = re.compile(r"\b[\w.+-]{1,64} ?(?:\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,63}){1,4}")
_LOCAL_PHONE = re.compile(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)")
_CREDENTIAL = re.compile(r"\bAKIA[0-9A-Z]{16}\b|\b(?ai:password|passwd|secret|token|api_key) ?[=:] ?\"?[\w/+-]{8,}\"?")
_CREDENTIAL_WORDS = ("akia", "password", "passwd", "secret", "token", "api_key")

# Words that announce personal data of a kind, in English, German, French and Spanish.
CUES = {
    "email": "mail email e-mail contact write courriel correo",
    "ip": "ip host server address adresse",
    "card": "card visa mastercard karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "credential": "key login aws access secret credentials",
}
_CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
# Top-level domains and card number beginnings that are in wide use.
_DOMAINS = frozenset("com org net edu gov info io de fr es uk eu".split())
_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")


def _luhn(digits: str) -> bool:
    odd = digits[-1::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def standard_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in the standard form of each kind, from left to right without overlap within a kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    parts = lambda m: [p.lstrip("0") for p in m[0].split(".")]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or "0") <= 255 for p in parts(m))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def _candidates(text: str, standard: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans without the standard form that don't touch one that has it."""
    found = []
    if "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in _SPELLED.finditer(text)]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    for m in _LOCAL_PHONE.finditer(text):
        start = m.start() - (text[max(0, m.start() - 1) : m.start()] == "(")
        if not re.match(r"[\w+]", text[max(0, start - 1) : start]):
            found.append(("phone", start, m.end()))
    lower = text.lower()
    if any(word in lower for word in _CREDENTIAL_WORDS):
        found += [("credential", *m.span()) for m in _CREDENTIAL.finditer(text)]
    taken = sorted((a, b) for _, a, b in standard)
    starts = np.array([a for a, _ in taken])
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    return [(kind, a, b) for kind, a, b in found if not (k := int(np.searchsorted(starts, b))) or ends[k - 1] <= a]


def _votes(text: str, kind: str, start: int, end: int, standard: bool) -> tuple[int, ...]:
    """1 for, -1 against, 0 no opinion: form, checksum and digits, known names, words before."""
    span = text[start:end]
    digits = _digits(span)
    form = 1 if standard or kind == "credential" else 0
    if kind == "card":
        check = 1 if _luhn(digits) else -1
        known = 1 if digits.startswith(_ISSUERS) else -1
    elif kind == "credential":
        check = 1 if digits and len(digits) < len(span) - 2 else -1
        known = 1 if span[:8].lower().startswith(("akia", "password", "secret")) else 0
    elif kind == "email":
        check = 0
        known = 1 if span.rpartition(".")[2].lower() in _DOMAINS else 0
    else:
        check = 1 if len(set(digits)) > 2 else -1
        known = 0
    before = {w.strip(".,:;()").lower() for w in text[max(0, start - 40) : start].split()[-4:]}
    return form, check, known, 1 if before & _CUES[kind] else 0


class Model(NamedTuple):
    """Weights of the classifier over ``_features``."""

    weights: np.ndarray

    def accepts(self, kind: str, votes: tuple[int, ...]) -> bool:
        return float(_features(kind, votes) @ self.weights) > np.log(THRESHOLD / (1 - THRESHOLD))


def _features(kind: str, votes: tuple[int, ...]) -> np.ndarray:
    return np.array([1.0, *(kind == k for k in KINDS), *(v == 1 for v in votes), *(v == -1 for v in votes)], float)


def fit(patterns: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> Model:
    """The classifier for (kind, votes) from how often each occurs.

    Each labeler has a rate of each vote for personal data and for other
    spans. Rates and the probability of each pattern are estimated in turn, from the
    assumption that a labeler is right more often than not.
    """
    if not patterns:
        return Model(np.zeros(len(_features(KINDS[0], (0,) * 4))))
    votes = np.array([v for _, v in patterns])
    count = np.array(list(patterns.values()), float)
    features = np.array([_features(*p) for p in patterns])
    belief = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        odds = np.log((count @ belief + 1) / (count @ (1 - belief) + 1)) * np.ones(len(count))
        for labeler in votes.T:
            for vote in (1, 0, -1):
                is_vote = labeler == vote
                # One vote each way is assumed before counting, three for being right.
                yes = (count @ (belief * is_vote) + (3, 1, 1)[1 - vote]) / (count @ belief + 5)
                no = (count @ ((1 - belief) * is_vote) + (1, 1, 3)[1 - vote]) / (count @ (1 - belief) + 5)
                odds += np.where(is_vote, np.log(yes / no), 0)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    share, weights = count / count.sum(), np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (features * (share * p * (1 - p))[:, None]) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(slope, features.T @ (share * (belief - p)) - 1e-3 * weights)
    return Model(weights)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task has met each kind with each pattern of votes."""
    met: Counter = Counter()
    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            standard = standard_spans(text or "")
            met.update((kind, _votes(text, kind, a, b, True)) for kind, a, b in standard)
            met.update((kind, _votes(text, kind, a, b, False)) for kind, a, b in _candidates(text or "", standard))
    rows = [(kind, list(votes), n) for (kind, votes), n in met.items()]
    kinds = (pa.string(), pa.list_(pa.int32()), pa.int64())
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kind", "votes", "n"])


def train(docs: DataFrame) -> Model:
    """The classifier fitted to all spans of ``docs`` (text). Only the counts of vote patterns, 405 at most, leave the tasks."""
    met = docs.select(F.col("text").cast("string")).mapInArrow(_observe, "kind string, votes array<int>, n long")
    rows = met.groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    return fit({(row["kind"], tuple(row["votes"])): row["n"] for row in rows})


def find(text: str, model: Model) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans in standard form, and those that the classifier adds."""
    standard = standard_spans(text)
    added = [s for s in _candidates(text, standard) if model.accepts(s[0], _votes(text, *s, False))]
    return standard, added


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with its kind in place of each span; of overlapping spans the first one's."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in spans):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, standard, added): the spans (kind, start, end) of each text of ``docs`` (doc_id, text).

    Positions count characters; the end is the first one behind the span. A null
    or empty text has no spans. Rows keep their id, repeated or null; other columns are ignored.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [find(text or "", model) for text in batch.column("text").to_pylist()]
            both = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[k]] for x in found], _SPAN_TYPE) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *both], ["doc_id", "standard", "added"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(spans, f"doc_id long, standard {_SPANS}, added {_SPANS}")


def redact_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a mark such as [EMAIL] in place of all personal data in ``text``; nulls and other columns stay."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t and redact(t, sum(find(t, model), [])) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
