"""Small made-up documents with odd cases, shared by the tests of the corpus operators."""

from __future__ import annotations

import random
import re

WORDS = "the of and a river stone light quick brown fox jumps over lazy dog café straße 東京 naïve x1 2".split()


def passage(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(60)) if rng.random() < 0.6 else "") for _ in range(n))


def documents(seed: int = 7) -> list[tuple]:
    """(doc_id, text, source, length): nulls, blanks, copies, near copies, a long text and a shared passage."""
    rng = random.Random(seed)
    shared, base = passage(rng, 70), passage(rng, 120)
    texts = [None, "", " \t\n", "one", "One", "two words", "two  words\n", "a b c d e", "A b c d e"]
    texts += [base, base, base.replace(" ", "\n"), base + " end", "start " + base, base.upper()]
    for _ in range(6):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{passage(rng, rng.randrange(80))} {shared} {passage(rng, rng.randrange(80))}" for _ in range(5)]
    texts += ["go " * 130, "go " * 60 + "stop", "tick tock " * 70, "tick tock " * 40, passage(rng, 9000), "\x1f\x85 　odd space"]
    texts += [passage(rng, rng.randrange(1, 200)) for _ in range(25)]
    rng.shuffle(texts)
    return [(i * 3, text, rng.choice(["a", "b", None]), len(text or "")) for i, text in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string, length long"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
