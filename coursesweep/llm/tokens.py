"""Token ids of whole Arrow batches: each distinct piece of text is tokenized once, then looked up."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coursesweep.llm.words import pieces

# Pieces to remember, and the most characters in one of them: so a worker's memory is bounded.
REMEMBERED, LONGEST = 1 << 18, 64
# Pieces that the tokenizer gets at once. Its answers take many times the memory of the ids in them.
ASKED = 4096


def gathered(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``flat`` (of ``lengths``) that ``codes`` name, one after another, and where each ends."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts[codes] - (ends - taken), taken)], ends


class PieceEncoder:
    """Encodes texts piece by piece. It suits tokenizers that never merge across white space or into punctuation.

    What pieces became is remembered for the next batch, up to ``remembered`` of them and none longer than LONGEST.
    Workers outlive their tasks, so it is kept in a few flat arrays, not as an object for each piece.
    ``simplify`` may take from pieces what the tokenizer ignores, so that fewer differ.
    """

    def __init__(
        self, tokenizer: Tokenizer, simplify: Callable[[pa.Array], pa.Array] = lambda values: values, remembered: int = REMEMBERED
    ):
        self.tokenizer, self.simplify, self.remembered = tokenizer, simplify, remembered
        self.known = pa.array([], pa.string())
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and for text i where its ids begin (i) and end (i + 1)."""
        cut = pieces(texts, marks=True)
        values = self.simplify(cut.values).dictionary_encode()
        place = pc.index_in(values.dictionary, self.known)
        new = values.dictionary.filter(place.is_null())
        new_ids, new_lengths = self._asked(new)
        place = pc.fill_null(place, -1).to_numpy().copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        codes = place[values.indices.to_numpy()][cut.codes]
        ids, ends = gathered(np.concatenate([self.ids, new_ids]), np.concatenate([self.lengths, new_lengths]), codes)
        self._remember(new, new_ids, new_lengths)
        return ids, np.append(0, ends)[cut.rows]

    def _asked(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, one after another, and how many each has."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
        for start in range(0, len(new), ASKED):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new.slice(start, ASKED).to_pylist(), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _remember(self, new: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        short = pc.less_equal(pc.utf8_length(new), LONGEST).to_numpy(zero_copy_only=False)
        if len(self.known) + short.sum() > self.remembered:  # the first met are the most frequent
            self.known, self.lengths = self.known.slice(0, self.remembered // 4), self.lengths[: self.remembered // 4]
            self.ids = self.ids[: self.lengths.sum()]
        short &= np.cumsum(short) <= self.remembered - len(self.known)
        self.known = pa.concat_arrays([self.known, new.filter(pa.array(short))])
        self.ids = np.concatenate([self.ids, ids[np.repeat(short, lengths)]])
        self.lengths = np.concatenate([self.lengths, lengths[short]])
