"""Token ids of whole text columns, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from hitlens.llm import words

MEMO_WORDS = 1_000_000
"""Distinct words a worker remembers before it starts afresh; results do not depend on it."""


class Encoder:
    """Encodes text with a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words one after the other. Strings of special tokens
    inside a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        if self._ids(["a b\n c"])[0] != sum(self._ids(["a", "b", "c"]), []):
            raise ValueError(f"{path}: this tokenizer does not drop white space")
        same_case = self._ids(["Ab", "SS"]) == self._ids(["ab", "ss"])
        self._table = words.byte_table(words.WHITE_SPACE, lower=same_case)
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._at = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = self._ids(texts)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self._flat) + np.cumsum(count) - count
        self._flat = np.concatenate([self._flat, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])
        places = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, places, hashes)
        self._at = np.insert(self._at, places, at)
        self._count = np.insert(self._count, places, count)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of the rows its place among the known words; the words' starts and the rows' word bounds."""
        hashes, starts, word_bounds = words.word_hashes(data, bounds, self._table)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > MEMO_WORDS:
            self._forget()
        places = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = places < len(self._known)
        new[inside] = self._known[places[inside]] != distinct[inside]
        if new.any():
            at = starts[first[new]]
            ends = self._word_ends(data, bounds, starts, first[new])
            self._learn(distinct[new], [data[a:b].tobytes().decode() for a, b in zip(at, ends)])
            places = np.searchsorted(self._known, distinct)
        return places[back], starts, word_bounds

    def _word_ends(self, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, which: np.ndarray) -> np.ndarray:
        stops = np.flatnonzero(self._table[data] == 0)
        stops = np.append(stops, len(data))
        ends = stops[np.searchsorted(stops, starts[which])]
        return np.minimum(ends, bounds[words.row_of(starts[which], bounds) + 1])

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each row."""
        places, _, word_bounds = self.words(data, bounds)
        total = np.concatenate([[0], np.cumsum(self._count[places])])
        return total[word_bounds[1:]] - total[word_bounds[:-1]]

    def ids(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids in one array, each row closed by `end_id`, and the rows' bounds in it."""
        places, _, word_bounds = self.words(data, bounds)
        count = self._count[places]
        total = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat(self._at[places] - total[:-1], count) + np.arange(total[-1])
        row_bounds = total[word_bounds] + np.arange(len(bounds))
        out = np.full(row_bounds[-1], end_id, np.uint32)
        inner = np.ones(len(out), bool)
        inner[row_bounds[1:] - 1] = False
        out[inner] = self._flat[source]
        return out, row_bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it keeps what it learned between tasks."""
    return Encoder(path)
