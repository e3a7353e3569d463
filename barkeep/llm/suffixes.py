"""Suffix arrays and an FM-index in numpy, for one task's share of the data."""

from __future__ import annotations

import numpy as np


def ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys, from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])[: len(keys)])
    return place


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray | None = None, covered: int = 1) -> np.ndarray:
    """The place of each suffix among the distinct suffixes, by prefix doubling.

    ``ends`` holds where the sequence of each position ends, when several lie in
    a row; equal suffixes then share a place. A symbol may already stand for the
    ``covered`` elements from its position on.
    """
    n = len(symbols)
    place = ranks(symbols)
    ends = np.full(n, n) if ends is None else ends
    left = ends - np.arange(n)
    longest, span = int(left.max(initial=0)), covered
    while span < longest:
        after = np.zeros(n, np.int64)
        more = np.flatnonzero(left > span)
        after[more] = place[more + span] + 1
        place = ranks(place * (n + 1) + after)
        span *= 2
        if place.max(initial=0) == n - 1:
            break
    return place


class FmIndex:
    """Finds phrases in a sequence of whole numbers from 1 on, by backward search.

    The last column of the sorted rotations is kept as a wavelet tree: one level
    of bits per binary digit of the symbols, each with running counts, so that
    the number of times a symbol occurs before a row takes one look-up per
    level. Every ``every``-th position of the text is kept to locate matches.
    All phrases are searched at once.
    """

    def __init__(self, text: np.ndarray, every: int = 8) -> None:
        text = np.append(np.asarray(text, np.int64), 0)  # 0 ends the text and sorts before all else
        order = np.empty(len(text), np.int64)
        order[suffix_ranks(text)] = np.arange(len(text))
        self.last = text[order - 1]
        self.position = np.where(order % every == 0, order, -1)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.digits = max(1, int(text.max()).bit_length())
        self.ones = []
        column = self.last
        for digit in reversed(range(self.digits)):
            bit = (column >> digit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        self.first_row = self._descend(np.arange(len(self.starts)), np.zeros(len(self.starts), np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for digit, ones in zip(reversed(range(self.digits)), self.ones, strict=True):
            before = ones[rows]
            rows = np.where((symbols >> digit) & 1, len(ones) - 1 - ones[-1] + before, rows - before)
        return rows

    def step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start with a symbol followed by the suffixes of ``rows``."""
        return self.starts[symbols] + self._descend(symbols, rows) - self.first_row[symbols]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences, as pairs of phrase number and text position. Phrases are rows, padded at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.flatnonzero(lengths > 0)
        for back in range(int(lengths.max(initial=0))):
            alive = alive[(low[alive] < high[alive])]
            now = alive[lengths[alive] > back]
            symbols = phrases[now, lengths[now] - 1 - back]
            present = symbols < len(self.starts) - 1
            high[now[~present]] = 0
            now, symbols = now[present], symbols[present]
            low[now], high[now] = self.step_back(symbols, low[now]), self.step_back(symbols, high[now])
        counts = np.where(lengths > 0, np.maximum(high - low, 0), 0)
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        places, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.position[rows[open_]]
            places[open_[known >= 0]] = known[known >= 0] + steps
            open_ = open_[known < 0]
            rows[open_] = self.step_back(self.last[rows[open_]], rows[open_])
            steps += 1
        return which, places
