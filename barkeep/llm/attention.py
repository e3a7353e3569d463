"""A small causal self-attention language model over words, in numpy.

A word is seen as the subword that it begins with, which for most words is all of
it. The model looks at a window of words. Each position attends to itself and the
positions before it, and what it gathers decides how to mix a fixed number of
distributions over all subwords into the prediction of how the next word begins.
So the probabilities of all beginnings add up to one, and the cost of a prediction
does not depend on the size of the vocabulary.

How a word goes on after its beginning does not depend on the words before it. It is
a fixed blend of recalling the words that the corpus has counted with this beginning
and of spelling: further subwords follow until the word stops. So the probabilities
of all words that can follow a context add up to one at the most.

Long texts are cut into windows that overlap. Every word is scored once, by the first
window that holds it, so all but the first few have a context of at least the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np

WINDOW, OVERLAP = 16, 4

#: Part of every prediction that is spread evenly over all subwords, so that none is impossible.
EVEN = 1e-4

#: Words that each distribution's earlier state counts for when it is set anew.
PRIOR = 100

#: Logarithms are held within this, so that their exponentials can be added and multiplied.
LARGEST = np.float32(30)

#: Windows that one step of learning looks at.
BATCH = 256

#: Steps of learning after which the distributions follow.
REFRESH = 32

#: The weights that do not belong to single subwords.
SHARED = ("query", "key", "value", "direct", "gathered", "bias", "distance")


def windows(firsts: np.ndarray, window: int = WINDOW, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position (exclusive) of every window over texts in a row, and how many of its positions are scored before."""
    sizes = np.diff(firsts)
    count = np.where(sizes > 0, np.maximum(0, -(-(sizes - window) // (window - overlap))) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    starts = firsts[text] + nth * (window - overlap)
    return starts, np.minimum(starts + window, firsts[text + 1]), np.where(nth > 0, overlap, 0)


def batches(ids: np.ndarray, firsts: np.ndarray, end: int, batch: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some windows at a time over texts in a row: what comes before each position, the positions, and which of them count here."""
    before = np.concatenate([[end], ids[:-1]]) if len(ids) else ids
    before[firsts[:-1][np.diff(firsts) > 0]] = end
    starts, stops, done = windows(firsts)
    for first in range(0, len(starts), batch):
        part = slice(first, first + batch)
        places = starts[part, None] + np.arange(WINDOW)
        counting = (places < stops[part, None]) & (np.arange(WINDOW) >= done[part, None])
        places = np.minimum(places, len(ids) - 1)
        yield before[places], places, counting


def sums_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the sum of the rows of ``values`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values.take(order, axis=0), first)


def through(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` for all windows as one product, which is faster than one for each."""
    return (x.reshape(-1, x.shape[2]) @ weights).reshape(*x.shape[:2], -1)


@dataclass
class AttentionModel:
    """Weights of the model. ``mixtures`` has one column per distribution over the subwords."""

    embeddings: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    gathered: np.ndarray
    bias: np.ndarray
    distance: np.ndarray
    mixtures: np.ndarray = field(repr=False)
    usual: np.ndarray = field(repr=False)  # share of all words that begin with each subword
    recall: np.ndarray = field(repr=False)  # part of the probability of words with each beginning that comes from counts

    @classmethod
    def new(cls, openings: np.ndarray, once: np.ndarray, width: int = 16, parts: int = 16, seed: int = 0) -> AttentionModel:
        """A model that has learned no context yet, from how many words begin with each subword and how many of these occur once only.

        A word that occurs once would be new if it were left out, so the share of
        such words tells how often to expect a new one.
        """
        vocabulary = len(openings)
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.normal(0, 1, shape) / shape[0] ** 0.5).astype(np.float32)

        usual = (openings + 0.01) / (openings + 0.01).sum()
        mixtures = usual[:, None] * draw.uniform(0.5, 1.5, (vocabulary, parts))
        mixtures = (mixtures / mixtures.sum(axis=0)).astype(np.float32)
        embeddings = draw.normal(0, 1, (vocabulary, width)).astype(np.float32)
        shared = [*(weights(width, width) for _ in range(3)), weights(width, parts), weights(width, parts), np.zeros(parts, np.float32), np.zeros(WINDOW, np.float32)]
        recall = 1 - (once + 0.5) / (openings + 1)
        return cls(embeddings, *shared, mixtures, openings / max(1, openings.sum()), recall)

    def attend(self, before: np.ndarray) -> dict[str, np.ndarray]:
        """How each position mixes the distributions, given the subword before each position of some windows."""
        x = self.embeddings.take(before, axis=0)
        query, key, value = x @ (self.query * np.float32(x.shape[2] ** -0.5)), x @ self.key, x @ self.value
        attention = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.exp(np.clip(attention, -LARGEST, LARGEST, out=attention), out=attention)
        apart = np.arange(x.shape[1])[:, None] - np.arange(x.shape[1])
        # A learned factor for each distance, and nothing ahead.
        attention *= np.where(apart < 0, np.float32(0), np.exp(np.clip(self.distance, -LARGEST, LARGEST))[np.maximum(apart, 0)])
        attention /= attention @ np.ones((x.shape[1], 1), np.float32)
        context = attention @ value
        mix = x @ self.direct
        mix += context @ self.gathered
        mix += self.bias
        np.exp(np.clip(mix, -LARGEST, LARGEST, out=mix), out=mix)
        mix /= mix @ np.ones((mix.shape[2], 1), np.float32)
        return {"x": x, "query": query, "key": key, "value": value, "attention": attention, "context": context, "mix": mix}

    def beginnings(self, ids: np.ndarray, firsts: np.ndarray, end: int) -> np.ndarray:
        """Logarithm of the probability of how each word begins, given the words before it.

        ``ids`` has the first subword of each word of texts in a row, with ``end``
        after each text; ``firsts`` has the first word of each text and, as one more
        entry, their number.
        """
        likely = np.zeros(len(ids))
        for before, places, counting in batches(ids, firsts, end):
            mixed = np.einsum("wpk,wpk->wp", self.attend(before)["mix"], self.mixtures.take(ids[places], axis=0))
            likely[places[counting]] = mixed[counting]
        return np.log((1 - EVEN) * likely + EVEN / len(self.mixtures))

    def word_scores(self, ids: np.ndarray, firsts: np.ndarray, rest: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, logarithms of the probability of spelling it, and of what recalling it multiplies its share of the corpus by.

        Texts are given as for ``beginnings``, and ``rest`` has the
        logarithm of the probability of spelling the rest of each word.
        """
        begins = self.beginnings(ids, firsts, end)
        usual = np.where(self.usual > 0, self.usual, 1)
        # A word that begins like no counted one is only ever spelled.
        recall = np.where(self.usual > 0, self.recall, 0)
        with np.errstate(divide="ignore"):
            recalled = np.maximum(np.log(recall / usual), -1e3)
        return begins + np.log1p(-recall)[ids] + rest, begins + recalled[ids]

    def refit(self, involved: np.ndarray) -> None:
        """Set the distributions from what they are expected to have given, and a little from what they were."""
        shares = involved + PRIOR * self.mixtures
        self.mixtures = (shares / shares.sum(axis=0)).astype(np.float32)


def blend(shares: np.ndarray, spelled: np.ndarray, favoured: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability, given its share of the corpus."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(shares) + favoured, spelled)


class Learner:
    """Fits a copy of a model to texts as they pass by.

    The weights follow the gradient, each at a pace that falls with what it has seen
    (Adagrad). The distributions are set from how much each of them had to do with
    each subword, as in expectation maximisation. ``state`` of learners that saw
    different texts can be added up, and ``learned`` makes one model of the sum.
    """

    def __init__(self, model: AttentionModel, rate: float = 0.1) -> None:
        self.start, self.rate, self.steps = model, rate, 0
        self.model = replace(model, embeddings=model.embeddings.copy(), **{name: getattr(model, name).copy() for name in SHARED})
        self.squares = {name: np.full_like(getattr(model, name), 1e-12) for name in ("embeddings", *SHARED)}
        self.involved = np.zeros(model.mixtures.shape, np.float32)
        self.seen = np.zeros(len(model.mixtures))

    def learn(self, ids: np.ndarray, firsts: np.ndarray, end: int) -> None:
        """Go through texts in a row once, given as for ``AttentionModel.beginnings``."""
        for before, places, counting in batches(ids, firsts, end):
            self._step(before, ids[places], counting)

    def _step(self, before: np.ndarray, ids: np.ndarray, counting: np.ndarray) -> None:
        model = self.model
        s = model.attend(before)
        parts = s["mix"].shape[2]
        parted = s["mix"] * model.mixtures.take(ids, axis=0)
        parted += np.float32(EVEN / model.mixtures.size)
        parted *= counting[:, :, None] / (parted @ np.ones((parts, 1), np.float32))
        wrong = s["mix"] * counting[:, :, None].astype(np.float32)
        wrong -= parted
        wrong *= np.float32(1 / counting.sum())
        attention, scale = s["attention"], np.float32(s["x"].shape[2] ** -0.5)
        back = through(wrong, model.gathered.T)
        attended = back @ np.ascontiguousarray(s["value"].transpose(0, 2, 1))
        attended -= np.einsum("wpq,wpq->wp", attended, attention)[:, :, None]
        attended *= attention
        queries = attended @ s["key"] * scale
        keys = np.ascontiguousarray(attended.transpose(0, 2, 1)) @ s["query"]  # the query has the scale in it
        values = np.ascontiguousarray(attention.transpose(0, 2, 1)) @ back
        flat = {name: s[name].reshape(-1, s[name].shape[2]) for name in ("x", "context")}
        flat_wrong = wrong.reshape(-1, parts)
        gradient = {name: flat["x"].T @ g.reshape(-1, g.shape[2]) for name, g in (("query", queries), ("key", keys), ("value", values))}
        gradient |= {"direct": flat["x"].T @ flat_wrong, "gathered": flat["context"].T @ flat_wrong, "bias": flat_wrong.sum(axis=0)}
        apart = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        gradient["distance"] = np.bincount(np.maximum(apart, 0).ravel(), (attended.sum(axis=0) * (apart >= 0)).ravel(), WINDOW).astype(np.float32)
        into = through(wrong, model.direct.T)
        for slope, weights in ((queries, model.query), (keys, model.key), (values, model.value)):
            into += through(slope, weights.T)
        met, into = sums_by(before.ravel(), into.reshape(-1, into.shape[2]))
        for name, rows, slope in (("embeddings", met, into), *((name, ..., gradient[name]) for name in SHARED)):
            self.squares[name][rows] += slope**2
            getattr(model, name)[rows] -= self.rate * slope / np.sqrt(self.squares[name][rows])
        np.add.at(self.seen, before[counting], 1)
        met, given = sums_by(ids.ravel(), parted.reshape(-1, parts))
        self.involved[met] += given
        self.steps += 1
        if self.steps % REFRESH == 0:
            model.mixtures = self.start.mixtures
            model.refit(self.involved)

    def state(self) -> np.ndarray:
        """What was learned, as one row for each subword and some more for the shared weights.

        Every row begins with how many words it comes from.
        """
        own = np.column_stack([self.seen, self.seen[:, None] * self.model.embeddings, self.involved])
        shared = np.concatenate([getattr(self.model, name).ravel() for name in SHARED])
        shared = np.pad(shared, (0, -len(shared) % (own.shape[1] - 1))).reshape(-1, own.shape[1] - 1)
        words = self.seen.sum()
        return np.concatenate([own, np.column_stack([np.full(len(shared), words), shared * words])]).astype(np.float32)


def learned(model: AttentionModel, state: np.ndarray) -> AttentionModel:
    """The model that learners with this sum of states have come to, starting from ``model``."""
    vocabulary, width = model.embeddings.shape
    words = state[:, :1]
    if not words.any():
        return model
    means = state[:, 1:] / np.maximum(words, 1)
    embeddings = np.where(words[:vocabulary] > 0, means[:vocabulary, :width], model.embeddings).astype(np.float32)
    flat, shared = means[vocabulary:].ravel().astype(np.float32), {}
    for name in SHARED:
        old = getattr(model, name)
        shared[name], flat = flat[: old.size].reshape(old.shape), flat[old.size :]
    new = replace(model, embeddings=embeddings, **shared)
    new.refit(state[:vocabulary, 1 + width :])
    return new
