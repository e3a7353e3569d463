"""Tell the language of texts from their hashed subwords.

Every run of two to four bytes of the lower-cased text is hashed to one of a
fixed number of embeddings. A text is the average of its subwords' embeddings;
a linear layer with softmax turns it into one probability per language. The
model is trained by stochastic gradient descent on a bounded number of labelled
texts of each language and calibrated on texts that it was not trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import map_texts
from barkeep.llm.text import spaced

UNDETERMINED = "und"

SUBWORD_BYTES = (2, 3, 4)
BUCKETS = 2**15

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the subword that starts at each byte."""
    packed = data[: len(data) - size + 1].astype(np.uint32)
    for i in range(1, size):
        packed = (packed << np.uint32(8)) | data[i : len(data) - size + 1 + i]
    packed = (packed + np.uint32(size)) * np.uint32(0x9E3779B1)
    return packed >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    """What each subword adds to each language's score, with the calibration."""

    languages: list[str]
    weights: np.ndarray  # languages x buckets
    bias: np.ndarray
    scale: float = 1.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scores of texts laid out by ``spaced``, before the softmax. Empty texts only have the bias."""
        total, count = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for size in SUBWORD_BYTES:
            sizes = np.maximum(np.diff(offsets) - size + 1, 0)  # a subword lies within its text
            rows = np.flatnonzero(sizes)
            if not len(rows):
                continue
            buckets = subwords(data, size)
            count += sizes
            bounds = np.stack([offsets[:-1][rows], offsets[:-1][rows] + sizes[rows]], axis=1).ravel()
            for language, weights in enumerate(self.weights):
                total[rows, language] += np.add.reduceat(np.append(weights[buckets], np.float32(0)), bounds)[::2]
        return self.scale * (total / np.maximum(count, 1)[:, None] + self.bias)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Most likely language, its probability, and whether the text has a letter at all."""
        data, offsets = spaced(texts)
        scores = self.scores(data, offsets)
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        has_letter = np.add.reduceat(_LETTERS[data], offsets[:-1], dtype=np.int64) > 0 if len(data) else np.zeros(0, bool)
        for row in np.flatnonzero(~has_letter):
            has_letter[row] = any(map(str.isalpha, texts[row].as_py() or ""))
        return likely.argmax(axis=1), likely.max(axis=1) / likely.sum(axis=1), has_letter


def _softmax(scores: np.ndarray) -> np.ndarray:
    likely = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return likely / likely.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 4, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit a model; the same texts and seed give the same model.

    Besides each whole text, short stretches of it are learned, so that short
    texts are told apart as well. Every tenth text is left out and used to
    scale the scores, so that a probability of 0.9 is right nine times in ten.
    """
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    examples: list[tuple[np.ndarray, np.ndarray, int]] = []
    held_back: list[tuple[str, int]] = []
    for i, (text, label) in enumerate(zip(texts, labels, strict=True)):
        words, language = text.split(), languages.index(label)
        pieces = [text]
        for size in (1, 3, 10):
            at = int(draw.integers(0, max(1, len(words) - size + 1)))
            pieces.append(" ".join(words[at : at + size]))
        if i % 10 == 9:
            held_back += [(piece, language) for piece in pieces]
            continue
        for piece in pieces:
            data, _ = spaced(pa.array([piece]))
            buckets = np.concatenate([subwords(data, size) for size in SUBWORD_BYTES if len(data) >= size] or [np.zeros(0, np.uint32)])
            if len(buckets):
                own, counts = np.unique(buckets, return_counts=True)
                examples.append((own, (counts / counts.sum()).astype(np.float32), language))
    embeddings = draw.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(examples)):
            own, share, language = examples[i]
            average = share @ embeddings[own]
            error = _softmax(average @ layer + bias)
            error[language] -= 1
            back = layer @ error
            layer -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            embeddings[own] -= step * len(own) ** 0.5 * share[:, None] * back
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ layer).T), bias)
    if held_back:
        data, offsets = spaced(pa.array([text for text, _ in held_back]))
        scores, right = model.scores(data, offsets), np.array([language for _, language in held_back])
        losses = {scale: -np.log(_softmax(scale * scores)[np.arange(len(right)), right] + 1e-12).mean() for scale in 2.0 ** np.arange(-4, 4, 0.25)}
        model.scale = min(losses, key=losses.get)
    return model


def fit_languages(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` rows of each language, drawn by a hash among those where ``learn`` holds.

    Rows without a label or a text are not learned from. This bound keeps the
    training data small enough for the driver, whatever the size of the table.
    """
    labelled = docs.where(learn & F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(label_column)).count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS), np.float32), np.zeros(1))
    share = F.element_at(F.create_map(*[F.lit(x) for label, n in sorted(counts.items()) for x in (label, min(1.0, per_language / n))]), F.col(label_column))
    drawn = F.pmod(F.xxhash64(F.col(id_column), F.lit("languages")), F.lit(2**30)) < share * 2**30
    rows = labelled.where(drawn).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")).collect()
    rows.sort(key=lambda r: (r["id"] is None, r["id"], r["text"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def detect_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text_column: str = "text", least_score: float = 0.35) -> DataFrame:
    """The language of each row's whole text.

    Columns: ``row`` (the columns in ``keep``), ``language``, ``score`` (its
    calibrated probability) and ``rejected``: the text has no letter, or no
    language is as likely as ``least_score``. A null text or one without a
    letter is ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], object)

    def start():
        def detect(texts: pa.Array) -> list[pa.Array]:
            language, score, has_letter = shared.value.predict(texts)
            language, score = np.where(has_letter, language, -1), np.where(has_letter, score, 0.0)
            return [pa.array(names[language], pa.string()), pa.array(score), pa.array(~has_letter | (score < least_score))]

        return detect

    return map_texts(docs, text_column, keep, start, "language string, score double, rejected boolean")
