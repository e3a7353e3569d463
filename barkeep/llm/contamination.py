"""Find passages of benchmark items in training texts.

An item's phrases are its windows of ``PHRASE_WORDS`` consecutive words, or the
whole item if it has fewer. Each task numbers the words that occur in phrases,
keeps the stretches of its texts in which every pair of neighbouring words also
occurs in some phrase (no phrase can lie anywhere else), builds an FM-index of
those stretches and searches all phrases in it at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import map_texts
from barkeep.llm.store import written
from barkeep.llm.suffixes import FmIndex
from barkeep.llm.text import LETTER_OR_DIGIT, hashed_words, mix, rows_of

PHRASE_WORDS = 13

#: Benchmark items, and bytes of them, that one pass over the texts searches for. More take more passes, so what a task and the driver hold stays bounded.
ITEMS_PER_PASS = 10_000
BYTES_PER_PASS = 4_000_000

RESULT = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"

_FILTER_BITS = 22


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


@dataclass
class Phrases:
    """Distinct phrases of some benchmark items, as numbers of their words from 1 on."""

    vocabulary: np.ndarray  # sorted hashes
    words: np.ndarray  # one row per phrase
    lengths: np.ndarray
    item_ids: np.ndarray  # as text
    items: np.ndarray  # of all phrases in a row
    first_item: np.ndarray  # of each phrase
    word_filter: np.ndarray
    pair_filter: np.ndarray

    @classmethod
    def of(cls, item_ids: list[str], texts: pa.Array, length: int) -> Phrases:
        hashes, firsts = hashed_words(texts, LETTER_OR_DIGIT)
        vocabulary = np.unique(hashes)
        numbers = np.searchsorted(vocabulary, hashes) + 1
        holders: dict[tuple[int, ...], list[int]] = {}
        for item, (start, stop) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
            words = numbers[start:stop].tolist()
            for i in range(max(1, len(words) - length + 1) if words else 0):
                holders.setdefault(tuple(words[i : i + length]), []).append(item)
        lengths = np.array([len(p) for p in holders], np.int64)
        table = np.zeros((len(holders), length), np.int32)
        for row, phrase in enumerate(holders):
            table[row, : len(phrase)] = phrase
        inside = rows_of(firsts)
        pairs = np.flatnonzero(inside[1:] == inside[:-1])
        word_filter, pair_filter = np.zeros(2**_FILTER_BITS, bool), np.zeros(2**_FILTER_BITS, bool)
        word_filter[_slots(vocabulary)] = True
        pair_filter[_slots(mix(hashes[pairs] + mix(hashes[pairs + 1])))] = True
        items = [i for held in holders.values() for i in held]
        first_item = np.cumsum([0, *map(len, holders.values())])
        return cls(vocabulary, table, lengths, np.array(item_ids, object), np.array(items, np.int64), first_item, word_filter, pair_filter)

    def stretches(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and numbers of the words that a phrase could cover, each stretch followed by a word that no phrase has."""
        known = np.flatnonzero(self.word_filter[_slots(hashes)])
        linked = np.zeros(len(hashes), bool)  # with the next word
        near = known[:-1][known[1:] == known[:-1] + 1]
        linked[near] = self.pair_filter[_slots(mix(hashes[near] + mix(hashes[near + 1])))]
        linked[firsts[1:-1][firsts[1:-1] > 0] - 1] = False
        breaks = known[~linked[known]] + 1
        begins = known[(known == 0) | ~linked[known - 1]]
        long = breaks - begins >= self.lengths.min(initial=1)
        begins, sizes = begins[long], (breaks - begins)[long]
        positions = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes + 1)])[:-1], sizes + 1) + np.arange(int((sizes + 1).sum()))
        last = np.cumsum(sizes + 1) - 1
        own = hashes[np.minimum(positions, len(hashes) - 1)]
        place = np.minimum(np.searchsorted(self.vocabulary, own), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[place] == own, place + 1, len(self.vocabulary) + 1)
        numbers[last] = len(self.vocabulary) + 1
        return positions, numbers


def _runs(covered: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of covered words, split where a text ends: starts, ends and the text of each."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[firsts] = True
    inside = np.concatenate([[False], covered, [False]])
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(firsts, starts, side="right") - 1


def _search(phrases: Phrases, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """Which words lie in an occurrence of a phrase, and each text's items with occurring phrases."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    found: list[list[str]] = [[] for _ in firsts[1:]]
    positions, numbers = phrases.stretches(hashes, firsts) if len(phrases.words) and len(hashes) else (hashes[:0], hashes[:0])
    if len(numbers):
        which, places = FmIndex(numbers).find(phrases.words, phrases.lengths)
        starts = positions[places]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + phrases.lengths[which], -1)
        texts = np.searchsorted(firsts, starts, side="right") - 1
        for text, phrase in np.unique(np.stack([texts, which], axis=1), axis=0).tolist():
            found[text] += phrases.items[phrases.first_item[phrase] : phrases.first_item[phrase + 1]].tolist()
    return np.cumsum(covered[:-1]) > 0, [[phrases.item_ids[i] for i in sorted(set(items))] for items in found]


def _overlaps(phrases: Broadcast):
    def start():
        def overlap(texts: pa.Array) -> list[pa.Array]:
            hashes, firsts = hashed_words(texts, LETTER_OR_DIGIT)
            covered, items = _search(phrases.value, hashes, firsts)
            starts, ends, text = _runs(covered, firsts)
            spans = pa.StructArray.from_arrays([pa.array(x - firsts[text], pa.int32()) for x in (starts, ends)], ["start", "end"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(firsts))), pa.int32())
            return [pa.array(np.diff(firsts), pa.int64()), pa.ListArray.from_arrays(offsets, spans), pa.array(items, pa.list_(pa.string()))]

        return overlap

    return start


def _merged(spans: Column) -> Column:
    """Overlapping and touching spans joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: int, end: int>>"), add)


def _phrase_sets(items: DataFrame, parts: int, length: int) -> Iterator[Phrases]:
    """The phrases of each part of the items, collected when their turn comes."""
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield Phrases.of([r["item"] or "" for r in rows], pa.array([r["text"] for r in rows], pa.string()), length)


def _in_passes(docs: DataFrame, text_column: str, keep: tuple[str, ...], phrase_sets: Iterator[Phrases]) -> DataFrame:
    """What ``map_texts`` gives for all phrases at once, found by one pass over the texts for each set of them."""
    context = docs.sparkSession.sparkContext
    row = F.struct(*[docs[c] for c in keep]).alias("row")
    docs = written(docs.select(row, F.monotonically_increasing_id().alias("place"), docs[text_column].alias("text")), "texts")
    results = []
    for phrases in phrase_sets:
        sent = context.broadcast(phrases)
        found = map_texts(docs, "text", ("place",), _overlaps(sent), RESULT)
        # The first pass gives every text's number of words, the others only what they find.
        found = found.where(F.size("items") > 0) if results else found
        results.append(written(found.select("row.place", "n_words", "spans", "items"), "overlaps"))
        sent.destroy()
    found = reduce(DataFrame.union, results).groupBy("place")
    found = found.agg(F.first("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return docs.select("row", "place").join(found, "place").drop("place")


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    phrase_words: int = PHRASE_WORDS,
    items_per_pass: int = ITEMS_PER_PASS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """For each row of ``docs``, the words that occurrences of benchmark phrases cover.

    Columns: ``row`` (the columns in ``keep``), ``n_words``, ``n_hit``,
    ``spans`` (maximal runs of hit words, as ``start`` and ``end`` counted in
    words), ``items`` (ids of the items, as sorted text) and ``contaminated``:
    at least one word in twenty is hit. Words are runs of letters, digits and
    characters beyond ASCII, compared without regard to the case of A-Z. Null
    texts have no words; items without words are never found; rows that repeat
    an id are marked each.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    n_items, n_bytes = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, ceil(n_items / items_per_pass), ceil(n_bytes / bytes_per_pass))
    phrase_sets = _phrase_sets(items, parts, phrase_words)
    if parts > 1:
        rows = _in_passes(docs, text_column, keep, phrase_sets)
    else:
        rows = map_texts(docs, text_column, keep, _overlaps(docs.sparkSession.sparkContext.broadcast(next(phrase_sets))), RESULT)
    rows = rows.withColumn("items", F.array_sort(F.array_distinct("items")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    rows = rows.withColumn("n_hit", n_hit)
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that benchmark passages make up a twentieth or more of."""
    return benchmark_overlap(docs, benchmark, docs.columns, text_column).where("not contaminated").select("row.*")
