"""Remove long passages that occur more than once in a corpus.

A string of ``length`` bytes is a repeat if the same string also starts
anywhere else. Comparing all strings of a corpus is split up by anchors: the
anchor of a string is the shorter run of bytes inside it with the smallest
hash. Equal strings have equal anchors at the same place, so only the
surroundings of recurring anchors need a closer look, and most of those are
simply the same throughout. An anchor with very many surroundings is made longer
on both sides, in the end up to the whole string, so that no group of strings to
compare grows with the corpus.

What is left is compared by prefix-free parsing. Where a rolling hash of the
text hits a given value, a phrase ends and the next begins. Passages that recur
are made of the same phrases, so the dictionary of distinct phrases is much
smaller than the text. The sorted suffixes of the dictionary and those of the
parse, the sequence of phrases, together give the order of all suffixes of the
text, in which repeated strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import map_texts
from barkeep.llm.store import written
from barkeep.llm.suffixes import suffix_ranks
from barkeep.llm.text import prefix_hashes, steps, utf8

LENGTH = 400
ANCHOR = 96

#: Bytes of a trigger, and one in how many positions is one.
TRIGGER, TRIGGER_EVERY = 8, 32

#: The most surroundings of one anchor that are compared at once. Anchors with fewer share a group of about the second number.
ANCHOR_PIECES = 8000
GROUP_PIECES = 1500

#: Bytes of surroundings sorted at a time.
SORT_BYTES = 1_000_000

REMAINS = "n_bytes long, removed array<struct<start: int, end: int>>, kept binary"

_PLACE_BITS = np.uint64(28)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    padded = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The pieces of texts whose strings share an anchor.

    For each piece: the text, the place of its first string, the number of
    strings, how far behind that place the anchor is, a hash of the anchor and
    one of the piece and the anchor's place.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    span_hash = prefix_hashes(data)
    places = np.arange(len(data) - anchor + 1)
    hashes = span_hash(places, places + anchor)
    # Of equal hashes the last place wins, so the place is kept reversed in the low bits.
    backward = (len(data) - anchor - places).astype(np.uint64)
    smallest = sliding_min((hashes >> _PLACE_BITS << _PLACE_BITS) | backward, length - anchor + 1)
    anchors = len(data) - anchor - (smallest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    strings = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes - offsets[:-1], sizes)
    own = anchors[strings]
    begin = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])])[: len(own)])
    count = np.diff(np.append(begin, len(own)))
    start, text, own = strings[begin], text[begin], own[begin]
    piece = span_hash(start, start + count - 1 + length) + (own - start).astype(np.uint64)
    return text, start - offsets[text], count, own - start, hashes[own], piece


def repeated_strings(data: np.ndarray, firsts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which strings recur among the first ``counts`` of each text, for all texts in a row.

    Every text holds its last string in full. The result has one entry per
    string, text after text.
    """
    span_hash = prefix_hashes(data)
    ends = np.repeat(firsts[1:], np.diff(firsts))
    places = np.arange(len(data) - TRIGGER + 1)
    triggers = places[span_hash(places, places + TRIGGER) % np.uint64(TRIGGER_EVERY) == 0]
    triggers = triggers[triggers + TRIGGER < ends[triggers]]
    phrases = np.union1d(triggers, firsts[:-1])
    text = np.searchsorted(firsts, phrases, side="right") - 1
    last = np.append(text[1:] != text[:-1], True)
    stops = np.where(last, firsts[text + 1], np.append(phrases[1:], 0) + TRIGGER)
    # The dictionary: each distinct phrase once, its suffixes in order.
    _, first, word = np.unique(span_hash(phrases, stops), return_index=True, return_inverse=True)
    sizes = (stops - phrases)[first]
    begins = np.cumsum(sizes) - sizes
    letters = data[np.arange(int(sizes.sum())) + np.repeat(phrases[first] - begins, sizes)]
    word_ends = np.repeat(begins + sizes, sizes)
    packed = np.zeros(len(letters), np.int64)
    for i in range(7):
        inside = np.flatnonzero(np.arange(len(letters)) + i < word_ends)
        packed[inside] += (letters[inside + i].astype(np.int64) + 1) << (9 * (6 - i))
    in_dictionary = suffix_ranks(packed, word_ends, covered=7)
    # The parse: the sequence of phrases, its suffixes in order.
    parse = in_dictionary[begins[word]]
    parse_ends = np.searchsorted(text, text, side="right")
    in_parse = np.append(suffix_ranks(parse, parse_ends), -1)
    following = np.where(last, 0, in_parse[1:] + 1)
    # A suffix of the corpus is the rest of its phrase, then a suffix of the parse.
    strings = np.arange(int(counts.sum())) + np.repeat(firsts[:-1] - np.cumsum(counts) + counts, counts)
    phrase = np.searchsorted(phrases, strings, side="right") - 1
    rest = in_dictionary[begins[word[phrase]] + strings - phrases[phrase]]
    order = np.argsort(rest * (len(phrases) + 2) + following[phrase], kind="stable")
    own = span_hash(strings[order], strings[order] + length)
    same = own[1:] == own[:-1]
    repeated = np.zeros(len(strings), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _anchors(length: int, anchor: int):
    def start():
        def find(texts: pa.Array) -> list[pa.Array]:
            data, offsets = utf8(texts)
            text, place, strings, ahead, key, piece = anchored_pieces(data, offsets, length, anchor)
            columns = [pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), *(pa.array(values, pa.int32()) for values in (place, strings, ahead))]
            firsts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            return [pa.ListArray.from_arrays(firsts, pa.StructArray.from_arrays(columns, ["anchor", "piece", "start", "strings", "ahead"]))]

        return find

    return start


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        """Repeated strings of the pieces that occur once, as runs of neighbouring strings."""
        table = table.sort_by("anchor").combine_chunks()
        anchors, strings = table.column("anchor").to_numpy(), table.column("strings").to_numpy().astype(np.int64)
        keys = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        done = np.append(np.cumsum(strings + length - 1), 0)[keys - 1]
        # Pieces of one anchor stay together; several anchors share a sort.
        cuts = np.append(keys[np.flatnonzero(np.append(True, np.diff(done // SORT_BYTES) > 0))], table.num_rows).tolist()
        doc, place, once = (table.column(name).to_numpy() for name in ("doc", "start", "once"))
        found: list[list[np.ndarray]] = [[], [], []]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            data, firsts = utf8(table.column("bytes").slice(begin, end - begin).combine_chunks())
            counts = strings[begin:end]
            repeated = repeated_strings(data, firsts, counts, length)
            owner = np.repeat(np.arange(begin, end), counts)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            repeated &= once[owner]
            runs = np.flatnonzero(repeated & np.append(True, ~repeated[:-1] | (owner[1:] != owner[:-1])))
            stops = np.flatnonzero(repeated & np.append(~repeated[1:] | (owner[1:] != owner[:-1]), True))
            for column, values in zip(found, (doc[owner[runs]], place[owner[runs]] + offset[runs], stops - runs + 1), strict=True):
                column.append(values)
        doc, place, count = (np.concatenate(column) for column in found)
        return pa.table({"doc": pa.array(doc, pa.int64()), "start": pa.array(place, pa.int32()), "strings": pa.array(count, pa.int32())})

    return compare


def _surroundings(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Pieces with their ``bytes``."""
    fields = ("anchor", "start", "strings", "ahead", "once")
    places = pieces.groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("places"))
    content = F.col("text").cast("binary")
    cut = F.transform("places", lambda p: F.struct(*[p[c].alias(c) for c in fields], F.substring(content, p["start"] + 1, p["strings"] + (length - 1)).alias("bytes")))
    return texts.join(places, "doc").select("doc", F.inline(cut))


def _with_longer_anchors(surroundings: DataFrame, length: int, width: int) -> DataFrame:
    """Surroundings cut into pieces whose strings have more in common than their anchor.

    The strings of a piece begin at up to ``width`` neighbouring distances before
    the anchor, so they share all but ``width - 1`` bytes, which are the new
    anchor. Equal strings begin at the same distance and meet again.
    """
    nearest, farthest = F.floor((F.col("ahead") - F.col("strings") + 1) / width), F.floor(F.col("ahead") / width)
    rows = surroundings.select("*", F.explode(F.sequence(nearest.cast("int"), farthest.cast("int"))).alias("nth"))
    common = F.col("ahead") - F.col("nth") * width
    rows = rows.withColumn("common", common).withColumn("skipped", F.greatest(F.lit(0), F.col("common") - (width - 1)))
    strings = F.least(F.col("strings") - 1, F.col("common")) - F.col("skipped") + 1
    return rows.withColumn("strings", strings).select(
        "doc",
        F.xxhash64("nth", F.substring("bytes", F.col("common") + 1, F.lit(length - width + 1))).alias("anchor"),
        F.xxhash64(F.substring("bytes", F.col("skipped") + 1, F.col("strings") + (length - 1))).alias("piece"),
        (F.col("start") + F.col("skipped")).alias("start"),
        "strings",
        (F.col("ahead") - F.col("skipped")).alias("ahead"),
        "once",
    )


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                sizes, spans, kept = [], [], []
                for text, repeats in zip(part.column("text"), part.column("repeats"), strict=True):
                    content = text.as_buffer().to_pybytes()
                    covered = np.zeros(len(content) + 2, np.int64)
                    if repeats.is_valid:
                        start, strings = (repeats.values.field(name).to_numpy().astype(np.int64) for name in ("start", "strings"))
                        np.add.at(covered, start + 1, 1)
                        np.add.at(covered, start + strings + length, -1)
                    gone = np.cumsum(covered) > 0
                    begins, ends = np.flatnonzero(gone[1:] & ~gone[:-1]).tolist(), np.flatnonzero(gone[:-1] & ~gone[1:]).tolist()
                    sizes.append(len(content))
                    spans.append([{"start": a, "end": b} for a, b in zip(begins, ends, strict=True)])
                    kept.append(b"".join(content[a:b] for a, b in zip([0, *ends], [*begins, len(content)], strict=True)))
                kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()]
                arrays = [pa.array(column, kind) for column, kind in zip((sizes, spans, kept), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *arrays], names=["id", "n_bytes", "removed", "kept"])

    return remove


def long_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """What remains of each text without the bytes that repeated strings of ``length`` bytes cover.

    Columns: the id, ``n_bytes``, ``removed`` (maximal runs of removed bytes, as
    ``start`` and ``end``) and ``kept`` (the remaining bytes in a row; a cut can
    fall inside a character). Every string counts as it was in the input: all
    copies of a passage go. Strings lie within one text. Null texts are empty,
    rows that repeat an id are texts of their own, other columns are ignored.
    """
    # A row is known by its id and text; rows that share both have the same repeats.
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    pieces = map_texts(texts, "text", ("doc",), _anchors(length, anchor), "pieces array<struct<anchor: long, piece: long, start: int, strings: int, ahead: int>>")
    pieces = written(pieces.select("row.doc", F.inline("pieces")), "pieces").withColumn("once", F.lit(True))
    spans = []
    # Each round takes what the last one's anchors leave too crowded. With the whole string as anchor there are no other surroundings.
    for width in (max(1, (length - anchor) // 5), 1, None):
        # One occurrence of each piece stands for all; all values of ``first`` are from the same row.
        kinds = pieces.groupBy("anchor", "piece").agg(F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("doc", "start", "strings", "ahead", "once")])
        kinds = kinds.join(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("surroundings")), "anchor")
        kinds = written(kinds.where("times > 1 or surroundings > 1"), "kinds")
        spans.append(pieces.where("once").join(kinds.where("times > 1").select("anchor", "piece"), ["anchor", "piece"]).select("doc", "start", "strings"))

        unlike = kinds.where("surroundings > 1").withColumn("once", F.expr("once and times = 1"))
        crowded = F.col("surroundings") > ANCHOR_PIECES
        few, many = unlike.agg(F.count_if(~crowded), F.count_if(crowded)).first()
        bucket = F.pmod(F.xxhash64("anchor"), F.lit(max(1, ceil(few / GROUP_PIECES)))).alias("bucket")
        compared = _surroundings(texts, unlike.where(~crowded), length).groupBy(bucket)
        spans.append(compared.applyInArrow(_compare(length), "doc long, start int, strings int"))
        if not many or not width:
            break
        pieces = written(_with_longer_anchors(_surroundings(texts, unlike.where(crowded), length), length, width), "pieces")

    spans = reduce(DataFrame.union, spans).groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("repeats"))
    return texts.join(spans, "doc", "left").select("id", "text", "repeats").mapInArrow(_remove(length), f"id {docs.schema[id_column].dataType.simpleString()}, {REMAINS}").withColumnRenamed("id", id_column)
