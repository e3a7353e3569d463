"""Fingerprints that tell how much of one text another one holds, however different their lengths.

A fingerprint keeps the hash of every word shingle that falls into a fixed share
of the range of hashes. As the share is the same for all texts, whether a shingle
is kept does not depend on the text around it: the fingerprint of two texts
together is the union of theirs, and the part of a short text that a long one
holds can be read off directly. Fingerprints grow with the text, unlike those of a
fixed number of hashes, which compare badly between texts of unequal length.

Everything here is a column expression, so fingerprints are made wherever the text
is read, without any exchange of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barkeep.llm.exact_copies import BLANKS

SHINGLE_WORDS = 5

#: One in so many shingles is kept.
ONE_IN = 8

_HASHES = 2**32


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, one_in: int = ONE_IN, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The kept hashes of a text's shingles, ascending and each once.

    Case and blanks do not count. A text of fewer words than a shingle is one
    shingle. Where no hash falls below the share, the smallest one is kept, so
    only texts without words, null included, have an empty fingerprint.
    """
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS))

    def hashes(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda word, i: F.shiftrightunsigned(F.xxhash64(word, *[F.get(words, i + k) for k in range(1, shingle_words)]), 32))

    def kept(all_hashes: Column) -> Column:
        few = F.filter(all_hashes, lambda h: h < _HASHES // one_in)
        return _with(few, lambda found: F.when(F.size(found) > 0, F.array_sort(F.array_distinct(found))).otherwise(F.array(F.array_min(all_hashes))))

    words = F.split(plain, r"[\x20\x09-\x0D]+")
    return F.when(plain == "", F.array().cast("array<bigint>")).otherwise(_with(_with(words, hashes), kept))


def merge(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts together, from their fingerprints."""
    both = F.array_sort(F.array_union(a, b))

    def kept(hashes: Column) -> Column:
        few = F.filter(hashes, lambda h: h < _HASHES // one_in)
        return F.when(F.size(few) > 0, few).otherwise(F.slice(hashes, 1, 1))

    return _with(both, kept)


def containment(a: Column, b: Column) -> Column:
    """About which part of the text with the smaller fingerprint the other text holds, from 0 to 1.

    Two texts without words hold each other; a text without words shares nothing
    with any other text.
    """
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.greatest(smaller, F.lit(1))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
