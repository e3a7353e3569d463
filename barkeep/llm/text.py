"""Words of whole texts as numpy arrays, straight from Arrow's buffers.

Texts stay UTF-8 bytes. Letters A-Z are folded to lower case, and a word is a
maximal run of the bytes that a 256-entry table allows, so multi-byte
characters are never split. A word is represented by a 64-bit hash; two
different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy step works on, so that a task's memory does
#: not depend on how many rows Spark puts in an Arrow batch.
STEP_BYTES = 1_000_000

#: Upper-case A-Z to lower case; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: 1 for every byte but blanks and the control characters tab to carriage return.
NOT_BLANK = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))

#: 1 for letters and digits of ASCII, and for every byte of a character beyond ASCII.
LETTER_OR_DIGIT = bytes(b > 127 or chr(b).isalnum() for b in range(256))

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(2 * max(n, STEP_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def steps(batch: pa.RecordBatch, column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``step_bytes`` of text each; a longer text is a slice of its own.

    The column has the texts, or their sizes in bytes.
    """
    sizes = batch.column(column)
    lengths = pc.fill_null(sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + step_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins, with one more entry for the end.

    A null text counts as empty. Binary values do as well as texts.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``utf8``, lower-cased and with a blank after every text, so that no word crosses from one text into the next."""
    data, offsets = utf8(column)
    offsets = offsets + np.arange(len(offsets))
    texts = pc.fill_null(column, "").cast(pa.large_string())
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    joined = pc.binary_join(whole, pa.scalar(" ", pa.large_string()))[0].as_buffer() if len(data) else b" " * len(texts)
    return np.frombuffer(bytes(joined).translate(LOWER) + b" ", np.uint8)[: offsets[-1]], offsets


def word_spans(data: np.ndarray, allowed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of texts that ``spaced`` has laid out."""
    inside = np.frombuffer(b"\0" + data.tobytes().translate(allowed), np.uint8)
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[0::2], turns[1::2]


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of any spans of ``data``, from one running sum over it."""
    total = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power("up", len(data))
    np.cumsum(terms, out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``."""
    return prefix_hashes(data)(starts, ends)


def hashed_words(column: pa.Array, allowed: bytes = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in a row, and each text's first word, with one more entry for the end."""
    data, offsets = spaced(column)
    starts, ends = word_spans(data, allowed)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """For each item, the number of the text it belongs to, given each text's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
