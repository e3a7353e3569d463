"""SuperMinHash signatures of word-shingle sets, for whole batches at once.

Each element of a set is dealt one slot per level, in an order that is a random
permutation of all slots, and offers that slot the level plus a random
fraction. A slot keeps its smallest offer. As the slots of one element are
never drawn twice, a set's slots are filled more evenly than by independent
hash functions, so the share of equal slots varies less around the Jaccard
similarity. Once every slot of a set holds an offer of the current level or an
earlier one, later levels cannot lower any slot and the set is done.
"""

from __future__ import annotations

import numpy as np

from barkeep.llm.text import mix

SHINGLE_WORDS = 5

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _step(n: int) -> np.uint64:
    """A constant for step ``n``, so that every step hashes differently."""
    return np.uint64(n * _STEP % 2**64)


def shingle_sets(words: np.ndarray, firsts: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, sorted within the text, and each text's first one.

    A text of fewer words than a shingle has its whole word sequence as its only
    shingle; a text without words has none.
    """
    whole = np.zeros(len(words), np.uint64)
    for i in range(min(length, len(words))):
        whole[: len(words) - i] += mix(words[i:] + _step(i + 1))
    whole = mix(whole)
    sets = []
    for start, stop in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if stop - start >= length:
            sets.append(np.unique(whole[start : stop - length + 1]))
        elif stop > start:
            places = np.arange(1, stop - start + 1, dtype=np.uint64)
            sets.append(mix(mix(words[start:stop] + places * _step(1)).sum(keepdims=True) + np.uint64(stop - start)))
        else:
            sets.append(words[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else words[:0], ends


def super_min_hash(items: np.ndarray, firsts: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; a set without items has the largest value in every slot."""
    n = len(firsts) - 1
    signature = np.full((n, slots), ~np.uint64(0))
    flat = signature.reshape(-1)
    rows = np.repeat(np.arange(n), np.diff(firsts))
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(items), 1))
    for level in range(slots):
        if not len(items):
            break
        draw = mix(items + _step(level))
        pick = level + (((draw >> _HALF) * np.uint64(slots - level)) >> _HALF).astype(np.int64)
        each = np.arange(len(items))
        slot = order[each, pick]
        order[each, pick] = order[:, level]
        np.minimum.at(flat, rows * slots + slot, (np.uint64(level) << _HALF) | (draw & _LOW))
        open_sets = signature.max(axis=1) >> _HALF > level
        still = open_sets[rows]
        if not still.all():
            items, rows, order = items[still], rows[still], order[still]
    return signature


def band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One hashed value per band of a signature; equal bands have equal values."""
    bands = signature.shape[1] // rows_per_band
    cut = signature[:, : bands * rows_per_band].reshape(len(signature), bands, rows_per_band)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _step(1), cut.shape[:2])
    for i in range(rows_per_band):
        keys = mix(keys + cut[:, :, i])
    return keys
