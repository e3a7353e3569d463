"""One-bit codes of vectors, and certain bounds on inner products from them.

A vector is rotated at random, so that its length spreads evenly over all
components, and then described by the signs of the components, one bit each. The
alignment stored beside a code says how far the vector reaches along it. What is
left over gets the next code, and the length of the last remainder is stored too.

A query stays close to exact: its rotated components are rounded to a few bits,
one plane of bits for each. Its inner product with a code is then a matter of
counting the bits that a plane and the code share. Whatever codes and planes leave
out is bounded by the Cauchy-Schwarz inequality, so the bounds always hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CODES, PLANES = 4, 6

#: Room for rounding in floating point, as a share of the two lengths.
SLACK = 1e-9


def rotation(width: int) -> np.ndarray:
    """The same random rotation for every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis packed into 64-bit words, the last word filled up with zeros."""
    room = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    room[..., : bits.shape[-1]] = bits
    return np.packbits(room, axis=-1).view(np.uint64)


@dataclass
class Codes:
    """Codes of some vectors: ``bits`` by vector, code and word; ``aligned`` by vector and code; the length of each vector and of its last remainder."""

    bits: np.ndarray
    aligned: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    def __getitem__(self, rows: slice) -> Codes:
        return Codes(self.bits[rows], self.aligned[rows], self.length[rows], self.rest[rows])


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int = CODES) -> Codes:
    """Codes of the rows of ``vectors``."""
    rest = vectors @ turn
    length = np.linalg.norm(rest, axis=1)
    bits, aligned = [], []
    for _ in range(codes):
        signs = rest >= 0
        size = np.abs(rest).mean(axis=1)
        rest = rest - np.where(signs, size[:, None], -size[:, None])
        bits.append(_words(signs))
        aligned.append(size)
    return Codes(np.stack(bits, axis=1), np.stack(aligned, axis=1), length, np.linalg.norm(rest, axis=1))


class Queries:
    """Rows of ``vectors`` prepared for bounds against codes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray, planes: int = PLANES):
        turned = vectors @ turn
        self.width = turned.shape[1]
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**planes - 1), 1e-12)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([_words((steps >> i) & 1 == 1) for i in range(planes)], axis=1)
        rounded = self.low[:, None] + self.step[:, None] * steps
        self.total = rounded.sum(axis=1)
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(turned - rounded, axis=1) + SLACK * self.length

    def bounds(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of every coded vector (down) with every query (across)."""
        middle = np.zeros((len(codes.length), len(self.low)))
        for c in range(codes.bits.shape[1]):
            code = codes.bits[:, c]
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            shared = np.zeros(middle.shape, np.int32)
            for i in range(self.planes.shape[1]):
                for w in range(code.shape[1]):
                    shared += np.bitwise_count(code[:, w, None] & self.planes[None, :, i, w]).astype(np.int32) << i
            along = 2 * (self.low * ones[:, None] + self.step * shared) - self.total
            middle += codes.aligned[:, c, None] * along
        # The last remainder is at right angles to the last code, so only the rest of the query can add to it.
        across = np.sqrt(np.maximum(self.length**2 - along**2 / self.width, 0)) + SLACK * self.length
        room = codes.rest[:, None] * across + codes.length[:, None] * self.error
        return middle - room, middle + room
