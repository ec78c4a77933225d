"""Exact counters for n-grams of numbered words: counting quotient filters.

The numbers of an n-gram's words are packed into two halves and permuted by a
few invertible steps that mix all bits.  The highest bits of the result, the
quotient, then spread evenly whatever the n-grams are, and the rest, the
remainder, is kept whole, so every n-gram can be read back.  A filter holds its
entries by quotient: which quotient each belongs to takes two bits an entry,
and a counter takes one bit unless it exceeds 1.  Filters are sorted, and those
of many shards merge by sorting what they hold together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Packing:
    """N-grams of ``size`` (2 to 4) numbers below 2 ** ``bits`` (at most 32)."""

    size: int
    bits: int

    @property
    def widths(self) -> tuple[int, int]:
        """Bits of the two halves."""
        return self.size // 2 * self.bits, (self.size - self.size // 2) * self.bits

    def pack(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = []
        for part in (numbers[: self.size // 2], numbers[self.size // 2 :]):
            half = np.zeros(len(part[0]), np.uint64)
            for column in part:
                half = half << np.uint64(self.bits) | column.astype(np.uint64)
            halves.append(half)
        return self._mix(*halves, _STEPS)

    def unpack(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        numbers, mask = [], np.uint64((1 << self.bits) - 1)
        left, right = self._mix(left, right, _STEPS[::-1])
        for half, n in ((left, self.size // 2), (right, self.size - self.size // 2)):
            numbers += [half >> np.uint64(self.bits * (n - 1 - i)) & mask for i in range(n)]
        return numbers

    def _mix(self, left: np.ndarray, right: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Change each half by a hash of the other, in turn; the same steps taken
        backwards undo it."""
        for step in steps:
            to_left = _STEPS.index(step) % 2 == 0
            source, width = (right, self.widths[0]) if to_left else (left, self.widths[1])
            hashed = (source + np.uint64(1)) * np.uint64(step)
            hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(step)
            hashed >>= np.uint64(64 - width)
            left, right = (left ^ hashed, right) if to_left else (left, right ^ hashed)
        return left, right


def summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None, packing: Packing) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct entries with the sums of their counts (1 each by default)."""
    low = packing.widths[1]
    if sum(packing.widths) <= 64:  # one number holds both halves
        key = left << np.uint64(low) | right
        if counts is None:
            key, counts = np.unique(key, return_counts=True)
        else:
            order = np.argsort(key)
            key, counts = _sums(counts[order], key[order])
        return key >> np.uint64(low), key & np.uint64((1 << low) - 1), counts
    order = np.lexsort((right, left))
    counts, left, right = (np.ones(len(left), np.int64) if counts is None else counts[order]), left[order], right[order]
    left, right, counts = _sums(counts, left, right)
    return left, right, counts


def _sums(counts: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    if not len(counts):
        return *keys, counts
    new = np.ones(len(counts), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return *(k[starts] for k in keys), np.add.reduceat(counts, starts)


def _trim(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits, in whole bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-width // 8)]).tobytes()


def _widen(data: bytes, width: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, : -(-width // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-width // 8))
    return wide.view("<u8").ravel().astype(np.uint64)


def write_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, packing: Packing, skipped: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """Quotient bits, quotients, remainders (two halves) and counters of sorted
    distinct entries.  Their highest ``skipped`` bits are all alike and left out."""
    width = packing.widths[0] - skipped
    quotient_bits = min(width, max(len(left).bit_length() - 1, 0))
    quotient = (left & np.uint64((1 << width) - 1)) >> np.uint64(width - quotient_bits)
    # For each quotient a one for every entry, then a zero.
    runs = np.zeros(len(left) + (1 << quotient_bits), bool)
    runs[np.arange(len(left)) + quotient.astype(np.int64)] = True
    more = counts > 1
    counters = np.packbits(more).tobytes() + counts[more].astype("<u8").tobytes()
    return quotient_bits, np.packbits(runs).tobytes(), _trim(left, width - quotient_bits), _trim(right, packing.widths[1]), counters


def read_filter(n: int, part: int, packing: Packing, skipped: int, quotient_bits: int, runs: bytes, left_rest: bytes, right: bytes,
                counters: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` entries that ``write_filter`` wrote; ``part`` gives the bits left out."""
    width = packing.widths[0] - skipped
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8), count=n + (1 << quotient_bits)))
    quotient = (ones - np.arange(n)).astype(np.uint64) | np.uint64(part << quotient_bits)
    rest_bits = width - quotient_bits
    rest = _widen(left_rest, rest_bits, n) & np.uint64((1 << rest_bits) - 1)
    left = quotient << np.uint64(rest_bits) | rest if rest_bits < 64 else rest
    counts = np.ones(n, np.int64)
    flags = -(-n // 8)
    counts[np.unpackbits(np.frombuffer(counters[:flags], np.uint8), count=n).astype(bool)] = np.frombuffer(counters[flags:], "<u8")
    return left, _widen(right, packing.widths[1], n), counts
