"""Counts of 64-bit keys gathered inside tasks, and fast lookup of key tables that fit in memory."""

from __future__ import annotations

import numpy as np


class KeyCounts:
    """Adds up counts per key with bounded memory; ``drain`` hands over what has gathered."""

    def __init__(self, most: int = 2_000_000):
        self._most = most
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, keys: np.ndarray) -> None:
        part = np.unique(keys, return_counts=True)
        self._parts.append(part)
        self._held += len(part[0])
        if self._held > self._most:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([k for k, _ in self._parts])
        counts = np.concatenate([c for _, c in self._parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self._parts = [(keys[first], np.add.reduceat(counts, first))]
        self._held = len(first)

    @property
    def full(self) -> bool:
        return self._held > self._most

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._held:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._merge()
        out, self._parts, self._held = self._parts[0], [], 0
        return out


class KeyTable:
    """Finds the row number of 64-bit keys by hashing; the keys must be distinct."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(3 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._rows = np.full(1 << bits, -1, np.int32)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._factors: list[np.uint64] = []
        left = np.arange(len(keys), dtype=np.int32)
        rng = np.random.default_rng(11)
        while len(left):
            self._factors.append(np.uint64(int(rng.integers(2**62, 2**63)) * 2 + 1))
            slots = (keys[left] * self._factors[-1]) >> self._shift
            free = np.flatnonzero(self._rows[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._rows[slots[placed]], self._keys[slots[placed]] = left[placed], keys[left[placed]]
            left = np.delete(left, placed)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row number of each wanted key, or -1."""
        found = np.full(len(wanted), -1, np.int32)
        pending = None
        for factor in self._factors:
            keys = wanted if pending is None else wanted[pending]
            slots = (keys * factor) >> self._shift
            rows = self._rows[slots]
            same = self._keys[slots] == keys
            rows_found = np.where(same, rows, -1)
            if pending is None:
                found = rows_found
                pending = np.flatnonzero(~same & (rows >= 0))
            else:
                found[pending] = rows_found
                pending = pending[~same & (rows >= 0)]
            if not len(pending):
                break
        return found
