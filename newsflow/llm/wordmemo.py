"""Per-word results over whole texts, with each distinct word worked out once per worker.

Words are told apart by a 64-bit hash in an open-addressing table in numpy, so a word met
before costs a few array steps instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from newsflow.llm.words import word_hashes


class WordMemo:
    """Numbers words, and calls ``learn(new words)`` so that the caller can keep a value for each number.

    At most ``limit`` words are remembered. Later ones get numbers for one call only:
    before the next, ``forget(n)`` tells the caller to drop the values from ``n`` on.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[int], None], limit: int = 3_000_000):
        self.learn, self.forget, self.limit = learn, forget, limit
        self.known = self.held = 0
        self._room(1 << 16)

    def _room(self, slots: int) -> None:
        self.keys, self.numbers = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word, and each text's first word (one more than texts)."""
        if self.held > self.known:
            self.forget(self.known)
            self.held = self.known
        hashes, starts, first = word_hashes(data, offsets)
        number = self._find(hashes)
        missing = np.flatnonzero(number < 0)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            begin = starts[missing[at]]
            end = np.append(starts, len(data))[missing[at] + 1]
            text = np.searchsorted(offsets, begin, side="right")
            end = np.minimum(end, offsets[text])
            raw = data.tobytes()
            self.learn([raw[b:e].rstrip() for b, e in zip(begin.tolist(), end.tolist())])
            number[missing] = self.known + back
            self.held = self.known + len(new)
            if self.held <= self.limit:
                self._add(new, np.arange(self.known, self.held, dtype=np.int32))
                self.known = self.held
        return number, first

    def _find(self, keys: np.ndarray) -> np.ndarray:
        mask = np.uint64(len(self.keys) - 1)
        slot = keys & mask
        found = self.numbers[slot].astype(np.int64)
        left = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while len(left):
            at = slot[left] = (slot[left] + np.uint64(1)) & mask
            found[left] = self.numbers[at]
            left = left[(found[left] >= 0) & (self.keys[at] != keys[left])]
        return found

    def _add(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        if 2 * (self.known + len(keys)) > len(self.keys):
            filled = self.numbers >= 0
            keys, numbers = np.append(self.keys[filled], keys), np.append(self.numbers[filled], numbers)
            self._room(1 << int(4 * len(keys)).bit_length())
        mask = np.uint64(len(self.keys) - 1)
        slot = keys & mask
        while len(keys):
            free = self.numbers[slot] < 0
            self.numbers[slot[free]] = numbers[free]
            settled = self.numbers[slot] == numbers
            self.keys[slot[settled]] = keys[settled]
            keys, numbers, slot = keys[~settled], numbers[~settled], (slot[~settled] + np.uint64(1)) & mask
