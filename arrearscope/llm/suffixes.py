"""Suffix order of a text by external induced sorting.

Sorting a few suffixes settles all others: the place of a suffix follows from
the one that starts a byte later. Suffix tuples travel through queues ordered by
first byte, which move to disk when they outgrow their share of memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Positions a queue holds in memory before it writes to disk, and reads back at once.
HELD = 16 << 20


class ByteQueue:
    """Priority queue of text positions by byte; equal bytes leave in order of arrival."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = [[] for _ in range(257)]
        self.files: dict[int, tuple] = {}
        self.held = 0

    def push(self, keys: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for key, part in zip(keys[np.r_[0, cuts]] if len(keys) else (), np.split(positions, cuts)):
            self.parts[key].append(part)
        self.held += len(positions)
        if self.held > HELD:
            self._spill()

    def _spill(self) -> None:
        for key, parts in enumerate(self.parts):
            if parts:
                file, start = self.files.get(key) or (tempfile.TemporaryFile(), 0)
                file.seek(0, 2)
                for part in parts:
                    file.write(part.tobytes())
                self.files[key] = file, start
                parts.clear()
        self.held = 0

    def pop(self, key: int) -> np.ndarray | None:
        """The next positions of `key`, oldest first, or None."""
        if key in self.files:
            file, start = self.files[key]
            file.seek(start)
            if data := file.read(4 * HELD):
                self.files[key] = file, start + len(data)
                return np.frombuffer(data, np.int32)
            file.close()
            del self.files[key]
        if not self.parts[key]:
            return None
        part, self.parts[key] = np.concatenate(self.parts[key]), []
        self.held -= len(part)
        return part


def packed_symbols(text: np.ndarray) -> np.ndarray:
    """Seven symbols from each position as one number that sorts like them."""
    symbols = np.r_[text, np.zeros(6, text.dtype)].astype(np.uint64)
    word = np.zeros(len(text), np.uint64)
    for k in range(7):
        word <<= np.uint64(9)
        word |= symbols[k:k + len(text)]
    return word


def _at(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return words[np.minimum(positions, len(words) - 1)]


def _ranked(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """`at` in order of the suffixes' first `depth` symbols.

    Ties of one level are ordered by the next seven symbols, recursively; only
    tied suffixes go deeper.
    """
    def refine(at: np.ndarray, group: np.ndarray, level: int) -> np.ndarray:
        word = _at(words, at + level)
        order = np.lexsort((word, group))
        word, group = word[order], group[order]
        new = np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])]
        tied = ~(new & np.r_[new[1:], True])
        if level + 7 < depth and tied.any():
            within = np.flatnonzero(tied)
            order[within] = order[within][refine(at[order[within]], np.cumsum(new)[within], level + 7)]
        return order

    return at[refine(at, np.zeros(len(at), np.int8), 0)] if len(at) else at


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions of `text` (symbols 0 to 256, the last one 0) in lexicographic order.

    `words` are its packed symbols. Suffixes equal in their first `depth` symbols
    may come in any order.
    """
    size = len(text)
    change = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    run_rises = np.r_[text[change[:-1] + 1] > text[change[:-1]], True]
    rises = np.repeat(run_rises, np.diff(change, prepend=-1))  # smaller than the next suffix
    rises[change[-2] + 1 if len(change) > 1 else 0:] = False  # only the end itself comes first of all
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]).astype(np.int32) + 1
    seeds = _ranked(words, seeds, depth)
    cuts = np.searchsorted(text[seeds], np.arange(258))

    def before(part: np.ndarray, rising: bool) -> np.ndarray:
        part = part[part > 0] - 1
        return part[rises[part] == rising].astype(np.int32)

    falling: list[np.ndarray] = []
    queue = ByteQueue()
    last = np.array([size - 1], np.int32)
    queue.push(text[last - 1][size < 2:], (last - 1)[size < 2:])
    for key in range(257):
        found = []
        while (part := queue.pop(key)) is not None:
            found.append(part)
            earlier = before(part, False)
            queue.push(text[earlier], earlier)
        falling.append(np.concatenate(found) if found else np.zeros(0, np.int32))
        earlier = before(seeds[cuts[key]:cuts[key + 1]], False)
        queue.push(text[earlier], earlier)

    out = np.empty(size, np.int32)
    end = size
    queue = ByteQueue()
    for key in range(256, -1, -1):
        while (part := queue.pop(key)) is not None:
            out[end - len(part):end] = part[::-1]
            end -= len(part)
            earlier = before(part, True)
            queue.push(text[earlier], earlier)
        part = falling[key][::-1]
        if key == 0:
            part = np.r_[part, last]
        out[end - len(part):end] = part[::-1]
        end -= len(part)
        earlier = before(part, True)
        queue.push(text[earlier], earlier)
    return out[end:]


def equal_windows(words: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Group number of each suffix in `order`; equal in the first `size` symbols, equal in number."""
    same = np.ones(len(order) - 1, bool)
    for level in [*range(0, size - 7, 7), size - 7]:
        left = np.flatnonzero(same)
        same[left] = _at(words, order[left] + level) == _at(words, order[left + 1] + level)
    return np.cumsum(np.r_[True, ~same]) - 1
