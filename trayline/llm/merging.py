"""Pair merging for many short symbol sequences at once, held as numpy arrays.

Byte-level tokenizers build tokens by merging adjacent symbols in the order of a
priority.  Python loops over every word are slow, so the distinct words of a batch
are merged in lockstep: one array holds the symbols of all of them, another the
priority of each adjacent pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEVER = np.iinfo(np.int32).max
NO_ENTRY = np.iinfo(np.int64).max
# Bytes that a dictionary takes for an entry, besides key and value.
ENTRY = 64


class PairTable:
    """Priority (smaller merges first) and result of every pair that can merge."""

    def __init__(self, pairs: list[tuple[int, int, int, int]]):
        """``pairs``: left symbol, right symbol, priority, merged symbol."""
        left, right, priority, merged = (np.array(c, np.int64) for c in zip(*pairs))
        keys = left << 32 | right
        order = np.argsort(keys)
        # One entry that no pair equals keeps every search inside the arrays.
        self.keys = np.append(keys[order], NEVER << 32)
        self.priority = np.append(priority[order], NEVER).astype(np.int32)
        self.merged = np.append(merged[order], -1).astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Priority and merged symbol of each pair; ``NEVER`` where none merges.

        Negative symbols merge with nothing."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.searchsorted(self.keys[:-1], keys)
        found = self.keys[at] == keys
        return np.where(found, self.priority[at], NEVER), self.merged[at]


def merge_all(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge the best pair of every sequence, again and again, until none is left.

    ``symbols`` holds the sequences one after another, none of them empty.  In
    each step a sequence merges every occurrence of its best pair, the leftmost
    first where they overlap.  Returns the symbols that remain and the sequences'
    new lengths.  Sequences that are done leave the working arrays.
    """
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    lengths = lengths.copy()
    done: list[tuple[np.ndarray, np.ndarray]] = []
    priority, merged = np.full(len(symbols), NEVER, np.int32), np.full(len(symbols), -1, np.int32)

    def look_up(at: np.ndarray) -> None:
        inside = at + 1 < len(symbols)
        inside[inside] = sequence[at[inside]] == sequence[at[inside] + 1]
        priority[at[~inside]] = NEVER
        at = at[inside]
        priority[at], merged[at] = table.find(symbols[at], symbols[at + 1])

    look_up(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.diff(sequence, prepend=-1))
        best = np.minimum.reduceat(priority, starts)
        sizes = np.diff(starts, append=len(symbols))
        active = best != NEVER
        if not active.all():
            keep = np.repeat(active, sizes)
            done.append((sequence[~keep], symbols[~keep]))
            symbols, sequence, priority, merged = symbols[keep], sequence[keep], priority[keep], merged[keep]
            best, sizes = best[active], sizes[active]
            if not len(symbols):
                break
        at = np.flatnonzero(priority == np.repeat(best, sizes))
        # In a run of overlapping pairs every second one merges.
        opens = np.diff(at, prepend=-2) != 1
        offset = np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
        at = at[offset % 2 == 0]
        symbols[at] = merged[at]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        np.subtract.at(lengths, sequence[at], 1)
        symbols, sequence, priority, merged = symbols[stays], sequence[stays], priority[stays], merged[stays]
        at = at - np.arange(len(at))  # each merge before it removed one symbol
        look_up(np.concatenate([at, np.maximum(at - 1, 0)]))
    owner = np.concatenate([s for s, _ in done]) if done else np.empty(0, np.int64)
    left = np.concatenate([s for _, s in done]) if done else symbols
    return left[np.argsort(owner, kind="stable")], lengths


class Agendas:
    """Priority queues of many sequences: binary heaps that lie one after another in an array.

    A call pops from or pushes to the queues of many sequences at once."""

    def __init__(self, sequence: np.ndarray, entries: np.ndarray, room: np.ndarray):
        """``entries`` of the queues, which belong to the ``sequence`` numbers beside them.

        No queue ever holds more than its ``room``."""
        space = 2 * room + 2  # the children of the last entry are looked at
        self.base = np.cumsum(space) - space
        self.size = np.bincount(sequence, minlength=len(room))
        self.heap = np.full(space.sum(), NO_ENTRY)
        self.heap[self.base] = -1  # above the root, smaller than any entry
        order = np.lexsort((entries, sequence))
        first = np.cumsum(self.size) - self.size
        sequence = sequence[order]
        # In order, entries are a heap.
        self.heap[self.base[sequence] + 1 + np.arange(len(order)) - first[sequence]] = entries[order]

    def pop(self, of: np.ndarray) -> np.ndarray:
        """Take the smallest entry of each of these queues, none of them empty."""
        base, size = self.base[of], self.size[of]
        best, moved = self.heap[base + 1], self.heap[base + size]
        self.heap[base + size] = NO_ENTRY
        self.size[of] = size - 1
        moved[size == 1] = NO_ENTRY
        at = np.ones_like(base)
        while len(at):
            child = base + 2 * at
            left, right = self.heap[child], self.heap[child + 1]
            smaller = np.minimum(left, right)
            self.heap[base + at] = np.minimum(smaller, moved)
            down = np.flatnonzero(smaller < moved)
            at, base, moved = (2 * at + (right < left))[down], base[down], moved[down]
        return best

    def push(self, to: np.ndarray, entries: np.ndarray) -> None:
        """Add one entry to each of these queues."""
        self.size[to] += 1
        base, at = self.base[to], self.size[to]
        while len(at):
            above = self.heap[base + at // 2]
            self.heap[base + at] = np.maximum(above, entries)
            up = np.flatnonzero(above > entries)
            at, base, entries = at[up] // 2, base[up], entries[up]


def merge_by_agendas(symbols: np.ndarray, lengths: np.ndarray, table: PairTable,
                     few: int = 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the best pair of every sequence, of equals the leftmost, until none is left.

    ``symbols`` holds the sequences one after another.  Each has an agenda of its
    adjacent pairs by priority and place; a merged pair's new neighbours join it.
    Returns the symbols that remain, the sequences' new lengths, and which sequences
    are unfinished: at most ``few``, for which steps in common do not pay.
    """
    # A symbol that merges with nothing stands before each sequence and at the end.
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.arange(len(symbols)) + sequence + 1
    size = len(symbols) + len(lengths) + 1
    row = np.full(size, -1, np.int32)
    row[inside] = symbols
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    entry, merged = np.full(size, NO_ENTRY), np.full(size, -1, np.int32)

    def look_up(at: np.ndarray) -> np.ndarray:
        priority, merged[at] = table.find(row[at], row[after[at]])
        entry[at] = found = np.where(priority == NEVER, NO_ENTRY, priority.astype(np.int64) << 32 | at)
        return found

    mergeable = look_up(inside) != NO_ENTRY
    agendas = Agendas(sequence[mergeable], entry[inside[mergeable]], 2 * lengths)
    active = np.flatnonzero(agendas.size)
    while len(active) > few:
        best = agendas.pop(active)
        start = best & 0xFFFFFFFF
        valid = entry[start] == best  # else one of its symbols has been merged since
        start, owner = start[valid], active[valid]
        middle = after[start]
        end = after[middle]
        after[start], before[end] = end, start
        row[start], row[middle], entry[middle] = merged[start], NEVER, NO_ENTRY
        for at in (start, before[start]):
            found = look_up(at)
            new = found != NO_ENTRY
            agendas.push(owner[new], found[new])
        active = active[agendas.size[active] > 0]
    stays = row[inside] != NEVER
    return row[inside[stays]], np.bincount(sequence[stays], minlength=len(lengths)), active


class Remembered(dict):
    """A worker's results per word; those missing are computed, ``at_once`` in one call.

    Once words and results take ``limit`` bytes, those not needed at that moment are
    forgotten: the frequent words stay."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 64 << 20, at_once: int = 10_000):
        super().__init__()
        self.compute, self.limit, self.at_once, self.held = compute, limit, at_once, 0

    def learn(self, words: Iterable[list[str]]) -> None:
        """Have the results of all these words at hand."""
        wanted = set().union(*words)
        if self.held > self.limit:
            needed = {w: self[w] for w in wanted.intersection(self)}
            self.clear()
            self.held = 0
            self._add(needed)
        new = list(wanted.difference(self))
        for part in (new[i:i + self.at_once] for i in range(0, len(new), self.at_once)):
            self._add(dict(zip(part, self.compute(part))))

    def _add(self, results: dict) -> None:
        self.update(results)
        self.held += ENTRY * len(results) + sum(map(getsizeof, results)) + sum(map(getsizeof, results.values()))


def picked(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words in these ``rows``, one after another, and where each word begins and ends.

    ``ends`` says the same of the ``ids`` given."""
    starts = ends[rows]
    sizes = ends[rows + 1] - starts
    found = np.append(0, np.cumsum(sizes))
    return ids[np.repeat(starts - found[:-1], sizes) + np.arange(found[-1])], found


class RememberedIds:
    """A worker's token ids per word, held in arrays; those missing are computed, ``at_once`` in one call.

    Arrays take about 30 bytes a word, a fifth of what a dictionary takes, and find all
    words of a portion of texts in one step.  Once they hold ``limit`` bytes, the words
    not needed at that moment are forgotten: the frequent words stay."""

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 32 << 20,
                 at_once: int = 10_000):
        """``compute`` gives the ids of all its words, one after another, and how many each word has."""
        self.compute, self.limit, self.at_once = compute, limit, at_once
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    @property
    def held(self) -> int:
        return self.words.nbytes + self.ids.nbytes + self.ends.nbytes

    def of_texts(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as their words, one after another, and where each text begins and ends."""
        coded = pa.array(chain.from_iterable(texts), pa.string()).dictionary_encode()
        rows = self._rows(coded.dictionary)[coded.indices.to_numpy()]
        ids, ends = picked(self.ids, self.ends, rows)
        return ids, ends[list(accumulate(map(len, texts), initial=0))]

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Where these distinct words stand, after adding those that are missing."""
        rows = np.full(len(words), -1)
        # Searching the few words for the many known ones takes a small table only.
        place = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        known = np.flatnonzero(place >= 0)
        if self.held > self.limit:
            self.words, (self.ids, self.ends) = self.words.take(pa.array(known)), picked(self.ids, self.ends, known)
            place, known = place[known], np.arange(len(known))
        rows[place[known]] = known
        missing = np.flatnonzero(rows < 0)
        new = words.take(pa.array(missing))
        rows[missing] = len(self.words) + np.arange(len(new))
        for at in range(0, len(new), self.at_once):
            part = new.slice(at, self.at_once)
            ids, sizes = self.compute(part.to_numpy(zero_copy_only=False).tolist())
            self.words = pa.concat_arrays([self.words, part])
            self.ids = np.concatenate([self.ids, ids], dtype=np.uint32, casting="unsafe")
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        return rows


def portions(texts: Iterable, size: int = 2_000_000) -> Iterator[list]:
    """Consecutive parts of ``texts`` of about ``size`` characters, which bounds
    what a worker holds as single words; a longer text stands alone."""
    part, held = [], 0
    for text in texts:
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part
