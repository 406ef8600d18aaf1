"""Benchmark passages inside documents, found also when they were edited.

A random walk turns a sequence of words into a longer one: each step copies the
current word and moves on or stays, as a hash of step and word decides.  Two
sequences a few edits apart fall into step again after each edit, so their walks
differ in few places (the CGK embedding of edit distance into Hamming distance).
Walks over item-sized windows, but for those with too few of the benchmark's word
pairs to be a copy, are compared in a few sampled places, repeated
with new walks until an edited copy is found with the wanted probability.  Every
hit is then verified by its exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.merging import portions
from trayline.llm.texts import text_bytes
from trayline.llm.toxicity import words_of

SIMILARITY = 0.8
SAMPLED = 3  # places of a walk that make a key
RECALL = 0.99
# Share of a walk's places in which an item at the edge of the similarity differs.  Copies
# vary: 0.4 is the mean where all edits are deletions, but the hard ones decide the recall.
DIFFERING = 0.62
# Words of an item from which walks begin: a copy may lack the first ones.
HEADS = 3
# Window lengths: close together, so that a window is hardly shorter than its items.
WINDOWS = (*range(8, 64, 4), *range(64, 128, 8), *range(128, 513, 32))
# Items searched for in one pass; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
# Places in the table of random bits that decide whether a walk moves on.
MOVES = 1 << 18
STARTS = 2048  # windows whose walks are taken together

FOUND = "array<struct<item_id: long, first_word: int, last_word: int, edits: int>>"


def repetitions(recall: float = RECALL) -> int:
    """Walks needed to find an item with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - DIFFERING) ** SAMPLED))


def edit_distance_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a stretch of ``words``, and the
    stretch's end."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        changed = row + 1
        np.minimum(changed[1:], row[:-1] + (words != word), out=changed[1:])
        row = np.minimum.accumulate(changed - places) + places
    end = int(np.argmin(row))
    return int(row[end]), end


@dataclass
class _Group:
    """Items searched with one window length; ``keys`` are sorted, one set per walk."""

    window: int
    pairs: int  # word pairs that the window of a near copy shares with the group's items, at least
    keys: list[tuple[np.ndarray, np.ndarray]]


class BenchmarkIndex:
    """Finds the items of a benchmark in arrays of words."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float = SIMILARITY, seed: int = 7):
        self.similarity = similarity
        split = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.item_ids = [item_id for item_id, _ in split]
        self.items = [np.array([self.vocabulary[w] for w in words], np.int32) for _, words in split]
        random = np.random.default_rng(seed)
        by_window: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            window = max((w for w in WINDOWS if w <= len(item)), default=len(item))
            by_window.setdefault(window, []).append(i)
        walks = repetitions()
        self.reach = 2 * max(by_window, default=1)  # steps of the longest walk
        # Whether a walk moves on: a bit by step and word, which are hashed to a row, and by walk.
        self.moves = random.integers(0, 256, (MOVES, -(-walks // 8)), np.uint8)
        self.rows = random.integers(0, MOVES, self.reach)
        # A walk stays within the shortest copy: what follows it is not the item's.
        shortest = {w: min(w, *(len(self.items[m]) - self._allowed(m) for m in members)) for w, members in by_window.items()}
        self.places = {w: np.sort(random.integers(0, 2 * n, (walks, SAMPLED)), axis=1) for w, n in shortest.items()}
        # Word pairs of the items, by a hash: others may slip in, none is missed.  Each group has a bit.
        self.pairs = np.zeros(1 << (16 * sum(map(len, self.items)) + 1).bit_length(), np.uint64)
        self.groups = []
        for group, (window, members) in enumerate(by_window.items()):
            for m in members:
                self.pairs[self._pair_slots(self.items[m])] |= np.uint64(1 << group)
            text = np.concatenate([np.append(self.items[m], np.zeros(self.reach, np.int32)) for m in members])
            sizes = [len(self.items[m]) + self.reach for m in members]
            heads = [min(HEADS, 1 + self._allowed(m)) for m in members]
            starts = np.concatenate([a + np.arange(n) for a, n in zip(np.cumsum([0, *sizes[:-1]]), heads)])
            owners = np.repeat(members, heads)
            keys = []
            for found in self._keys(text, starts, window):
                order = np.argsort(found, kind="stable")
                keys.append((found[order], owners[order]))
            # An edit breaks two pairs at most, and all edits may lie in the window.
            edits = max(self._allowed(m) for m in members)
            self.groups.append(_Group(window, max(1 if window > 1 else 0, window - 1 - 2 * edits), keys))

    def _allowed(self, item: int) -> int:
        """Edits up to which a stretch of text is a copy of the item."""
        return int(len(self.items[item]) * (1 - self.similarity) + 1e-9)

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (words[:-1].astype(np.int64) * 1_000_003 + words[1:]) * 0x9E3779B1 >> 7 & len(self.pairs) - 1

    def _keys(self, text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
        """Per walk the sampled places from each of the ``starts``, as one number each.

        The walks come in the order of their last sampled place, the farthest first."""
        order = np.argsort(-self.places[window][:, -1], kind="stable")
        places = self.places[window][order]
        byte, bit = (order >> 3)[:, None], (order & 7).astype(np.uint8)[:, None]
        moves, width = self.moves.ravel(), self.moves.shape[1]
        at = np.tile(starts, (len(places), 1))
        keys = np.zeros_like(at)
        for step in range(places[0, -1] + 1):
            on = np.count_nonzero(places[:, -1] >= step)  # the others have all their places
            at = at[:on]
            word = text.take(at)
            for own in np.nonzero(places == step)[0].tolist():
                keys[own] = keys[own] * 1_000_003 + word[own]
            slot = (word * 40_503 + self.rows[step] & MOVES - 1) * width + byte[:on]
            at += moves.take(slot) >> bit[:on] & 1
        return keys

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """Per text the items it holds, with the words where they lie and the edits."""
        results: list[list[dict]] = []
        gap = np.zeros(self.reach, np.int32)
        look_up = self.vocabulary.get
        for part in portions(texts):
            documents = [np.fromiter(map(look_up, words, repeat(0)), np.int32, len(words))
                         for words in map(words_of, part)]
            text = np.concatenate([a for d in documents for a in (d, gap)])
            bounds = np.cumsum([0, *(len(d) + len(gap) for d in documents)])
            starts, items = self._candidates(text)
            owners = np.searchsorted(bounds, starts, side="right") - 1
            order = np.lexsort((starts, items, owners))
            starts, items, owners = starts[order], items[order], owners[order]
            found: list[list[dict]] = [[] for _ in part]
            changes = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(items, prepend=-1) != 0))
            for a, b in pairwise([*changes.tolist(), len(starts)]):
                document = int(owners[a])
                found[document] += self._verified(documents[document], int(items[a]),
                                                  (starts[a:b] - bounds[document]).tolist())
            results += found
        return results

    def _candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a copy may begin, and of which item; each such pair once."""
        hits = [np.empty(0, np.int64)]
        shared = self.pairs[self._pair_slots(text)] * ((text[:-1] > 0) & (text[1:] > 0))
        for bit, group in enumerate(self.groups):
            before = np.concatenate([[0], np.cumsum(shared & np.uint64(1 << bit) > 0, dtype=np.int32)])
            inside = before[group.window - 1:] - before[:len(before) - group.window + 1]
            starts = np.flatnonzero(inside >= group.pairs)
            starts = starts[(text[starts] > 0) & (starts + self.reach <= len(text))]
            for part in np.split(starts, range(STARTS, len(starts), STARTS)):
                for own, (keys, members) in zip(self._keys(text, part, group.window), group.keys):
                    first = np.searchsorted(keys, own)
                    found = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == own)
                    first, sizes = first[found], np.searchsorted(keys, own[found], side="right") - first[found]
                    same = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    hits.append(members[same] * len(text) + part[np.repeat(found, sizes)])
        items, starts = np.divmod(np.unique(np.concatenate(hits)), len(text))
        return starts, items

    def _verified(self, words: np.ndarray, item: int, starts: list[int]) -> Iterator[dict]:
        """The copies of one item near the candidate starts; each stretch is tested once."""
        size, allowed = len(self.items[item]), self._allowed(item)
        tested = -1
        for start in starts:
            if start <= tested:
                continue
            low = max(0, start - allowed)
            near = words[low:start + size + 2 * allowed]
            tested = start + allowed
            if np.count_nonzero(np.isin(self.items[item], near, kind="table")) < size - allowed:
                continue  # more words are missing than edits are allowed
            edits, end = edit_distance_within(self.items[item], near)
            if edits <= allowed:
                tested = low + end
                yield {"item_id": self.item_ids[item], "first_word": max(low, low + end - size),
                       "last_word": low + end - 1, "edits": edits}


def passages_column(text: str, index: BenchmarkIndex) -> Column:
    """Array column with the benchmark passages of a text."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()),
                               ("edits", pa.int32())]))

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts.to_pylist()), kind)

    return found(text_bytes(text))


def indexes(benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> list[BenchmarkIndex]:
    """Indexes over all items (``item_id``, ``text``), each of a bounded number of items."""
    items = benchmark.select(F.col("item_id").cast("long"), text_bytes("text").alias("text")).distinct()
    passes = max(1, math.ceil(items.count() / items_per_pass))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return [BenchmarkIndex([(r.item_id, bytes(r.text)) for r in items.where(part == i).orderBy("item_id", "text").collect()])
            for i in range(passes)]


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per benchmark passage in a document: the document's id, ``item_id``,
    ``first_word`` and ``last_word`` (counted from zero) and ``edits``.

    Words are compared without case and punctuation.  A passage counts if at
    most a fifth of the item's words were edited.  Null and empty texts and
    items hold nothing; repeated rows are all reported.  Other columns are not
    read.
    """
    results = None
    for index in indexes(benchmark):
        found = documents.select(F.col(id_column), F.explode(passages_column(text_column, index)).alias("p")).select(
            id_column, "p.*")
        results = found if results is None else results.union(found)
    return results


def without_benchmark(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns, that hold no benchmark passage."""
    for index in indexes(benchmark):
        documents = documents.where(F.size(passages_column(text_column, index)) == 0)
    return documents
