"""Encoding to and decoding from the pieces of a SentencePiece merge vocabulary.

No piece of such a vocabulary has a word mark after another character, and few
have punctuation after a letter, so a text falls into segments that never merge
with each other.  Each worker remembers the words that it has encoded.  An agenda
holds a segment's adjacent symbol pairs by their scores; the best pair (of equals
the leftmost) is taken from it and merged, and the pairs with its neighbours join
the agenda.  The agendas of many segments advance together.  All segments of new
words are checked against the sentencepiece library.
"""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from trayline.llm.byte_words import cut
from trayline.llm.merging import PairTable, RememberedIds, merge_by_agendas, portions

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MERGE_MODEL = 2
WORD = re.compile(r"\w")

ENCODED = "ids array<int>, decoded string"
TEXTS_AT_ONCE = 250
REMEMBERED_BYTES = 32 << 20  # per worker


class PieceEncoder:
    """Merges the symbols of a text in the order of their pieces' scores."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        kinds = {piece.type for piece in model.pieces}
        if (model.trainer_spec.model_type != MERGE_MODEL or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}
                or BYTE not in kinds or rules.precompiled_charsmap or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{model_file}: only merge vocabularies with byte pieces, a leading word mark "
                             "and unchanged text are supported")
        self.bytes = [0] * 256
        for i, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                self.bytes[int(piece.piece[3:-1], 16)] = i
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(MARK in p.lstrip(MARK) or "\n" in p[:-1] + p[1:] or not set(p) <= self.ids.keys() for p in self.ids):
            raise ValueError(f"{model_file}: pieces join words or lines, or have characters without a piece")
        order = {score: i for i, score in enumerate(sorted({-p.score for p in model.pieces}))}
        self.priority = {p: order[-model.pieces[i].score] for p, i in self.ids.items()}
        splits = ((p[:i], p[i:], p) for p in self.ids for i in range(1, len(p)))
        self.pairs = PairTable([(self.ids[a], self.ids[b], self.priority[p], self.ids[p])
                                for a, b, p in splits if a in self.ids and b in self.ids])
        # Characters without a piece have negative numbers, which merge with nothing.
        self.symbols = -1 - np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.segments = re.compile(self._segments())
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known = RememberedIds(self._look_up, REMEMBERED_BYTES)

    def _segments(self) -> str:
        """Pattern of the segments: word marks, punctuation and a word, each optional.

        A word ends where punctuation follows, except after the few characters
        that some piece joins with punctuation behind them (such as ``_``).
        """
        joined = {a for piece in self.ids for a, b in zip(piece, piece[1:])
                  if WORD.match(a) and not WORD.match(b)}
        joined = re.escape("".join(sorted(joined | {"_"})))
        letter, other = f"[^\\W{joined}]", f"(?:[^\\w{MARK}\\n]|[{joined}])"
        return f"\\n|{MARK}*{other}*(?:{letter}+|[{joined}]{other}*)*"

    def checked(self, segments: list[str]) -> list[bytes]:
        """Piece ids (32-bit integers) of each segment, as the library gives them behind a line break.

        A line break merges with nothing, so a segment's ids are the same there
        as anywhere.  Should the library ever disagree, an error names the segment.
        """
        start = len(self.library.encode("\n"))
        expected = self.library.encode(["\n" + s for s in segments], num_threads=1)
        ids = self.merge_many(segments)
        for segment, own, right in zip(segments, ids, expected):
            if own != right[start:]:
                raise ValueError(f"segment {segment!r} was merged to {own}, the library gives {right[start:]}")
        data = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        ends = [0, *accumulate(4 * len(i) for i in ids)]
        return [data[a:b] for a, b in pairwise(ends)]

    def merge_many(self, segments: list[str]) -> list[list[int]]:
        """Piece ids of each segment: all agendas advance together, the last few one by one."""
        codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        left, sizes, unfinished = merge_by_agendas(self.symbols[codes], np.array([*map(len, segments)]), self.pairs)
        flat, ends = left.tolist(), np.cumsum(sizes).tolist()
        ids = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.unique(np.repeat(np.arange(len(sizes)), sizes)[left < 0]).tolist():
            ids[i] = [*chain.from_iterable([n] if n >= 0 else [self.bytes[b] for b in chr(-1 - n).encode()] for n in ids[i])]
        for i in unfinished.tolist():
            ids[i] = self.merge(segments[i])
        return ids

    def merge(self, segment: str) -> list[int]:
        """Piece ids of one segment.

        A symbol is known by where it starts: ``ends`` says where it ends (0 once it
        was merged into the one before), ``starts`` leads back from its last character.
        """
        score, size = self.priority.get, len(segment)
        ends, starts = list(range(1, size + 1)), list(range(size))
        agenda = [(p, i, i + 2) for i in range(size - 1) if (p := score(segment[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, start, end = heappop(agenda)
            middle = ends[start]
            if not middle or middle == size or ends[middle] != end:
                continue  # one of its symbols has been merged since
            ends[start], ends[middle], starts[end - 1] = end, 0, start
            if end < size and (p := score(segment[start:ends[end]])) is not None:
                heappush(agenda, (p, start, ends[end]))
            if start and (p := score(segment[starts[start - 1]:end])) is not None:
                heappush(agenda, (p, starts[start - 1], end))
        ids, at = [], 0
        while at < size:
            piece = segment[at:ends[at]]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
            at = ends[at]
        return ids

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Piece ids of all words and their number per word; equal segments are merged once."""
        split = [self.segments.findall(w.replace(" ", MARK)) for w in words]
        segments = [*set().union(*split)]
        ids = dict(zip(segments, self.checked(segments)))
        found = [b"".join(map(ids.__getitem__, s)) for s in split]
        return np.frombuffer(b"".join(found), np.int32), [len(i) // 4 for i in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts, without begin and end ids."""
        found = []
        for part in portions(texts):
            # To the library, a blank and a word mark are the same.
            ids, ends = self.known.of_texts([cut(" " + t.replace(MARK, " ")) if t else [] for t in part])
            found += [ids[a:b].view(np.int32) for a, b in pairwise(ends.tolist())]
        return found


@functools.lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encoded_column(text: Column, model_file: str) -> Column:
    """Struct column: the text's piece ``ids`` and the text ``decoded`` from them."""
    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model_file)
        for texts in batches:
            # A batch leaves in small parts: whole, its texts, ids and decoded texts would take several times its size.
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = encoder.encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist())
                decoded = pa.array([encoder.library.decode(i.tolist()) for i in ids], pa.string())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.StructArray.from_arrays([values, decoded], names=["ids", "decoded"])

    return encode(F.coalesce(text, F.lit("")))


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` and ``decoded``.

    A null or empty text has no ids and decodes to the empty text.  Texts are
    encoded whole, repeated rows are kept, and other columns are not read.
    """
    return documents.select(F.col(id_column), encoded_column(F.col(text_column), model_file).alias("code")).select(
        id_column, "code.*")
