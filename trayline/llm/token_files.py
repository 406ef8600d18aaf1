"""Token files in which every token can be read on its own.

The ids of a run of documents form a block of directly addressable codes.  Each
id is cut into bytes.  Level 0 holds the lowest byte of all ids and a bitmap
that says which ids go on; level 1 holds the next byte of only those, and so
on.  A directory with the number of set bits before every 64th id leads from a
level to the next, so one token is found with a few look-ups, whatever the size
of the block.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.llm.byte_words import cut
from trayline.llm.merging import RememberedIds, picked, portions
from trayline.llm.raw_files import read_files, write_parts
from trayline.llm.texts import saved
from trayline.session import new_work_dir

MAGIC = b"DACT"
HEADER = struct.Struct("<4sIQQ")  # magic, levels, documents, tokens
EVERY = 64  # ids per entry of the rank directory
BLOCK_TOKENS = 1 << 21
BLOCKS_PER_FILE = 16  # a reader holds a whole file
NO_ID = -(1 << 63)
PORTION = 1_000_000  # characters cut into words at once


def encode_block(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    """A block: header, document ids and end positions, then the levels."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        longer = rest > 0xFF
        bits = np.packbits(longer, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % 8, np.uint8))
        ranks = np.cumsum(np.bitwise_count(bits.view(np.uint64)), dtype=np.uint64)
        directory = np.concatenate([np.zeros(1, np.uint64), ranks])
        levels += [struct.pack("<Q", len(rest)), directory.tobytes(), bits.tobytes(), rest.astype(np.uint8).tobytes()]
        rest = rest[longer] >> 8
    documents = np.array([NO_ID if d is None else d for d in doc_ids], np.int64)
    return b"".join([HEADER.pack(MAGIC, len(levels) // 4, len(doc_ids), len(ids)), documents.tobytes(),
                     np.cumsum(sizes, dtype=np.uint64).tobytes(), *levels])


class Block:
    """A view of one block inside a file's bytes."""

    def __init__(self, data: bytes, at: int = 0):
        magic, levels, documents, self.tokens = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token block")
        at += HEADER.size

        def take(kind: type, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.doc_ids = take(np.int64, documents)
        self.ends = take(np.uint64, documents).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            size = int(take(np.uint64, 1)[0])
            words = -(-size // EVERY)
            self.levels.append((take(np.uint64, words + 1), take(np.uint64, words), take(np.uint8, size)))
        self.end = at

    def token(self, i: int) -> int:
        """The ``i``-th token of the block, read without decoding any other."""
        value = 0
        for level, (directory, bits, low) in enumerate(self.levels):
            value |= int(low[i]) << 8 * level
            word, bit = int(bits[i // EVERY]), i % EVERY
            if not word >> bit & 1:
                break
            i = int(directory[i // EVERY]) + (word & (1 << bit) - 1).bit_count()
        return value

    def all_tokens(self) -> np.ndarray:
        """Every token of the block as unsigned 32-bit integers."""
        higher = np.zeros(0, np.uint32)
        for _, bits, low in reversed(self.levels):
            longer = np.unpackbits(bits.view(np.uint8), count=len(low), bitorder="little").view(bool)
            ids = low.astype(np.uint32)
            ids[longer] |= higher << 8
            higher = ids
        return higher


def blocks(data: bytes) -> Iterator[Block]:
    """The blocks of one file; a line break ends each."""
    at = 0
    while at < len(data):
        yield (block := Block(data, at))
        at = block.end + 1


class TokenIds:
    """Ids of whole texts from the tokenizers library, each distinct word asked once."""

    def __init__(self, vocabulary_file: str):
        self.library = tokenizers.Tokenizer.from_file(vocabulary_file)
        special = self.library.get_added_tokens_decoder()
        if not special:
            raise ValueError(f"{vocabulary_file}: a special token is needed")
        self.mark, self.mark_text = min((i, token.content) for i, token in special.items())
        # In such a vocabulary a character of a token stands for one byte, but special tokens are plain text.
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max(max(vocabulary.values()), *special) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for i, token in special.items():
            self.n_bytes[i] = len(token.content.encode())
        self.known = RememberedIds(self._look_up)

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each encoded as one text, and how many each word has.

        A blank or line break parts a word from the one before it.  Words without
        one, or with white space at the end, are parted by a special token."""
        joined = np.array([w[:1] in (" ", "\n") and not w[-1].isspace() for w in words], bool)
        plain, plain_sizes = self._in_a_row([*compress(words, joined)])
        marked, marked_sizes = self._marked([*compress(words, ~joined)])
        ends = np.cumsum([0, *plain_sizes, *marked_sizes])
        rows = np.where(joined, np.cumsum(joined), len(plain_sizes) + np.cumsum(~joined)) - 1
        ids, ends = picked(np.concatenate([plain, marked]), ends, rows)
        return ids, np.diff(ends)

    def _in_a_row(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that stand one behind the other; the tokens' bytes tell where each ends."""
        ids = self._ids("".join(words))
        stops = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        after = np.cumsum(self.n_bytes[ids])
        ends = np.searchsorted(after, stops)
        if len(words) and (after[-1] != stops[-1] or (after[ends] != stops).any()):
            return self._marked(words)  # a token reaches over two words
        return ids, np.diff(ends, prepend=-1)

    def _marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with a special token between them, at which the library parts a text."""
        if any(self.mark_text in w for w in words):
            ids = [self._ids(w) for w in words]
            return np.concatenate(ids), np.array([*map(len, ids)])
        ids = self._ids("".join(w + self.mark_text for w in words))
        marks = ids == self.mark
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for part in portions(texts, PORTION):
            ids, ends = self.known.of_texts([cut(t) for t in part])
            yield from (ids[a:b].tobytes() for a, b in pairwise(ends.tolist()))


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary_file: str) -> TokenIds:
    return TokenIds(vocabulary_file)


def write_token_files(documents: DataFrame, path: str, vocabulary_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text", block_tokens: int = BLOCK_TOKENS,
                      blocks_per_file: int = BLOCKS_PER_FILE) -> None:
    """Write the tokens of all documents to files in ascending order of their ids.

    A block ends with the document that brings it to ``block_tokens``.

    Every document ends with ``end_id``; a null or empty text has only that.
    Documents without an id come first, rows that share an id are ordered by
    their text's hash.  An empty table gives files without blocks.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    end = np.array([end_id], np.uint32).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary_file)
        doc_ids, sizes, held = [], [], bytearray()

        def block() -> pa.RecordBatch:
            data = encode_block(doc_ids, sizes, np.frombuffer(held, np.uint32))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["part"])

        for batch in batches:
            # One text after another: a batch can hold far more than is encoded at once.
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4 + 1)
                held += ids
                held += end
                if len(held) >= 4 * block_tokens:
                    yield block()
                    doc_ids, sizes, held = [], [], bytearray()
            pa.default_memory_pool().release_unused()
        if held:
            yield block()

    write_parts(texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encoded, "part binary"), path,
                blocks_per_file)


def read_token_index(spark, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for block in blocks(content.as_buffer()):
                    ids = memoryview(block.all_tokens()).cast("B")
                    starts = np.append(0, block.ends[:-1])
                    sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), block.ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(starts), file)),
                         pa.array(block.doc_ids, mask=block.doc_ids == NO_ID), pa.array(starts + before),
                         pa.array(block.ends - starts), pa.array(sums, pa.int64())],
                        names=["file", "doc_id", "start_in_file", "n_tokens", "ids_crc32"])
                    before += block.tokens

    rows = saved(read_files(spark, path).mapInArrow(
        listed, "file long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"), "token-index")
    # One row per file: small enough for a single ordered window.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_to_files(documents: DataFrame, vocabulary_file: str, end_id: int = 0) -> DataFrame:
    """Write ``documents`` to new token files on shared storage and list what they hold."""
    path = new_work_dir(documents.sparkSession, "tokens")
    write_token_files(documents, path, vocabulary_file, end_id)
    return read_token_index(documents.sparkSession, path)
