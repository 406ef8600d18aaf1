"""Token counts of a byte-level merge tokenizer, without making the tokens.

The tokenizer's merge table is applied to all new words of a batch at once: they
lie one after another in numpy arrays, each step merges every word's pair of
lowest rank wherever it stands, and what is left at the end is counted.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.byte_words import cut
from trayline.llm.merging import PairTable, Remembered, merge_all, portions

# The split pattern of byte-level vocabularies; white space is the Unicode property.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in such a vocabulary:
    itself if it is printable Latin-1, else the next code point from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file's library gives them."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]
                or model.get("ignore_merges") or model.get("dropout")
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            raise ValueError(f"{vocabulary_file}: only plain byte-level merge vocabularies are supported")
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = PairTable([(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges)])
        self.symbols = np.array([ids[c] for c in byte_characters()], np.int32)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = Remembered(self.count_pieces)

    def count_pieces(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece; a special token counts as one."""
        words: list[bytes] = []
        ends, extra = [], []
        for piece in pieces:
            parts, specials = [piece], 0
            if self.special and "<" in piece:
                parts = self.special.split(piece)
                specials = len(parts) - 1
            for part in parts:
                words += [w.encode() for w in WORDS.findall(part)]
            ends.append(len(words))
            extra.append(specials)
        total = np.zeros(len(words) + 1, np.int64)
        if words:
            symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
            _, left = merge_all(symbols, np.array([len(w) for w in words]), self.table)
            total[1:] = np.cumsum(left)
        return (np.diff(total[ends], prepend=0) + extra).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each whole text."""
        counts = []
        for part in portions(texts):
            split = [cut(t) for t in part]
            self.known.learn(split)
            counts += [sum(map(self.known.__getitem__, s)) for s in split]
        return counts


@functools.lru_cache(maxsize=2)
def _counter(vocabulary_file: str) -> TokenCounter:
    return TokenCounter(vocabulary_file)


def token_count_column(text: Column, vocabulary_file: str) -> Column:
    """Column with the number of tokens of ``text`` (null counts as empty)."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(vocabulary_file).count(texts.to_pylist()), pa.int64())

    return counted(F.coalesce(text, F.lit("")))


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Whole texts are counted, without begin, end or padding tokens; a special
    token's string inside a text is that token.  Null and empty texts have no
    tokens.  Repeated rows are kept, other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = documents.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                               token_count_column(F.col(text_column), vocabulary_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
