"""Drawing documents that resemble a target text collection.

Every run of one to ``max_words`` words is a feature, hashed into a bucket by
its CRC-32.  A bucket's gain says how much more often the target uses it than
the corpus.  A document's weight is the mean gain of its features; with a random
Gumbel score added, the highest sums are a sample without replacement in which a
document's chances follow its weight (importance resampling).

A text is scanned once.  While its words, one blank apart, pass by, the running
CRC is kept before and after each.  The CRC of any run of words follows from two
of those values: the earlier one is shifted over the run's bytes, which is a
linear map over GF(2), and cancels out of the later one.
"""

from __future__ import annotations

import functools
import math
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.merging import portions
from trayline.llm.texts import saved, text_bytes
from trayline.operators.ranking import number_rows

# ASCII letters in lower case, digits and all bytes beyond ASCII; the rest are separators.
WORD_BYTES = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))
SEPARATOR = crc32(b" ")


@functools.lru_cache(maxsize=64)
def _shift_tables(doublings: int) -> np.ndarray:
    """For each byte of a CRC, what it becomes when 2 ** ``doublings`` bytes follow."""
    values = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    if not doublings:
        behind = crc32(b"\0")
        return np.array([[crc32(b"\0", int(v)) ^ behind for v in row] for row in values], np.uint32)
    half = _shift_tables(doublings - 1)
    return _through(half, _through(half, values))


def _through(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255]) ^ (tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of a text with ``sizes`` more bytes."""
    crcs = crcs.copy()
    for doublings in range(int(sizes.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(sizes >> doublings & 1)
        crcs[chosen] = _through(_shift_tables(doublings), crcs[chosen])
    return crcs


def feature_crcs(texts: list[bytes], max_words: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Number of words of each text; and for every length of run, from one word
    on, the CRCs of all runs inside a text and the texts that they belong to."""
    split = [t.translate(WORD_BYTES).split() for t in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for part in split for word in part]
    # The texts of a batch are scanned as one: only runs inside a text are used.
    running = accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0)
    after = np.fromiter(running, np.uint32, len(words) + 1)
    before = shifted(after[:-1], np.ones(len(words), np.int64)) ^ np.uint32(SEPARATOR)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    crcs, owners = [], []
    for more in range(max_words):
        first = np.flatnonzero(owner[:len(owner) - more] == owner[more:])
        last = first + more
        length = ends[last] - ends[first] + sizes[first]
        crcs.append(after[last + 1] ^ shifted(before[first], length))
        owners.append(owner[first])
    return counts, crcs, owners


def features_column(text: str, max_words: int, buckets: int) -> Column:
    """Struct column: ``n_words`` and the ``buckets`` of all features of a text."""
    @F.arrow_udf("n_words long, buckets array<int>")
    def found(texts: pa.Array) -> pa.Array:
        words, sizes, values = [], [], []
        for part in portions(texts.to_pylist()):
            counts, crcs, owners = feature_crcs(part, max_words)
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            words.append(counts)
            sizes.append(np.bincount(owner, minlength=len(part)))
            values.append((np.concatenate(crcs)[order] % np.uint32(buckets)).astype(np.int32))
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        held = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *values]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *words])), held],
                                          names=["n_words", "buckets"])

    return found(text_bytes(text))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of a bucket's share in the target to that in the
    corpus, rounded down; every bucket counts once more than it was seen."""
    in_corpus, in_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gain(buckets: Column, gains: np.ndarray) -> Column:
    """Mean gain over an array of buckets, rounded down; 0 if it is empty."""
    @F.arrow_udf("long")
    def mean(rows: pa.Array) -> pa.Array:
        held = gains[rows.flatten().to_numpy(zero_copy_only=False)]
        sums = np.append(0, np.cumsum(held))
        sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        return pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))

    return mean(buckets)


def gumbel(id_column: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel value drawn by the hash of seed and id, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                      max_words: int = 1, buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` needs only ``text_column``.  ``rank`` counts the drawn documents
    from 1 by falling score: ``percent`` per cent of those with at least
    ``min_words`` words; it is null for all others.  Ties go to the smaller id.

    Null and empty texts have no features and weight 0.  Repeated rows are
    kept and may both be drawn; a null id counts as an empty text in the draw and
    loses ties to no one.  Without a target all weights follow the rarity of a
    document's words.  Other columns are not read.
    """
    def features(table: DataFrame, *columns: Column) -> DataFrame:
        return table.select(*columns, features_column(text_column, max_words, buckets).alias("f")).select(
            *(["id"] if columns else []), "f.*")

    found = saved(features(documents, F.col(id_column).alias("id")), "text-features")
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(features(target), buckets))
    weighed = found.select("id", (F.col("n_words") >= min_words).alias("eligible"),
                           F.size("buckets").cast("long").alias("n_features"), mean_gain(F.col("buckets"), gains).alias("weight"))
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel("id", seed)), "importance-scores")
    drawn = percent * scored.where("eligible").count() // 100
    ranked = number_rows(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")], "rank")
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def drawn_documents(documents: DataFrame, sample: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents, all columns, whose id was drawn in ``sample``."""
    return documents.join(sample.where("rank IS NOT NULL").select(id_column).distinct(), id_column, "left_semi")
