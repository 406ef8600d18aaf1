"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority bit of its shingles'
hashes.  Documents whose fingerprints differ in at most ``max_distance`` bits
are linked, and linked documents form groups.

Candidate pairs come from the pigeonring principle.  The fingerprint is cut
into ``max_distance + 1`` segments on a ring.  If two fingerprints differ in at
most ``max_distance`` bits, then some segment starts a chain in which the first
``n`` segments together differ in at most ``n - 1`` bits, for every ``n``.  So
the first segment is equal, and of the second at least one half is equal: those
bits are the join key.  The budget of the first three segments is tested next,
and the full distance last.  All tests are part of the join condition, so only
real links leave the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.components import connected_components
from trayline.llm.texts import saved, text_bytes

BITS = 64
HASH_SEED = 42
# Hashes turned into bits at once: bounds the memory a very long text takes.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if count > 1 else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        block = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int):
    """Column with the fingerprint of ``text`` (null counts as empty)."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return fingerprints(text_bytes(text))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_masks(max_distance: int) -> list[tuple[int, int]]:
    """``(key mask, three-segment mask)`` of every way to start a chain."""
    segments = max_distance + 1
    edges = [BITS * i // segments for i in range(segments + 1)]

    def mask(start: int, end: int) -> int:
        return (1 << end) - (1 << start)

    masks = []
    for i in range(segments):
        j, k = (i + 1) % segments, (i + 2) % segments
        middle = (edges[j] + edges[j + 1]) // 2
        first = mask(edges[i], edges[i + 1])
        chain = first | mask(edges[j], edges[j + 1]) | mask(edges[k], edges[k + 1])
        for half in (mask(edges[j], middle), mask(middle, edges[j + 1])):
            masks.append((_signed(first | half), _signed(chain)))
    return masks


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one row per distinct value in column ``fingerprint``.
    A pair may be listed more than once.
    """
    if max_distance < 1:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = ring_masks(max_distance)
    keys = F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(key)).alias("bits"))
                     for i, (key, _) in enumerate(masks)))
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    chain = F.element_at(F.array(*(F.lit(c) for _, c in masks)), F.col("l.start") + 1)
    near = ((F.col("l.start") == F.col("r.start")) & (F.col("l.bits") == F.col("r.bits"))
            & (F.col("l.fingerprint") < F.col("r.fingerprint"))
            & (F.bit_count(differing.bitwiseAND(chain)) <= 2)
            & (F.bit_count(differing) <= max_distance))
    return left.join(right, near).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def _grouped(documents: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's ``id``, ``content`` (a hash of its text), ``fingerprint``, its
    group's smallest fingerprint ``component`` and smallest id ``component_id``."""
    marked = saved(documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content"),
                                    fingerprint_column(text_column, shingle_words).alias("fingerprint")),
                   "fingerprints")
    groups = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = linked_fingerprints(groups.select("fingerprint"), max_distance)
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = groups.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").drop("first_id"), "fingerprint")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group, its own
    included.  Equal fingerprints are one node, so a group of copies never
    becomes pairs.  Null and empty texts have fingerprint zero and are linked
    like any others; a text shorter than a shingle counts as one shingle.
    Repeated rows are kept.  A null id is ignored when the smallest id is
    sought and gets its group's id.  Other columns are not read.
    """
    found = _grouped(documents, id_column, text_column, shingle_words, max_distance)
    return found.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest id stays.

    All columns are kept.  Of several texts with the smallest id, the one with
    the smallest hash stays, of its repeated rows any one.  A document without
    an id stays only if its whole group has none.
    """
    found = _grouped(documents, id_column, text_column, shingle_words, max_distance)
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "content")).alias("first")
    kept = found.groupBy("component").agg(first).select("first.id", "first.content")
    # Hidden columns of the join get names that no table would use.
    marked = documents.withColumn("__content", F.xxhash64(text_column))
    same = marked[id_column].eqNullSafe(kept["id"]) & (marked["__content"] == kept["content"])
    return marked.join(kept, same, "leftsemi").dropDuplicates([id_column, "__content"]).drop("__content")
