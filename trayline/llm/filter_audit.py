"""What each filter of a cleaning chain removes, in every order of the filters.

The documents' files are taken in as a stream of micro-batches.  A document's
failures are a bit mask, and only counts per part of the corpus, mask and label
are kept, from which the effect of any order of the filters follows.

One filter compares documents with each other: a text fails it if a smaller id
has the same text.  So the smallest id of every text is kept as state.  When a
later batch brings a smaller one, the mask that the earlier holder was counted
under is taken back and counted anew.  Each batch writes its own part of state
and counters, so a batch that is repeated after a failure replaces what it wrote,
and new files cost no second look at old texts.
"""

from __future__ import annotations

import math
from hashlib import blake2b
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.llm.texts import text_bytes
from trayline.session import new_work_dir
from trayline.streaming.by_key import read_stream

# Too short, too few different words, too many capitals, markup characters, a repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
MARKUP = b"#$%&*|"

STATE = "key binary, id long, part string, mask int, good boolean, toxic boolean, n long, batch int"
COUNTERS = "part string, mask int, good boolean, toxic boolean, n long, batch int"
COUNTED = ["part", "mask", "good", "toxic"]


def own_failures(text: bytes) -> int:
    """Mask of the filters that look at one text alone."""
    words = text.split()
    size = len(text)
    capitals = size - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * characters) << 2
            | (len(text.translate(None, MARKUP)) < size) << 3)


def judged_column(text: str) -> Column:
    """Struct column: a ``key`` that only equal texts share, and the ``mask`` of their own failures."""
    @F.arrow_udf("key binary, mask int")
    def judged(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.StructArray.from_arrays([
            pa.array([blake2b(t, digest_size=16).digest() for t in rows], pa.binary()),
            pa.array(map(own_failures, rows), pa.int32())], names=["key", "mask"])

    return judged(text_bytes(text))


class AuditState:
    """State and counters below ``path``, each batch in its own part."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("firsts", STATE), ("counters", COUNTERS)):  # an empty part, so that the first batch finds a table
            none = spark.createDataFrame([], schema).drop("batch")
            none.write.mode("ignore").parquet(f"{path}/{name}/batch=-1")

    def read(self, name: str, schema: str) -> DataFrame:
        """All parts of ``firsts`` or ``counters``."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def replace(self, rows: DataFrame, name: str, batch: int) -> DataFrame:
        """Write one batch's part and read it back."""
        part = f"{self.path}/{name}/batch={batch}"
        rows.write.mode("overwrite").parquet(part)
        return self.spark.read.schema(rows.schema).parquet(part)

    def take_in(self, documents: DataFrame, labels: DataFrame, batch: int) -> None:
        """Count ``documents`` (``id``, ``part``, ``text``) and renew the smallest ids."""
        known = labels.groupBy(F.col("doc_id").alias("id")).agg(
            F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        judged = self.replace(documents.select("id", "part", judged_column("text").alias("j")).select("id", "part", "j.*"),
                              "judged", batch)
        rows = self.replace(judged.join(known, "id", "left").select(
            "key", "id", "part", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))), "labelled", batch)

        # The smallest id of each text in this batch against the one known so far.
        lowest = rows.where("id IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"))
        before = self.read("firsts", STATE).where(F.col("batch") < batch)
        earlier = before.join(lowest.withColumnRenamed("id", "new_id"), "key")
        held = earlier.groupBy("key").agg(F.min("id").alias("held_id"))
        first = lowest.join(held, "key", "left").where("held_id IS NULL OR id <= held_id").select("key", "id")
        firsts = self.replace(rows.join(first, ["key", "id"]).groupBy("key", "id", *COUNTED).agg(
            F.count("*").alias("n")), "firsts", batch)
        outdone = earlier.join(held, "key").where("id = held_id AND new_id < id")

        # Every text counts as repeated, but for the holders of its smallest id.
        failing = F.when(F.col("id").isNull(), F.col("mask")).otherwise(F.col("mask").bitwiseOR(F.lit(REPEATED)))
        counted = rows.groupBy(failing.alias("mask"), "part", "good", "toxic").agg(F.count("*").alias("n"))
        for holders, sign in ((firsts, 1), (outdone, -1)):
            moved = F.explode(F.array(F.struct(F.col("mask"), (sign * F.col("n")).alias("n")),
                                      F.struct(F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask"), (-sign * F.col("n")).alias("n"))))
            counted = counted.unionByName(holders.select("part", "good", "toxic", moved.alias("m")).select(
                "part", "good", "toxic", "m.*"))
        self.replace(counted.groupBy(*COUNTED).agg(F.sum("n").alias("n")), "counters", batch)


def count_failures(spark: SparkSession, source: str, labels: DataFrame, out_dir: str, batches: int = 4,
                   part_column: str = "source") -> DataFrame:
    """Take in the files of ``source`` that ``out_dir`` does not know yet, in about
    ``batches`` steps, and return ``part``, ``mask``, ``good``, ``toxic`` and their count ``n``.

    ``source`` is a Parquet table with ``doc_id``, ``text`` and ``part_column``.
    Null texts are empty, null parts the empty string.  Rows that repeat an id
    and its text are each counted and don't fail each other; a row without an id is
    never a repeated text.  Of repeated labels the larger counts.
    """
    table = spark.read.parquet(source)
    schema = T.StructType([table.schema[c] for c in ("doc_id", "text", part_column)])
    files = math.ceil(len(table.inputFiles()) / batches)
    state = AuditState(spark, out_dir)

    def take_in(batch: DataFrame, number: int) -> None:
        state.take_in(batch.select(F.col("doc_id").cast("long").alias("id"), "text",
                                   F.coalesce(part_column, F.lit("")).alias("part")), labels, number)

    (read_stream(spark, source, schema, max(1, files)).writeStream.foreachBatch(take_in)
     .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return state.read("counters", COUNTERS).groupBy(*COUNTED).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_effects(failures: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from the counts of ``count_failures``.

    ``kept`` and ``removed`` count the documents after and at this step,
    ``redundant`` those that fail its filter but were removed earlier,
    ``unique_fails`` those that fail nothing else, ``good_lost`` and ``toxic_lost``
    the labelled ones removed here, and ``shapley`` what its filter removes at any
    step, summed over all orders.
    """
    steps = [("".join(order), i + 1, 1 << FILTERS.index(own), sum(1 << FILTERS.index(f) for f in order[:i]))
             for order in permutations(FILTERS) for i, own in enumerate(order)]
    orders = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    # What a step does depends only on its filter and on the set of those before it.
    situations = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier"))
                           for own, earlier in sorted({s[2:] for s in steps})))
    seen = failures.select("*", F.explode(situations).alias("s")).select(*COUNTED, "n", "s.*")
    mask, own, earlier = F.col("mask"), F.col("own"), F.col("earlier")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(earlier) != 0
    # In so many orders is a filter the first of those that a document fails.
    first_in = F.lit(math.factorial(len(FILTERS))) / F.bit_count(mask)

    def counted(condition: Column, n: Column = F.col("n")) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    effects = seen.groupBy("part", "own", "earlier").agg(
        counted(~fails & ~gone).alias("kept"), counted(fails & ~gone).alias("removed"), counted(fails & gone).alias("redundant"),
        counted(mask == own).alias("unique_fails"), counted(fails & ~gone & F.col("good")).alias("good_lost"),
        counted(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        counted(fails, F.col("n") * first_in.cast("long")).alias("shapley"))
    return effects.join(F.broadcast(orders), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(spark: SparkSession, source: str, labels: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The effects of all filters in all orders on the documents of ``source``."""
    return filter_effects(count_failures(spark, source, labels, out_dir or new_work_dir(spark, "filter-audit")))
