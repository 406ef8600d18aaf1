"""Ordered sequences per key without putting a hot key in one task.

A window ``partitionBy(key).orderBy(ts)`` sends every row of a key to one
task; with a key holding a third of all rows that task holds a third of the
data.  Here the rows are instead range-partitioned on (key, ts, tie), so a
hot key spreads over many tasks in order.  Each task takes previous and next
rows inside its own slice; the first and last rows of a slice get their
neighbours from a table with one row per slice (a few hundred rows at most,
broadcast).  The tagged rows are checkpointed to the shared folder so both
passes see identical slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.session import shared_dir

PID, MID = "_sq_pid", "_sq_mid"


def tag_sorted(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows sorted globally by ``order`` with their slice id and position."""
    shared_dir(df.sparkSession)
    return (df.orderBy(*order)
            .withColumn(PID, F.spark_partition_id())
            .withColumn(MID, F.monotonically_increasing_id())
            .checkpoint(eager=True))


def with_neighbours(tagged: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``_prev_<c>`` and ``_next_<c>`` for each column in global order
    (NULL at the very first / last row)."""
    w = Window.partitionBy(PID).orderBy(MID)
    out = tagged
    for c in cols:
        out = (out.withColumn(f"_prev_{c}", F.lag(c).over(w))
               .withColumn(f"_next_{c}", F.lead(c).over(w)))
    out = out.withColumn("_sq_first", F.lag(F.lit(1)).over(w).isNull()) \
             .withColumn("_sq_last", F.lead(F.lit(1)).over(w).isNull())
    # One row per slice: its first and last rows' values.
    edges = tagged.groupBy(PID).agg(
        F.min_by(F.struct(*cols), MID).alias("_head"),
        F.max_by(F.struct(*cols), MID).alias("_tail"))
    by_slice = Window.orderBy(PID)
    edges = edges.select(
        PID,
        F.lag("_tail").over(by_slice).alias("_before"),
        F.lead("_head").over(by_slice).alias("_after"))
    out = out.join(F.broadcast(edges), PID, "left")
    for c in cols:
        out = (out.withColumn(f"_prev_{c}", F.when(F.col("_sq_first"), F.col(f"_before.{c}"))
                              .otherwise(F.col(f"_prev_{c}")))
               .withColumn(f"_next_{c}", F.when(F.col("_sq_last"), F.col(f"_after.{c}"))
                           .otherwise(F.col(f"_next_{c}"))))
    return out.drop("_before", "_after", "_sq_first", "_sq_last")


def split_on_gaps(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int,
                  inclusive: bool = False, name: str = "run_start") -> DataFrame:
    """Cut each key's rows, in (ts, tie) order, into runs: a row starts a new
    run when the key changes or its gap to the previous row is more than
    ``gap_seconds`` (at least, when ``inclusive``).  Adds ``name``: the start
    time (microseconds since the epoch) of the row's run, so (key, name)
    identifies a run."""
    gap = gap_seconds * 1_000_000
    base = df.withColumn("_sq_t", F.unix_micros(F.col(ts)))
    tagged = tag_sorted(base, [key, "_sq_t", tie])
    n = with_neighbours(tagged, [key, "_sq_t"])
    d = F.col("_sq_t") - F.col("_prev__sq_t")
    far = (d >= gap) if inclusive else (d > gap)
    start = (F.col(f"_prev_{key}").isNull() | (F.col(f"_prev_{key}") != F.col(key)) | far)
    n = n.withColumn("_sq_start", F.when(start, F.col("_sq_t")))
    # The run start of a row is the latest start at or before it.
    out = _latest_so_far(n, "_sq_start", name)
    drop = [c for c in out.columns if c.startswith("_sq_") or c.startswith("_prev_") or c.startswith("_next_")]
    return out.drop(*drop)


def _latest_so_far(tagged: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` at or before each row in global
    order.  Inside a slice that is a running 'last', across slices a carry from
    a table with one row per slice."""
    so_far = Window.partitionBy(PID).orderBy(MID).rowsBetween(Window.unboundedPreceding, 0)
    last = tagged.groupBy(PID).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(MID))).alias("_sq_last_value"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(PID, F.last("_sq_last_value", ignorenulls=True).over(before).alias("_sq_carry"))
    return (tagged.withColumn("_sq_running", F.last(value, ignorenulls=True).over(so_far))
            .join(F.broadcast(carry), PID, "left")
            .withColumn(name, F.coalesce("_sq_running", "_sq_carry")))


def running_total(df: DataFrame, key: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the integer column ``value`` over the rows of the same
    ``key`` up to this one, in ``order`` (which should leave no ties).

    Each slice sums up its own rows; what the slices before it add for the same key
    comes from a table with one row per slice and key."""
    tagged = tag_sorted(df, [*key, *order])
    so_far = Window.partitionBy(PID, *key).orderBy(MID).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(PID, *key).agg(F.sum(value).alias("_sq_total"))
    carry = totals.select(F.col(PID).alias("_sq_slice"), *[F.col(k).alias(f"_sq_key{i}") for i, k in enumerate(key)],
                          F.sum("_sq_total").over(before).alias("_sq_carry"))
    same = F.col(PID) == F.col("_sq_slice")
    for i, k in enumerate(key):
        same = same & F.col(k).eqNullSafe(F.col(f"_sq_key{i}"))
    out = tagged.withColumn("_sq_running", F.sum(value).over(so_far)).join(carry, same).withColumn(
        name, F.col("_sq_running") + F.coalesce("_sq_carry", F.lit(0)))
    return out.drop(*[c for c in out.columns if c.startswith("_sq_")])


def carry_forward(df: DataFrame, key: str, order: list[Column], value: str) -> DataFrame:
    """Replace ``value`` by its latest non-null value at or before each row among
    the rows of the same ``key``, taken in ``order``; NULL where there is none."""
    names = [f"_sq_o{i}" for i in range(len(order))]
    owned = F.when(F.col(value).isNotNull(), F.struct(F.col(key).alias("k"), F.col(value).alias("v")))
    rows = df.withColumns({"_sq_own": owned, **dict(zip(names, order))})
    found = _latest_so_far(tag_sorted(rows, [key, *names]), "_sq_own", "_sq_found")
    same = F.col("_sq_found.k") == F.col(key)
    out = found.withColumn(value, F.when(same, F.col("_sq_found.v")))
    return out.drop(*[c for c in out.columns if c.startswith("_sq_")])


def next_in_order(df: DataFrame, key: str, ts: str, tie: str, cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each of ``cols``: the value on the following row
    of the same key in (ts, tie) order, NULL for a key's last row."""
    tagged = tag_sorted(df, [key, ts, tie])
    n = with_neighbours(tagged, [key] + cols)
    same = F.col(f"_next_{key}") == F.col(key)
    for c in cols:
        n = n.withColumn(f"next_{c}", F.when(same, F.col(f"_next_{c}")))
    drop = [c for c in n.columns if c.startswith("_sq_") or c.startswith("_prev_") or c.startswith("_next_")]
    return n.drop(*drop)
