"""Consecutive row numbers over a total order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``number_rows`` instead range-partitions and sorts the rows, tags each
with its partition and offset inside it, saves that to the shared checkpoint
folder (so both passes see the same partitioning), counts rows per partition
(one small row per partition), turns the counts into starting offsets and
adds them back with a broadcast of that per-partition table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.session import shared_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                bounded: bool = False, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``.

    ``order`` must be a total order (end it with a unique key).  Set
    ``bounded`` when the input is known to be small (a top-k result); the
    numbering then uses one plain window.
    """
    if bounded:
        w = Window.orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))

    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_tl_pid", F.spark_partition_id())
              .withColumn("_tl_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_tl_pid").agg(F.count(F.lit(1)).alias("_tl_n"))
    before = Window.orderBy("_tl_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_tl_pid", F.coalesce(F.sum("_tl_n").over(before), F.lit(0)).alias("_tl_off"))
    local = F.col("_tl_mid") - F.shiftleft(F.col("_tl_pid").cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets), "_tl_pid")
           .withColumn(name, (F.col("_tl_off") + local + F.lit(start)).cast("long"))
           .drop("_tl_pid", "_tl_mid", "_tl_off"))
    return out


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by a parameter (days in a window,
    weeks, k of a top-k, the staff roles): one partition, sorted in place,
    with no range-sampling job."""
    return df.coalesce(1).sortWithinPartitions(*order)
