"""Streams whose results need all rows of a key in time order.

Sessions, connections and login limits depend on what else happened to the same
session, socket or address, and logs arrive late, twice and out of order.  So a
micro-batch first adds its rows to the stream's history.  Then every key that it
touched is worked out anew from that history with the batch operator of the same
name, and the results are stored under the batch's number; a key's latest results
count.  No row is ever too late, nothing is held in memory between batches, and
results do not depend on partition settings.

A batch that is repeated after a failure adds rows and results a second time.
Both are exact copies, which the operators and ``current_results`` take once.

A run costs one read of the history, filtered by the touched keys, so a few large
runs are cheaper than many small ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream with a fixed schema; ``path`` is a folder, a
    pattern or one ``.parquet`` table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path + "*" if path.endswith(".parquet") else path)


def history(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has taken in, with the number of their batch."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(with_batch).parquet(f"{out_dir}/history")


def update_by_key(stream: DataFrame, key: str, derive: Callable[[DataFrame], DataFrame], out_dir: str) -> None:
    """Take in all rows available now and renew the results of their keys.

    ``derive`` turns all rows of some keys into those keys' results.  Rows
    without a key depend on no others and are handed to it once.  The next call
    with the same ``out_dir`` goes on where this one ended.
    """
    spark, schema = stream.sparkSession, stream.schema

    def update(batch: DataFrame, number: int) -> None:
        batch.withColumn(BATCH, F.lit(number)).write.mode("append").partitionBy(BATCH).parquet(f"{out_dir}/history")
        # Read with the outer session: a stream's own runs without adaptive execution.
        rows = history(spark, out_dir, schema)
        new = rows.where(F.col(BATCH) == number)
        touched = new.where(F.col(key).isNotNull()).select(key).distinct()
        affected = rows.join(touched, key, "left_semi").unionByName(new.where(F.col(key).isNull()))
        (derive(affected.drop(BATCH)).withColumn(BATCH, F.lit(number).cast("long"))
         .write.mode("append").parquet(f"{out_dir}/results"))

    (stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current_results(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The latest results for each value of ``key``, a column of the results."""
    rows = spark.read.parquet(f"{out_dir}/results")
    latest = rows.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return rows.join(latest, [key, BATCH], "left_semi").drop(BATCH).distinct()
