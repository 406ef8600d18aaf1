"""A stream's rows kept by UTC day, so that a batch reads only the days it touches.

Rows also carry the number of the batch that wrote them.  A batch that is repeated
after a failure looks only at earlier batches and writes the same rows a second
time; such exact copies count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DayTable:
    """A table partitioned by day; it needs not exist yet."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, day date, batch long"
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("day").parquet(path)

    def add(self, rows: DataFrame, at: str, batch: int) -> None:
        """Append rows under the day of their timestamp column ``at``.

        Each day's rows are brought together, so that a day gets one file a batch;
        adaptive execution splits a day that is too large for a task."""
        dated = rows.withColumns({"day": F.to_date(at), "batch": F.lit(batch).cast("long")})
        dated.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(self.path)

    def read(self, days: Iterable[dt.date] | None = None, since: dt.date | None = None) -> DataFrame:
        """All rows, those of the given days, or those from one day on; other days' files are not opened."""
        rows = self.spark.read.schema(self.schema).parquet(self.path).distinct()
        if days is not None:
            rows = rows.where(F.col("day").isin(sorted(days)))
        return rows if since is None else rows.where(F.col("day") >= since)


def distinct_days(rows: DataFrame, *columns: str) -> set[dt.date]:
    """The UTC days on which the timestamps of ``columns`` lie."""
    days = F.array(*(F.to_date(c) for c in columns))
    return {r.day for r in rows.select(F.explode(days).alias("day")).distinct().collect() if r.day}
