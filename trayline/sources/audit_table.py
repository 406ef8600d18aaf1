"""The audit table: who did what, from every command log and service log.

All batches append to one table, partitioned by the UTC day of the action.  A row
is known by its source and the source's own number, so a batch that runs again
adds only what is missing; it looks for that in the days of its own rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["source", "source_id", "entity", "entity_id", "action", "details", "user_id", "created_at"]
SCHEMA = ("source string, source_id long, entity string, entity_id long, action string, details string, user_id long, "
          "created_at timestamp, day date")


def audit_rows(audit: DataFrame, source: str) -> DataFrame:
    """The audit rows of a command batch (with ``seq``) as rows of the audit table."""
    return audit.select(F.lit(source).alias("source"), F.col("seq").alias("source_id"), *COLUMNS[2:])


def append_once(rows: DataFrame, path: str) -> None:
    """Add those of ``rows`` that the table does not hold yet; the first call creates it."""
    spark = rows.sparkSession
    spark.createDataFrame([], SCHEMA).write.mode("ignore").partitionBy("day").parquet(path)
    rows = rows.select(*COLUMNS).withColumn("day", F.to_date("created_at"))
    days = [r.day for r in rows.select("day").distinct().collect()]
    known = spark.read.schema(SCHEMA).parquet(path).where(F.col("day").isin(days)).select("source", "source_id")
    new = rows.join(known, ["source", "source_id"], "left_anti").hint("rebalance", F.col("day"))
    new.write.mode("append").partitionBy("day").parquet(path)


def read_audit(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """The audit table, or the rows of one source."""
    rows = spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
    return rows if source is None else rows.where(F.col("source") == source)
