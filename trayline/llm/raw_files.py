"""Raw binary files written and read by Spark itself.

Spark's text writer copies a value's bytes as they are and ends each with a line
break.  Formats that can carry one stray byte between their parts can thus be
written to any store Spark reaches, with its protection against lost and
repeated tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parts(parts: DataFrame, path: str, per_file: int) -> None:
    """Write the binary column ``part``, each value followed by the byte 0x0A.

    A file holds the rows of one partition in order, at most ``per_file`` of them:
    then a new one begins, so that every file can be read back as one value."""
    rows = parts.select(F.col("part").cast("string").alias("value"))
    rows.write.option("maxRecordsPerFile", per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of ``path``: its ``file`` number in writing order and ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    part, place = (F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    return files.select((F.shiftleft(part, 32) + place).alias("file"), "content")
