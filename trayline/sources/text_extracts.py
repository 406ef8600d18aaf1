"""Tables from CSV text in which some records are damaged.

A record that doesn't fit the table is set apart with its raw text and a reason;
the others are taken as they are.  A quoted field may hold line breaks, so Spark
reads each file in one task: a large extract should come in many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.session import shared_dir

RAW = "_raw"
# RFC 4180.  A field without quotes is NULL if it is empty, and "" is the empty text: the
# reader tells them apart only if NULL has a text of its own, a private character here.
RULES = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "\ue000", "emptyValue": "", "mode": "PERMISSIVE",
         "columnNameOfCorruptRecord": RAW}


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records below ``path`` with all columns of ``schema``, ``_raw`` and ``reason``.

    The last two are NULL for a good record.  For a damaged one ``_raw`` is its text
    and ``reason`` missing_columns or bad_value; its other columns hold what was legible."""
    marked = T.StructType([*schema.fields, T.StructField(RAW, T.StringType())])
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in marked.fields])
    shared_dir(spark)
    # Saved whole: a reader that needs only some columns would not notice damage in the others.
    records = spark.read.schema(marked).options(**RULES, multiLine="true").csv(path).checkpoint()
    # A damaged record whose fields are all there as text has a value of the wrong kind.
    short = F.from_csv(RAW, F.lit(texts.toDDL()), RULES)[RAW].isNotNull()
    return records.withColumn("reason", F.when(F.col(RAW).isNotNull(), F.when(short, "missing_columns").otherwise("bad_value")))


def load_text_extract(spark: SparkSession, path: str, schema: T.StructType, key: str, out_dir: str) -> DataFrame:
    """Write the good records to ``out_dir/clean`` and the damaged ones, as raw text with a reason,
    to ``out_dir/quarantine``.  Returns one row per record: the key, the reason and, if the record
    is good, all other columns."""
    records = read_records(spark, path, schema)
    clean, damaged = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    records.where(F.col(RAW).isNull()).select(*schema.names).write.parquet(clean)
    records.where(F.col(RAW).isNotNull()).select(key, "reason", F.col(RAW).alias("record")).write.parquet(damaged)
    rest = [c for c in schema.names if c != key]
    good = spark.read.schema(schema).parquet(clean).select(key, F.lit(None).cast("string").alias("reason"), *rest)
    return good.unionByName(spark.read.parquet(damaged).select(key, "reason"), allowMissingColumns=True)
