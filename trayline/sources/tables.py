"""Reading the operational tables with their canonical schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (never inferred).

    Parquet columns are selected and cast to the canonical types, so extracts
    that store timestamps without a zone or narrower integers still load.
    """
    schema = schemas.SCHEMAS[name]
    if fmt == "parquet":
        raw = spark.read.parquet(table_path(tables_dir, name))
        present = set(raw.columns)
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        return raw.select(*cols)
    path = os.path.join(tables_dir, f"{name}.{fmt}")
    if fmt == "csv":
        # RFC 4180: quoted fields may hold commas, line breaks and doubled quotes.
        return (spark.read.schema(schema)
                .options(header="true", multiLine="true", quote='"', escape='"', mode="PERMISSIVE")
                .csv(path))
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format {fmt!r}")



def once(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key.

    In the extracts and logs, rows that share their key are identical copies
    of one record, so the distinct rows of a projection are exactly one row
    per key.  ``distinct`` runs as a hash aggregate with a map-side partial
    step (copies vanish before the shuffle); ``dropDuplicates(key)`` would
    carry every other column through a sort-based ``first`` aggregate.
    Extracts that may break the rule go through the loader's quarantine
    (``trayline.sources.operational``) first."""
    return df.distinct()


def read_once(spark: SparkSession, tables_dir: str, name: str,
              columns: list[str] | None = None) -> DataFrame:
    """Read a table, keep only ``columns`` (key included), one row per key."""
    df = read_table(spark, tables_dir, name)
    key = schemas.KEYS.get(name)
    if columns is not None:
        wanted = list(columns)
        if key and key not in wanted:
            wanted = [key] + wanted
        df = df.select(*wanted)
    if key is None:
        return df.dropDuplicates()
    return once(df, key)
