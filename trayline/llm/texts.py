"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.session import new_work_dir


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).select(*columns)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, with null as the empty text.

    ``bytes.split()`` then splits at exactly the white space U+0020 and
    U+0009 to U+000D, and ``bytes.lower()`` changes exactly A to Z.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def sampled(texts: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``text`` and, if there is one, ``doc_id``,
    which tells the copies of a text apart."""
    share = rows / max(1, texts.count())
    if share >= 1:
        return texts
    chosen_by = [c for c in ("doc_id", "text") if c in texts.columns]
    return texts.where(F.pmod(F.xxhash64(*chosen_by), F.lit(1 << 20)) < int(share * (1 << 20)))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the lineage, so that Python work behind ``df`` runs once and a lost
    executor costs a read instead of a recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
