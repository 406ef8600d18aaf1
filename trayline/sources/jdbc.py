"""Moving operational tables between the service's SQL database and the lake.

Reads are split into parallel range queries on the numeric key, so a large
table is fetched by many tasks, each with its own connection; writes use
batched inserts from every partition.  Driver jars for the database must be
on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.sources import schemas


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              key: str = "id", num_partitions: int = 64, source_table: str | None = None) -> DataFrame:
    """Read one operational table into its canonical schema.

    The key's bounds are fetched first (one tiny query) and the range is
    split into ``num_partitions`` parallel reads.  ``source_table`` names the
    table in the database when it differs (the service calls meal orders
    ``orders``).
    """
    props = dict(properties or {})
    name = source_table or table
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                              properties=props).first())
    schema = schemas.SCHEMAS[table]
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, name, properties=props)
    else:
        raw = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]),
                              upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                              properties=props)
    present = {c.lower(): c for c in raw.columns}
    return raw.select(*[
        (F.col(present[f.name.lower()]).cast(f.dataType) if f.name.lower() in present
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10000) -> None:
    """Write a DataFrame to a database table with batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def lake_to_database(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                     properties: dict | None = None, mode: str = "append") -> None:
    """Copy canonical tables into the database, one batched write each."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties, mode)


def database_to_lake(spark: SparkSession, url: str, out_dir: str, names: list[str],
                     properties: dict | None = None, num_partitions: int = 64) -> dict[str, str]:
    """Copy database tables into Parquet folders under ``out_dir``."""
    paths = {}
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        read_jdbc(spark, url, name, properties, num_partitions=num_partitions).write.parquet(path)
        paths[name] = path
    return paths
