"""Loading operational extracts: canonical tables, quarantine, schema
evolution and first-run seeding."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators.quality import row_violations
from trayline.sources import schemas
from trayline.sources.tables import once, read_table, table_path

LOAD_TABLES = ["users", "menu_items", "patients", "meal_orders", "tiffin_orders"]


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a raw extract with a ``reason`` column: NULL for a
    clean row, else the first broken rule.

    Order of rules: NULL in a required column or text outside a value list;
    then rows sharing an id with different content (all of them); then,
    among the rest, rows sharing a unique natural key (username, mrn) with a
    smaller id.  Keys are aggregated before they meet the rows again, so a
    hot key is one row in the join.
    """
    # Partitioned once by id: the per-id conflict count and the join back to
    # the rows then need no further shuffle.
    rows = df.repartition("id").distinct()
    v = row_violations(table)
    rows = rows.withColumn(
        "reason", F.when(F.size(v) > 0, F.concat(v[0]["rule"], F.lit(":"), v[0]["column_name"])))
    ok = rows.where(F.col("reason").isNull())
    conflicts = (ok.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select("id", F.lit(True).alias("_pk_conflict")))
    rows = (rows.join(conflicts, "id", "left")
            .withColumn("reason", F.coalesce(
                "reason", F.when(F.col("_pk_conflict"), F.lit("primary_key:id"))))
            .drop("_pk_conflict"))
    for key in schemas.UNIQUE.get(table, []):
        ok = rows.where(F.col("reason").isNull() & F.col(key).isNotNull())
        winners = ok.groupBy(key).agg(F.min("id").alias("_winner"))
        rows = (rows.join(winners, key, "left")
                .withColumn("reason", F.coalesce(
                    "reason", F.when(F.col("id") != F.col("_winner"), F.lit(f"unique:{key}"))))
                .drop("_winner"))
    return rows


def load_table(spark: SparkSession, raw: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Write the clean canonical table to ``out_dir/clean/<table>.parquet``
    (so ``out_dir/clean`` is itself a tables folder) and the quarantined rows
    (with table name and reason) to ``out_dir/quarantine/<table>.parquet``;
    return (table_name, rows_read,
    rows_written, rows_quarantined) computed from the written files."""
    names = [f.name for f in schemas.SCHEMAS[table].fields]
    classified = classify_rows(raw.select(*names), table).persist(StorageLevel.MEMORY_AND_DISK)
    clean_path = os.path.join(out_dir, "clean", f"{table}.parquet")
    bad_path = os.path.join(out_dir, "quarantine", f"{table}.parquet")
    classified.where(F.col("reason").isNull()).select(*names).write.parquet(clean_path)
    (classified.where(F.col("reason").isNotNull())
     .select(F.lit(table).alias("table_name"), *names, "reason").write.parquet(bad_path))
    classified.unpersist()
    return spark.range(1).select(
        F.lit(table).alias("table_name"),
        _count(raw).alias("rows_read"),
        _count(spark.read.parquet(clean_path)).alias("rows_written"),
        _count(spark.read.parquet(bad_path)).alias("rows_quarantined"))


def _count(df: DataFrame):
    """Row count of ``df`` as a scalar-subquery Column."""
    return df.agg(F.count(F.lit(1))).scalar()


def load_operational_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the five operational extracts with explicit schemas, drop
    repeated copies, quarantine rows that break constraints and write clean
    tables.  One summary row per table."""
    # The tables are independent: their jobs are submitted together so small
    # tables do not wait for large ones and the cluster stays busy.
    with ThreadPoolExecutor(max_workers=len(LOAD_TABLES)) as pool:
        parts = list(pool.map(lambda t: load_table(spark, read_table(spark, tables_dir, t), t, out_dir),
                              LOAD_TABLES))
    return reduce(DataFrame.unionByName, parts)


# Columns added to the service's tables after their first release, with the
# defaults old rows take.
ADDED_COLUMNS = {
    "patients": {"room_number": "", "dietary_restrictions": "", "allergies": ""},
    "meal_orders": {"consumption_status": "unknown", "waste_percent": 0,
                    "consumption_recorded_at": None},
}


def evolve(df: DataFrame, table: str) -> DataFrame:
    """Bring an old extract to the current schema: columns it lacks get the
    column default (typed), columns it has keep their values, NULLs too."""
    schema = schemas.SCHEMAS[table]
    defaults = ADDED_COLUMNS.get(table, {})
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def evolved_columns(extracts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, added columns of both tables) for old extracts of
    patients and meal orders, each brought to the current schema; the other
    table's columns are NULL."""
    added = [c for t in ("patients", "meal_orders") for c in ADDED_COLUMNS[t]]
    types = {f.name: f.dataType for t in ("patients", "meal_orders")
             for f in schemas.SCHEMAS[t].fields}
    parts = []
    for table, df in extracts.items():
        ev = evolve(once(df, "id"), table)
        mine = ADDED_COLUMNS[table]
        parts.append(ev.select(
            F.lit(table).alias("table_name"), "id",
            *[(F.col(c) if c in mine else F.lit(None).cast(types[c])).alias(c) for c in added]))
    return reduce(DataFrame.unionByName, parts)


# The service's first-run demo data: staff, two patients, four dishes and
# four orders placed by nurse1 (orders name their references by username,
# mrn and dish name).
SEED_USERS = [
    ("messowner", "admin", "Mess Owner"),
    ("admin", "admin", "System Admin"),
    ("nurse1", "nurse", "Nurse Joy"),
    ("kitchen1", "kitchen", "Chef Alex"),
    ("delivery1", "delivery", "Rider Sam"),
    ("receptionist1", "receptionist", "Receptionist Sarah"),
]
SEED_PATIENTS = [
    ("MRN-001", "John Doe", "Ward A", "A-12", "A-12", "Low Sodium", "Penicillin"),
    ("MRN-002", "Jane Smith", "Ward B", "B-03", "B-03", "Diabetic", "Nuts"),
]
SEED_MENU = [
    ("Oatmeal", "Breakfast", "Vegetarian"),
    ("Grilled Chicken", "Lunch", "High Protein"),
    ("Vegetable Soup", "Dinner", "Vegan"),
    ("Fruit Salad", "Snack", "Gluten-Free"),
]
SEED_ORDERS = [
    ("nurse1", "MRN-001", "Oatmeal", "No sugar", "placed"),
    ("nurse1", "MRN-001", "Grilled Chicken", "", "in_kitchen"),
    ("nurse1", "MRN-002", "Vegetable Soup", "Extra hot", "out_for_delivery"),
    ("nurse1", "MRN-002", "Fruit Salad", "", "delivered"),
]


def _numbered(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "id long, " + ddl)


def seed_rows(targets: dict[str, DataFrame], ts) -> dict[str, DataFrame]:
    """Rows to append to each target: the demo rows when the target is empty
    (an EXISTS subquery decides), nothing otherwise.  Seed orders are added
    only when all their lookups succeed against the tables after seeding."""
    spark = next(iter(targets.values())).sparkSession
    ts = F.lit(ts).cast("timestamp")
    users = _numbered(spark, SEED_USERS, "username string, role string, full_name string")
    patients = _numbered(spark, SEED_PATIENTS, "mrn string, full_name string, ward string, bed string, "
                                               "room_number string, dietary_restrictions string, "
                                               "allergies string")
    menu = _numbered(spark, SEED_MENU, "name string, category string, dietary string")
    add = {
        "users": users.where(~targets["users"].exists()),
        "patients": patients.where(~targets["patients"].exists()),
        "menu_items": menu.where(~targets["menu_items"].exists()),
    }
    after = {t: targets[t].select(*add[t].columns).unionByName(add[t]) for t in add}
    user_ids = after["users"].groupBy("username").agg(F.min("id").alias("created_by"))
    patient_ids = after["patients"].groupBy("mrn").agg(F.min("id").alias("patient_id"))
    dish_ids = after["menu_items"].groupBy("name").agg(F.min("id").alias("item_id"))
    wanted = _numbered(spark, SEED_ORDERS, "username string, mrn string, name string, "
                                           "special_instructions string, status string")
    resolved = (wanted.join(user_ids, "username").join(patient_ids, "mrn").join(dish_ids, "name"))
    complete = resolved.agg(F.count(F.lit(1))).scalar() == F.lit(len(SEED_ORDERS))
    orders = (resolved.where(complete & ~targets["meal_orders"].exists())
              .select("id", "patient_id", "item_id", "special_instructions", "status",
                      ts.alias("created_at"), ts.alias("updated_at"), "created_by",
                      F.lit("unknown").alias("consumption_status"),
                      F.lit(0).alias("waste_percent"),
                      F.lit(None).cast("timestamp").alias("consumption_recorded_at")))
    add["meal_orders"] = orders
    return add


def seed_if_empty(spark: SparkSession, tables_dir: str, ts=dt.datetime(2025, 1, 8)) -> DataFrame:
    """Append the demo rows to each table of ``tables_dir`` that is empty, and report
    (table_name, seeded, rows_after), where rows_after counts distinct rows.

    The orders come last, as they refer to the other tables.  Tables with rows are
    not written to, so a second call adds nothing."""
    parts = []
    for table in ["users", "patients", "menu_items", "meal_orders"]:
        targets = {t: read_table(spark, tables_dir, t) for t in ("users", "patients", "menu_items", "meal_orders")}
        rows = seed_rows(targets, ts)[table].collect() if targets[table].isEmpty() else []
        if rows:
            spark.createDataFrame(rows, schemas.SCHEMAS[table]).write.mode("append").parquet(table_path(tables_dir, table))
        after = read_table(spark, tables_dir, table).distinct()
        parts.append(spark.range(1).select(F.lit(table).alias("table_name"), F.lit(bool(rows)).alias("seeded"),
                                           _count(after).alias("rows_after")))
    return reduce(DataFrame.unionByName, parts)


SEED_IF_EMPTY_SQL = """
SELECT 'users' AS table_name, count(*) = 0 AS seeded,
       CASE WHEN count(*) = 0 THEN 6 ELSE count(*) END AS rows_after FROM (SELECT DISTINCT * FROM users)
UNION ALL SELECT 'patients', count(*) = 0, CASE WHEN count(*) = 0 THEN 2 ELSE count(*) END
  FROM (SELECT DISTINCT * FROM patients)
UNION ALL SELECT 'menu_items', count(*) = 0, CASE WHEN count(*) = 0 THEN 4 ELSE count(*) END
  FROM (SELECT DISTINCT * FROM menu_items)
UNION ALL SELECT 'meal_orders', count(*) = 0, count(*) FROM (SELECT DISTINCT * FROM meal_orders)
"""


def _load_summary_sql() -> str:
    parts = []
    for t in LOAD_TABLES:
        checks = [f"{c} IS NULL" for c in schemas.REQUIRED[t]]
        for c, values in schemas.ENUMS.get(t, {}).items():
            checks.append(f"{c} NOT IN ({', '.join(repr(v) for v in values)})")
        bad = " OR ".join(checks)
        uniq = schemas.UNIQUE.get(t, [])
        clean = f"{t}_pk_ok"
        ctes = [
            f"{t}_d AS (SELECT DISTINCT * FROM {t})",
            f"{t}_ok AS (SELECT * FROM {t}_d WHERE NOT coalesce({bad}, false))",
            f"{t}_pk_ok AS (SELECT * FROM {t}_ok WHERE id IN "
            f"(SELECT id FROM {t}_ok GROUP BY id HAVING count(*) = 1))",
        ]
        for k in uniq:
            ctes.append(f"{t}_{k}_ok AS (SELECT * FROM {clean} c WHERE c.{k} IS NULL OR c.id = "
                        f"(SELECT min(x.id) FROM {clean} x WHERE x.{k} = c.{k}))")
            clean = f"{t}_{k}_ok"
        parts.append((ctes, f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
                            f"(SELECT count(*) FROM {clean}) AS rows_written, "
                            f"(SELECT count(*) FROM {t}_d) - (SELECT count(*) FROM {clean}) AS rows_quarantined"))
    ctes = ",\n".join(c for cs, _ in parts for c in cs)
    return "WITH " + ctes + "\n" + "\nUNION ALL\n".join(q for _, q in parts)


# The loader's per-table summary as SQL, used to cross-check the plan.
LOAD_OPERATIONAL_TABLES_SQL = _load_summary_sql()
