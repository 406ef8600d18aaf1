"""Quality, loading and export jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators import changes, quality
from trayline.operators.ranking import number_rows
from trayline.operators.worklists import filter_tiffin_orders
from trayline.session import apply_defaults, new_work_dir
from trayline.sources import exports, operational, schemas
from trayline.sources.tables import once, read_table


def _read(spark: SparkSession, tables_dir: str, *names: str):
    apply_defaults(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def validate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-by-field check of every patient intake and edit form: validity and error codes per
    field."""
    (commands,) = _read(spark, tables_dir, "patient_commands")
    return quality.validate_patients(commands)


def validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field error code of each patient form, with a readable field label."""
    (commands,) = _read(spark, tables_dir, "patient_commands")
    return quality.validation_errors(quality.validate_patients(commands))


def validate_tiffin_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check of every packed-meal form: required fields, food type, whole quantity and ISO date."""
    (commands,) = _read(spark, tables_dir, "tiffin_commands")
    return quality.validate_tiffin_orders(commands)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows breaking the tables' declared constraints, per table, column and rule."""
    names = ["users", "menu_items", "patients", "meal_orders", "tiffin_orders"]
    return quality.check_constraints(dict(zip(names, _read(spark, tables_dir, *names))))


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose patient, dish or staff reference points to no row."""
    names = ["meal_orders", "tiffin_orders", "patients", "menu_items", "users"]
    return quality.find_orphans(dict(zip(names, _read(spark, tables_dir, *names))))


def load_operational_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw extracts into clean canonical tables with a quarantine; one summary row per
    table."""
    apply_defaults(spark)
    out_dir = out_dir or new_work_dir(spark, "load")
    return operational.load_operational_tables(spark, tables_dir, out_dir)


def seed_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the first-run demo rows to each empty table; report what was seeded."""
    apply_defaults(spark)
    return operational.seed_if_empty(spark, tables_dir)


def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patients as JSON Lines numbered by name then id; NULLs written as
    null.  Returns the rows read back from the written files."""
    (patients,) = _read(spark, tables_dir, "patients")
    cols = [f.name for f in schemas.PATIENTS.fields]
    numbered = number_rows(once(patients, "id"), ["full_name", "id"], "line").select("line", *cols)
    path = os.path.join(out_dir or new_work_dir(spark, "export-json"), "patients")
    exports.write_json_lines(numbered.orderBy("line"), path)
    schema = "line long, " + ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in cols)
    return spark.read.schema(schema).json(path)


def propagate_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal orders that go with the patients a command log deletes when deletes cascade."""
    orders, patients, commands = _read(spark, tables_dir, "meal_orders", "patients", "patient_commands")
    deleted = commands.where(F.col("op") == "delete").select("id")
    return changes.cascade_patient_deletes(orders, patients, deleted)


def export_tiffin_json(spark: SparkSession, tables_dir: str, status: str | None = "delivered",
                       ward: str | None = "Ward A", order_date=None, out_dir: str | None = None) -> DataFrame:
    """The filtered packed-meal list as JSON Lines (NULLs written as null),
    read back from the written files."""
    (tiffin,) = _read(spark, tables_dir, "tiffin_orders")
    rows = filter_tiffin_orders(tiffin, status, ward, order_date)
    path = os.path.join(out_dir or new_work_dir(spark, "export-tiffin-json"), "tiffin_orders")
    exports.write_json_lines(rows, path)
    return spark.read.schema(rows.schema).json(path)
