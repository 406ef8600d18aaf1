"""Change-batch jobs: apply command logs to snapshots and write the results.

Every run writes into its own folder (``out_dir``): the new snapshot, the
rejected commands with reasons and, for meal orders, the outbox.  Audit rows are
appended to the audit table at ``audit_dir``, by default ``audit_logs`` in the same
folder; batches that are given the same ``audit_dir`` share one table.  The input
snapshot is never overwritten, and the same batch always yields the same output,
so a failed run can simply be repeated into a new folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators import changes, reports, service_audit
from trayline.session import apply_defaults, new_work_dir
from trayline.sources import operational, schemas
from trayline.sources.audit_table import COLUMNS, append_once, audit_rows, read_audit
from trayline.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, *names: str):
    apply_defaults(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def write_results(spark: SparkSession, results: dict[str, DataFrame], out_dir: str, source: str,
                  audit_dir: str | None = None, snapshot_key: str = "snapshot") -> DataFrame:
    """Write each result to its own folder below ``out_dir``, the batch's folder, and the
    audit rows to the audit table, under the name of their ``source``.

    The snapshot comes last: a reader that finds it complete finds the whole
    batch.  The others are independent jobs and are submitted together.  A
    second run into the same folder fails, and no audit row is ever doubled.
    Returns the snapshot as read back from its folder."""
    def write(name: str) -> None:
        if name == "audit":
            append_once(audit_rows(results[name], source), audit_dir or os.path.join(out_dir, "audit_logs"))
        else:
            results[name].write.mode("errorifexists").parquet(os.path.join(out_dir, name))

    others = [name for name in results if name != snapshot_key]
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        list(pool.map(write, others))
    write(snapshot_key)
    return spark.read.parquet(os.path.join(out_dir, snapshot_key))


def _order_results(spark: SparkSession, tables_dir: str):
    orders, commands, patients, menu, users = _read(
        spark, tables_dir, "meal_orders", "order_commands", "patients", "menu_items", "users")
    return changes.apply_order_commands(orders, commands, users, patients, menu)


def apply_order_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         audit_dir: str | None = None) -> DataFrame:
    """Apply a batch of order create, status and consumption commands; writes snapshot, rejects,
    audit rows and outbox and returns the new snapshot."""
    out_dir = out_dir or new_work_dir(spark, "order-batch")
    return write_results(spark, _order_results(spark, tables_dir), out_dir, "order_commands", audit_dir)


def build_audit_log(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Audit rows of an order batch, appended to the audit table."""
    path = audit_dir or new_work_dir(spark, "order-audit")
    append_once(audit_rows(_order_results(spark, tables_dir)["audit"], "order_commands"), path)
    return read_audit(spark, path, "order_commands").select(F.col("source_id").alias("seq"), *COLUMNS[2:])


def audit_trail(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """The audit table of everything that staff did: orders, patients, packed meals, logins,
    logouts, sockets.  Each command or event has one row, however often the job runs."""
    path = audit_dir or new_work_dir(spark, "audit-trail")
    patients, patient_commands, tiffin, tiffin_commands, users, orders = _read(
        spark, tables_dir, "patients", "patient_commands", "tiffin_orders", "tiffin_commands", "users", "meal_orders")
    parts = [
        audit_rows(_order_results(spark, tables_dir)["audit"], "order_commands"),
        audit_rows(changes.apply_patient_commands(patients, patient_commands, users, orders)["audit"], "patient_commands"),
        audit_rows(changes.apply_tiffin_commands(tiffin, tiffin_commands, users)["audit"], "tiffin_commands"),
        _service_audit(spark, tables_dir)]
    append_once(reduce(DataFrame.unionByName, parts), path)
    return read_audit(spark, path)


def staff_activity(spark: SparkSession, tables_dir: str, as_of: str = reports.AS_OF, days: int = 7) -> DataFrame:
    """Who did what in the days before ``as_of``: audited actions per user, entity and action."""
    (users,) = _read(spark, tables_dir, "users")
    return service_audit.staff_activity(audit_trail(spark, tables_dir), users, as_of, days)


def cancelled_order_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The notice that the orders room gets when an order is cancelled, appended to the outbox."""
    path = os.path.join(out_dir or new_work_dir(spark, "cancelled-orders"), "outbox")
    changes.cancelled_order_notices(order_status_history(spark, tables_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path).distinct()


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status change of every meal order: from and to which status, since when, by whom."""
    orders, commands, users, patients, menu = _read(
        spark, tables_dir, "meal_orders", "order_commands", "users", "patients", "menu_items")
    return changes.order_status_history(orders, commands, users, patients, menu)


def _service_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = _read(spark, tables_dir, "login_attempts", "users", "requests", "service_events")
    return service_audit.audit_service_logs(*logs).withColumnRenamed("event_id", "source_id")


def audit_service_logs(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Audit rows that logins, logouts, sockets, status updates and emergencies leave in the
    service's logs, appended to the audit table."""
    path = audit_dir or new_work_dir(spark, "log-audit")
    append_once(_service_audit(spark, tables_dir), path)
    return read_audit(spark, path).where(F.col("source").isin("login_attempts", "requests", "service_events")) \
        .withColumnRenamed("source_id", "event_id")


def propagate_staff_and_dish_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that go when dishes of no listed category and accounts of no listed role are
    deleted and deletes cascade."""
    orders, tiffin, menu, users = _read(spark, tables_dir, "meal_orders", "tiffin_orders", "menu_items", "users")

    def unlisted(column: str, values: list[str]) -> Column:
        return ~F.coalesce(F.col(column).isin(*values), F.lit(False))

    return changes.cascade_dish_and_staff_deletes(
        orders, tiffin, menu.where(unlisted("category", schemas.MENU_CATEGORIES)),
        users.where(unlisted("role", schemas.ROLES)))


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables, apply the patient, order and packed-meal commands to the clean rows,
    and return the report over the result.  Every step writes below ``out_dir``; a second run
    needs a new folder and gives the same rows."""
    out_dir = out_dir or new_work_dir(spark, "nightly")
    audit_dir = os.path.join(out_dir, "audit_logs")
    apply_defaults(spark)
    operational.load_operational_tables(spark, tables_dir, os.path.join(out_dir, "load"))
    users, menu, patients, orders, tiffin = _read(spark, os.path.join(out_dir, "load", "clean"), "users", "menu_items",
                                                  "patients", "meal_orders", "tiffin_orders")
    for_patients, for_orders, for_tiffin = _read(spark, tables_dir, "patient_commands", "order_commands",
                                                 "tiffin_commands")
    patients = write_results(spark, changes.apply_patient_commands(patients, for_patients, users, orders),
                             os.path.join(out_dir, "patients"), "patient_commands", audit_dir)
    orders = write_results(spark, changes.apply_order_commands(orders, for_orders, users, patients, menu),
                           os.path.join(out_dir, "meal_orders"), "order_commands", audit_dir)
    write_results(spark, changes.apply_tiffin_commands(tiffin, for_tiffin, users), os.path.join(out_dir, "tiffin_orders"),
                  "tiffin_commands", audit_dir)
    return reports.report_rows(orders, patients, menu)


def apply_patient_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           audit_dir: str | None = None) -> DataFrame:
    """Validate and apply patient create, edit and delete commands; writes snapshot, rejects and
    audit rows and returns the new snapshot."""
    patients, commands, users, orders = _read(spark, tables_dir, "patients", "patient_commands",
                                              "users", "meal_orders")
    out_dir = out_dir or new_work_dir(spark, "patient-batch")
    return write_results(spark, changes.apply_patient_commands(patients, commands, users, orders), out_dir,
                         "patient_commands", audit_dir)


def apply_tiffin_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          audit_dir: str | None = None) -> DataFrame:
    """Apply packed-meal create, edit, status and delete commands; writes snapshot, rejects and
    audit rows and returns the new snapshot."""
    tiffin, commands, users = _read(spark, tables_dir, "tiffin_orders", "tiffin_commands", "users")
    out_dir = out_dir or new_work_dir(spark, "tiffin-batch")
    return write_results(spark, changes.apply_tiffin_commands(tiffin, commands, users), out_dir,
                         "tiffin_commands", audit_dir)


def replace_menu(spark: SparkSession, old_menu: DataFrame, orders: DataFrame, new_menu: DataFrame,
                 out_dir: str) -> DataFrame:
    """Write the new menu and an empty order snapshot together as one new
    version folder (``out_dir/menu_items``, ``out_dir/meal_orders``), with
    the audit row and the everyone-notice.  The old version stays readable."""
    result = changes.replace_menu(old_menu, orders, new_menu)
    renamed = {"menu_items": result["menu"], "meal_orders": result["orders"],
               "audit": result["audit"], "outbox": result["outbox"]}
    return write_results(spark, renamed, out_dir, "menu", snapshot_key="menu_items")
