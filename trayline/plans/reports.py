"""Report jobs over a folder of tables (report date 2025-01-08 by default)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import reports
from trayline.session import apply_defaults, new_work_dir
from trayline.sources import exports
from trayline.sources.tables import read_table

AS_OF = reports.AS_OF


def _facts(spark: SparkSession, tables_dir: str):
    apply_defaults(spark)
    return (read_table(spark, tables_dir, "meal_orders"),
            read_table(spark, tables_dir, "patients"),
            read_table(spark, tables_dir, "menu_items"))


def daily_meal_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Meal orders per UTC day from midnight of as_of - (days - 1) on; every status counts, empty
    days are absent."""
    orders, _, _ = _facts(spark, tables_dir)
    return reports.daily_meal_counts(orders, as_of, days)


def weekly_meal_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF, weeks: int = 8) -> DataFrame:
    """Meal orders per Monday-started week 'YYYY-WW' (split at New Year) over the last 7 * weeks
    days."""
    orders, _, _ = _facts(spark, tables_dir)
    return reports.weekly_meal_counts(orders, as_of, weeks)


def weekly_meal_counts_sunday(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                              weeks: int = 8) -> DataFrame:
    """Meal orders per Sunday-started week numbered yyyyww (never split at New Year), the second
    database dialect's weekly report."""
    orders, _, _ = _facts(spark, tables_dir)
    return reports.weekly_meal_counts_sunday(orders, as_of, weeks)


def top_dishes(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most ordered dishes over all time, ranked by count, then name, then dish id; dishes
    sharing a name stay apart."""
    orders, _, menu = _facts(spark, tables_dir)
    return reports.top_dishes(orders, menu, top)


def forecast_dish_orders(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """How many orders of each dish the kitchen should expect on each of the next seven days."""
    orders, _, menu = _facts(spark, tables_dir)
    return reports.forecast_dish_orders(orders, menu, as_of)


def orders_by_diet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal orders counted by the patient's whole dietary restriction text (blank becomes 'None'),
    ranked by count."""
    orders, patients, _ = _facts(spark, tables_dir)
    return reports.orders_by_diet(orders, patients)


def waste_by_ward_daily(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Mean recorded food waste per ward and day of recording over the look-back window (the
    flagship report)."""
    orders, patients, _ = _facts(spark, tables_dir)
    return reports.waste_by_ward_daily(orders, patients, as_of, days)


def waste_matrix(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """The ward waste table filled out to every observed day and ward, zero where a cell has no
    data."""
    orders, patients, _ = _facts(spark, tables_dir)
    return reports.waste_matrix(orders, patients, as_of, days)


def report_rows(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 14,
                weeks: int = 8, top: int = 10) -> DataFrame:
    """The five report sections stacked as numbered text rows (Section, Label, Count), waste as
    one-decimal percentages."""
    orders, patients, menu = _facts(spark, tables_dir)
    return reports.report_rows(orders, patients, menu, as_of, days, weeks, top)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count (distinct ids) of each operational table with its display label."""
    apply_defaults(spark)
    tables = {name: read_table(spark, tables_dir, name)
              for name in ["users", "patients", "menu_items", "meal_orders", "tiffin_orders"]}
    return reports.table_row_counts(tables)


# Report presets: (days, weeks, top) for the page and PDF, and for the workbook.
PAGE_PRESET = (14, 8, 10)
WORKBOOK_PRESET = (30, 12, 25)


def report_bundle(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                  preset: tuple[int, int, int] = PAGE_PRESET, out_dir: str | None = None) -> DataFrame:
    """Five report sections over one snapshot, each written as its own table.

    The pruned order facts are read once per section plan; the snapshot is
    the set of files read at the start of the job.  Returns the stacked
    sections as (section, position, label, value).
    """
    orders, patients, menu = _facts(spark, tables_dir)
    days, weeks, top = preset
    rows = reports.report_bundle_rows(orders, patients, menu, as_of, days, weeks, top)
    out_dir = out_dir or new_work_dir(spark, "report-bundle")
    written = exports.write_sections(rows, out_dir)
    return written


def report_bundle_workbook(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """The five sheets of the report workbook (30 days, 12 weeks, top 25), waste to one decimal,
    each written as its own table."""
    orders, patients, menu = _facts(spark, tables_dir)
    rows = reports.report_bundle_rows(orders, patients, menu, as_of, *WORKBOOK_PRESET, sheets=True)
    return exports.write_sections(rows, out_dir or new_work_dir(spark, "report-workbook"))


def report_workbook_values(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The workbook's waste sheet as its cells read: text with one decimal."""
    orders, patients, _ = _facts(spark, tables_dir)
    return reports.waste_sheet(orders, patients, as_of, WORKBOOK_PRESET[0])


def waste_matrix_wide(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """The day x ward waste table as the stacked chart takes it: one map of all wards per day."""
    orders, patients, _ = _facts(spark, tables_dir)
    return reports.waste_matrix_wide(orders, patients, as_of, days)


def export_report_csv(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                      preset: tuple[int, int, int] = WORKBOOK_PRESET,
                      out_dir: str | None = None) -> DataFrame:
    """The admin report as one RFC 4180 CSV file (header Section,Label,Count),
    30 days, 12 weeks and top 25 by default.  Returns the file's data lines
    as (line, Section, Label, Count), read back from the written file."""
    orders, patients, menu = _facts(spark, tables_dir)
    days, weeks, top = preset
    rows = reports.report_rows(orders, patients, menu, as_of, days, weeks, top)
    out_dir = out_dir or new_work_dir(spark, "report-csv")
    path = os.path.join(out_dir, "report.csv")
    return exports.write_report_csv(rows, path)
