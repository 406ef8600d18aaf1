"""Reports on a small hand-built hospital day with known answers."""

import datetime as dt

import pytest

from tests.helpers import rows_of
from trayline.operators import reports as R
from trayline.operators import worklists as W
from trayline.sources import schemas

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    patients = spark.createDataFrame([
        (1, "MRN-001", "John Doe", "Ward A", "A-12", "A-12", "Low Sodium", "Penicillin"),
        (2, "MRN-002", "Jane Smith", "Ward B", "B-03", "B-03", "Diabetic", "Nuts"),
        (3, "MRN-003", "Asha Rao", "Ward A", "A-07", "A-07", "", "No"),
        (4, "MRN-004", "Lee O'Neil", "Ward C", "C-01", "C-01", None, None),
    ], schemas.PATIENTS)
    menu = spark.createDataFrame([
        (1, "Oatmeal", "Breakfast", "Vegetarian"), (2, "Grilled Chicken", "Lunch", "High Protein"),
        (3, "Vegetable Soup", "Dinner", "Vegan"), (4, "Fruit Salad", "Snack", "Gluten-Free"),
        (5, "Oatmeal", "Snack", "Vegan, Gluten-Free"),
    ], schemas.MENU_ITEMS)
    rows = [
        (1, 1, 1, "delivered", T(2024, 12, 25, 23, 59, 59), "partial", 50, T(2024, 12, 26)),
        (2, 3, 1, "delivered", T(2024, 12, 26), "partial", 50, T(2024, 12, 26, 9)),
        (3, 1, 2, "delivered", T(2024, 12, 26, 12), "unknown", 0, T(2024, 12, 26, 13)),
        (4, 2, 3, "delivered", T(2024, 12, 31, 18), "refused", 100, T(2025, 1, 1, 7)),
        (5, 2, 5, "cancelled", T(2025, 1, 1, 8), "unknown", 0, None),
        (6, 4, 1, "in_kitchen", T(2025, 1, 5, 8), "unknown", 0, None),
        (7, 3, 3, "out_for_delivery", T(2025, 1, 6, 8), "unknown", 0, None),
        (8, 1, 4, "placed", T(2025, 1, 9, 8), "unknown", 0, None),
    ]
    orders = spark.createDataFrame(
        [(i, p, m, "", s, c, rec or c, 3, cs, w, rec) for i, p, m, s, c, cs, w, rec in rows]
        + [(1, 1, 1, "", "delivered", T(2024, 12, 25, 23, 59, 59), T(2024, 12, 26), 3, "partial", 50,
            T(2024, 12, 26))],  # an identical repeated extract row
        schemas.MEAL_ORDERS)
    return orders, patients, menu


def test_daily(tables):
    orders, _, _ = tables
    got = rows_of(R.daily_meal_counts(orders, "2025-01-08", 14))
    assert got == [(dt.date(2024, 12, 26), 2), (dt.date(2024, 12, 31), 1), (dt.date(2025, 1, 1), 1),
                   (dt.date(2025, 1, 5), 1), (dt.date(2025, 1, 6), 1), (dt.date(2025, 1, 9), 1)]


def test_weeks_across_new_year(tables):
    orders, _, _ = tables
    assert rows_of(R.weekly_meal_counts(orders, "2025-01-08", 8)) == [
        ("2024-52", 3), ("2024-53", 1), ("2025-00", 2), ("2025-01", 2)]
    assert rows_of(R.weekly_meal_counts_sunday(orders, "2025-01-08", 8)) == [
        (202451, 3), (202452, 2), (202501, 3)]


def test_top_dishes_by_id(tables):
    orders, _, menu = tables
    assert rows_of(R.top_dishes(orders, menu, 10)) == [
        (1, 1, "Oatmeal", 3), (2, 3, "Vegetable Soup", 2), (3, 4, "Fruit Salad", 1),
        (4, 2, "Grilled Chicken", 1), (5, 5, "Oatmeal", 1)]


def test_diet_labels(tables):
    orders, patients, _ = tables
    assert rows_of(R.orders_by_diet(orders, patients)) == [
        (1, "Low Sodium", 3), (2, "Diabetic", 2), (3, "None", 2), (4, None, 1)]


def test_waste_and_matrix(tables):
    orders, patients, _ = tables
    assert rows_of(R.waste_by_ward_daily(orders, patients, "2025-01-08", 14)) == [
        (dt.date(2024, 12, 26), "Ward A", round(100 / 3, 9)), (dt.date(2025, 1, 1), "Ward B", 100.0)]
    assert rows_of(R.waste_matrix(orders, patients, "2025-01-08", 14)) == [
        (dt.date(2024, 12, 26), "Ward A", round(100 / 3, 9)), (dt.date(2024, 12, 26), "Ward B", 0.0),
        (dt.date(2025, 1, 1), "Ward A", 0.0), (dt.date(2025, 1, 1), "Ward B", 100.0)]


def test_report_rows(tables):
    orders, patients, menu = tables
    rows = rows_of(R.report_rows(orders, patients, menu, "2025-01-08", 14, 8, 10))
    assert [r[0] for r in rows] == list(range(1, 22))
    assert [r[1] for r in rows].count("Waste") == 2
    assert rows[-2][2:] == ("2024-12-26 | Ward A", "33.3%") and rows[-1][3] == "100.0%"
    assert ("Dietary", "null", "1") in [r[1:] for r in rows]


def test_dashboards(tables):
    orders, patients, menu = tables
    e = W.enrich_orders(orders, patients, menu)
    got = {r[0]: r[1:] for r in rows_of(W.staff_dashboard(e))}
    assert got == {"admin": (8, 4, 1, 1), "nurse": (8, 4, 1, 1), "kitchen": (1, 0, 0, 1),
                   "delivery": (1, 0, 0, 0)}


def test_half_up_tenths(spark):
    df = spark.createDataFrame([(10, 3), (3, 20), (150, 100), (-1, 3)], "s long, n long")
    from pyspark.sql import functions as F
    from trayline.functions.dates import percent_text, tenths_half_up
    got = [r[0] for r in df.select(percent_text(tenths_half_up(F.col("s"), F.col("n")))).collect()]
    assert got == ["3.3%", "0.2%", "1.5%", "-0.3%"]
