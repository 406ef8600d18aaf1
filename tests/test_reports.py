import datetime as dt

import pytest

from tests.helpers import assert_same, duck_rows, rows_of
from trayline.operators import reports as R
from trayline.plans import reports as jobs
from trayline.sources.tables import read_table

CASES = [
    ("daily_meal_counts", R.DAILY_MEAL_COUNTS_SQL),
    ("weekly_meal_counts", R.WEEKLY_MEAL_COUNTS_SQL),
    ("weekly_meal_counts_sunday", R.WEEKLY_MEAL_COUNTS_SUNDAY_SQL),
    ("top_dishes", R.TOP_DISHES_SQL),
    ("orders_by_diet", R.ORDERS_BY_DIET_SQL),
    ("waste_by_ward_daily", R.WASTE_BY_WARD_DAILY_SQL),
    ("waste_matrix", R.WASTE_MATRIX_SQL),
    ("table_row_counts", R.TABLE_ROW_COUNTS_SQL),
    ("report_rows", R.REPORT_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    got = rows_of(getattr(jobs, name)(spark, d))
    # Results without a position column must come out in order.
    ordered = name not in ("orders_by_diet", "report_rows")
    assert_same(got, duck_rows(sql, d), ordered=ordered)


def test_csv_export_matches_sql(spark, sf001, tmp_path):
    got = rows_of(jobs.export_report_csv(spark, sf001, out_dir=str(tmp_path / "csv")))
    assert_same(got, duck_rows(R.EXPORT_REPORT_CSV_SQL, sf001))


def test_bundle_matches_sql(spark, sf001, tmp_path):
    got = rows_of(jobs.report_bundle(spark, sf001, out_dir=str(tmp_path / "bundle")))
    assert_same(got, duck_rows(R.REPORT_BUNDLE_SQL, sf001))


def test_report_reads_the_orders_once(spark, sf001):
    orders, patients, menu = (read_table(spark, sf001, t) for t in ("meal_orders", "patients", "menu_items"))
    counts = R.order_counts(orders)._jdf.queryExecution().executedPlan().toString()
    sections = R.report_sections(orders, patients, menu)
    assert counts.count("FileScan") == 1
    assert not any("meal_orders" in file for file in sections.inputFiles())
