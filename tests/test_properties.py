import numpy as np
"""Laws the results obey whatever the data."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import duck_rows, rows_of
from trayline.operators import access
from trayline.plans import reports, worklists


def test_diet_counts_sum_to_orders_with_a_patient(spark, odd):
    total = sum(r[2] for r in rows_of(reports.orders_by_diet(spark, odd)))
    want = duck_rows("SELECT count(*) FROM (SELECT DISTINCT id, patient_id FROM meal_orders) o "
                     "JOIN patients p ON p.id = o.patient_id", odd)[0][0]
    assert total == want


def test_waste_within_bounds_and_matrix_is_full(spark, sf001):
    cells = rows_of(reports.waste_by_ward_daily(spark, sf001))
    assert all(r[2] is None or 0 <= r[2] <= 100 for r in cells)
    days, wards = {r[0] for r in cells}, {r[1] for r in cells}
    matrix = rows_of(reports.waste_matrix(spark, sf001))
    assert len(matrix) == len(days) * len(wards) == len({(r[0], r[1]) for r in matrix})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3000), min_size=1, max_size=60))
def test_limiter_never_admits_six_in_a_window(seconds):
    ts = sorted(s * 1_000_000 for s in seconds)
    flags = access.admit_in_order(np.array(ts))
    admitted = [t for t, f in zip(ts, flags) if f]
    for t in admitted:
        assert sum(1 for a in admitted if t - 900_000_000 < a <= t) <= 5
    # Every rejected attempt had five admitted ones in its window.
    for t, f in zip(ts, flags):
        if not f:
            earlier = [a for a, g, i in zip(ts, flags, range(len(ts))) if g and a <= t]
            assert sum(1 for a in earlier if a > t - 900_000_000) >= 5


def test_results_do_not_depend_on_partition_count(spark, odd):
    queries = [reports.orders_by_diet, reports.report_rows, worklists.filter_orders,
               worklists.recent_orders, worklists.menu_page]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(rows_of(q(spark, odd))) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
