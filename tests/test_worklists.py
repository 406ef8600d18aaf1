import pytest

from tests.helpers import  rows_of
from trayline.operators import menu as M, worklists as W
from trayline.plans import worklists as jobs


def test_search_ignores_term_case(spark, sf001):
    a = rows_of(jobs.search_patients(spark, sf001, "A-1"))
    b = rows_of(jobs.search_patients(spark, sf001, "a-1"))
    assert sorted(a) == sorted(b) and a


def test_menu_tags_and_page(spark):
    menu = spark.createDataFrame(
        [(1, "Vegetable Soup", "Dinner", " Vegan ,, Non-Vegetarian,\tLow SODIUM "),
         (2, "Fruit Salad", "Snack", None),
         (3, "Oatmeal", "Breakfast", "   ")],
        "id long, name string, category string, dietary string")
    tags = rows_of(M.menu_dietary_tags(menu).orderBy("id", "position"))
    assert tags == [
        (1, 1, "Vegan", True, False, False, False, False),
        (1, 2, "Non-Vegetarian", False, True, False, False, False),
        (1, 3, "Low SODIUM", False, False, False, True, False),
    ]
    page = sorted(rows_of(M.menu_page(menu)), key=lambda r: r[1])
    assert page == [
        (3, 1, "Breakfast", "Oatmeal", (), "Oatmeal"),
        (1, 2, "Dinner", "Vegetable Soup", ("Vegan", "Non-Vegetarian", "Low SODIUM"), "Soup"),
        (2, 3, "Snack", "Fruit Salad", (), "Salad"),
    ]


def _patients(spark, rows):
    from trayline.sources import schemas
    return spark.createDataFrame(rows, schemas.PATIENTS)


def test_alerts_and_labels(spark):
    import datetime as dt
    from trayline.operators import worklists as Wops
    from trayline.sources import schemas
    p = _patients(spark, [
        (1, "M1", "ann", "W", "B", "", "No", "No"),
        (2, "M2", "bob", "W", "B", None, "", ""),
        (3, "M3", "cy", "W", "B", "C-3", None, None),
        (4, "M4", "di", "W", "B", "D-4", " ", "None"),
    ])
    m = spark.createDataFrame([(1, "Soup", "Lunch", None)], schemas.MENU_ITEMS)
    t = dt.datetime(2024, 12, 26, 9, 5)
    o = spark.createDataFrame([(i, i, 1, instr, "out_for_delivery", t, t, 1, "unknown", 0, None)
                               for i, instr in [(1, None), (2, ""), (3, "no salt"), (4, " ")]],
                              schemas.MEAL_ORDERS)
    e = Wops.enrich_orders(o, p, m)
    alerts = {r.id: (r.diet_alert, r.allergy_alert, r.instructions_alert)
              for r in Wops.order_alerts(e).collect()}
    assert alerts == {1: (False, False, False), 2: (False, False, False), 3: (False, False, True),
                      4: (True, True, True)}
    labels = {r.id: (r.status_label, r.room_label, r.initial, r.created_label)
              for r in Wops.labelled_extracts(e).collect()}
    assert labels[1] == ("out for delivery", "N/A", "A", "Dec 26, 2024 09:05")
    assert labels[2][1] == "N/A" and labels[3][1] == "C-3"


def test_dashboard_views(spark, odd):
    staff = jobs.staff_dashboard_view(spark, odd)
    assert sorted(rows_of(staff["recent"])) == sorted(rows_of(jobs.recent_orders(spark, odd)))
    rec = jobs.receptionist_dashboard_view(spark, odd)
    assert rows_of(rec["recent"]) == rows_of(jobs.recent_tiffin_orders(spark, odd))
    assert rows_of(rec["counts"]) == rows_of(jobs.receptionist_dashboard(spark, odd))
