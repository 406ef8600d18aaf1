import datetime as dt

import pytest

from tests.helpers import assert_same, duck_rows, rows_of
from trayline.operators import changes, quality as Q
from trayline.plans import quality as jobs
from trayline.sources import operational

CASES = [
    ("check_constraints", Q.CHECK_CONSTRAINTS_SQL),
    ("find_orphans", Q.FIND_ORPHANS_SQL),
    ("propagate_deletes", changes.PROPAGATE_DELETES_SQL),
    ("validate_tiffin_orders", Q.VALIDATE_TIFFIN_ORDERS_SQL),
    ("validate_patients", Q.VALIDATE_PATIENTS_SQL),
    ("validation_errors", Q.VALIDATION_ERRORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(getattr(jobs, name)(spark, d)), duck_rows(sql, d))


PATIENT_DDL = ("seq long, ts timestamp, user_id long, op string, id long, full_name string, "
               "mrn string, room_number string, ward string, dietary_restrictions string, "
               "allergies string")


def _form(seq, name="John Doe", mrn="", room="A-12", ward="Ward A", diet="", allergies=""):
    return (seq, dt.datetime(2025, 1, 1), 1, "create", None, name, mrn, room, ward, diet, allergies)


def test_patient_rules(spark):
    forms = spark.createDataFrame([
        _form(1, name="   "),
        _form(2, name="A1"),
        _form(3, name="Doe, J. (Jr)"),
        _form(4, mrn="mrn-1"),
        _form(5, room="ICU/3", ward=""),
        _form(6, allergies="a" * 500),
        _form(7, allergies="a" * 501),
        _form(8, name=" John Doe\t", ward=None),
        _form(8, name=" John Doe\t", ward=None),
        _form(9, name="Zoë Doe"),
    ], PATIENT_DDL)
    got = {r.seq: (r.is_valid, {k: list(v) for k, v in r.errors.items()})
           for r in Q.validate_patients(forms).collect()}
    assert got == {
        1: (False, {"fullName": ["required"]}),
        2: (False, {"fullName": ["too_short", "invalid_chars"]}),
        3: (True, {}),
        4: (False, {"mrn": ["invalid_chars"]}),
        5: (False, {"ward": ["invalid_chars"]}),
        6: (True, {}),
        7: (False, {"allergies": ["too_long"]}),
        8: (True, {}),
        9: (False, {"fullName": ["invalid_chars"]}),
    }
    errs = rows_of(Q.validation_errors(Q.validate_patients(forms)).where("seq = 2"))
    assert sorted(errs) == [(2, "fullName", 1, "Full Name", "too_short"),
                            (2, "fullName", 2, "Full Name", "invalid_chars")]


def test_utf16_length_counts_surrogates(spark):
    # An emoji is two UTF-16 code units, so two of them are four units long.
    forms = spark.createDataFrame([_form(1, allergies="\U0001F600" * 250 + "a")], PATIENT_DDL)
    r = Q.validate_patients(forms).collect()[0]
    assert list(r.errors["allergies"]) == ["too_long", "invalid_chars"]


def test_tiffin_rules(spark):
    ddl = ("seq long, ts timestamp, user_id long, op string, id long, patient_name string, ward string, "
           "food_type string, quantity string, order_date string, notes string, status string")
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, t, 1, "create", None, "Ann", "W", "Vegan", "3", "2025-01-02", None, None),
        (2, t, 1, "create", None, " ", None, "veg", "2.5", "02/01/2025", None, None),
        (3, t, 1, "update", 5, "Ann", "W", " Light ", " 4", "2025-02-30", None, None),
        (4, t, 1, "create", None, "Ann", "W", "Light", "0", "", None, None),
        (5, t, 1, "create", None, "Ann", "W", "Light", "-2", None, None, None),
        (6, t, 1, "create", None, "Ann", "W", "Light", "abc", "2024-12-31", None, None),
        (7, t, 1, "delete", 5, None, None, None, None, None, None, None),
    ]
    got = {r.seq: list(r.errors) for r in
           Q.validate_tiffin_orders(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {1: [], 2: ["patient_name", "ward", "food_type", "quantity", "order_date"],
                   3: ["order_date"], 4: ["quantity", "order_date"],
                   5: ["quantity", "order_date"], 6: ["quantity"]}


def test_load_operational_tables_accounts_for_every_row(spark, odd, tmp_path):
    out = jobs.load_operational_tables(spark, odd, str(tmp_path / "load"))
    distinct = {t: len(duck_rows(f"SELECT DISTINCT * FROM {t}", odd)) for t in operational.LOAD_TABLES}
    total = {t: len(duck_rows(f"SELECT * FROM {t}", odd)) for t in operational.LOAD_TABLES}
    for r in out.collect():
        assert r.rows_read == total[r.table_name]
        assert r.rows_written + r.rows_quarantined == distinct[r.table_name]
    clean = spark.read.parquet(str(tmp_path / "load" / "clean" / "meal_orders.parquet"))
    assert clean.groupBy("id").count().where("count > 1").count() == 0
    assert clean.where("status IS NULL OR waste_percent IS NULL").count() == 0


def test_classify_rows_rules(spark):
    users = spark.createDataFrame([
        (1, "a", "admin", "A"), (1, "a", "admin", "A"),      # an identical copy
        (2, "b", "Nurse", "B"),                              # off-list role
        (3, "c", "nurse", "C"), (3, "c2", "nurse", "C"),     # id shared, content differs
        (4, "d", "kitchen", "D"), (5, "d", "kitchen", "E"),  # username shared
        (6, None, "kitchen", "F"),
    ], "id long, username string, role string, full_name string")
    got = sorted((r.id, r.username, r.reason) for r in operational.classify_rows(users, "users").collect())
    assert got == [(1, "a", None), (2, "b", "enum:role"), (3, "c", "primary_key:id"),
                   (3, "c2", "primary_key:id"), (4, "d", None), (5, "d", "unique:username"),
                   (6, None, "not_null:username")]


def test_seed_only_fills_empty_tables(spark, tmp_path):
    from trayline.sources import schemas
    from trayline.sources.tables import read_table

    def seeded(folder: str, **rows) -> dict:
        for t in ("users", "patients", "menu_items", "meal_orders"):
            spark.createDataFrame(rows.get(t, []), schemas.SCHEMAS[t]).write.parquet(f"{folder}/{t}.parquet")
        return summary(folder)

    def summary(folder: str) -> dict:
        return {r.table_name: (r.seeded, r.rows_after) for r in operational.seed_if_empty(spark, folder).collect()}

    first = str(tmp_path / "s1")
    assert seeded(first) == {"users": (True, 6), "patients": (True, 2), "menu_items": (True, 4), "meal_orders": (True, 4)}
    orders = read_table(spark, first, "meal_orders")
    assert sorted((r.patient_id, r.item_id, r.status) for r in orders.collect()) == [
        (1, 1, "placed"), (1, 2, "in_kitchen"), (2, 3, "out_for_delivery"), (2, 4, "delivered")]
    assert summary(first) == {"users": (False, 6), "patients": (False, 2), "menu_items": (False, 4), "meal_orders": (False, 4)}
    # Menu present but without Fruit Salad: one lookup fails, so no order is seeded.
    found = seeded(str(tmp_path / "s2"), menu_items=[(7, "Oatmeal", "Breakfast", "")])
    assert found["menu_items"] == (False, 1) and found["meal_orders"] == (False, 0)


def test_export_json_round_trip(spark, odd, tmp_path):
    got = rows_of(jobs.export_json(spark, odd, str(tmp_path / "j")))
    want = duck_rows("SELECT ROW_NUMBER() OVER (ORDER BY full_name, id) AS line, * FROM patients "
                     "ORDER BY line", odd)
    assert_same(got, want)
    text = open(next((tmp_path / "j" / "patients").glob("part-*.json"))).read()
    assert '"allergies":null' in text or '"dietary_restrictions":null' in text


def test_export_tiffin_json_round_trip(spark, odd, tmp_path):
    from trayline.plans import worklists
    got = rows_of(jobs.export_tiffin_json(spark, odd, out_dir=str(tmp_path / "t")))
    assert_same(got, rows_of(worklists.filter_tiffin_orders(spark, odd)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_summary_matches_sql(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = rows_of(jobs.load_operational_tables(spark, d, str(tmp_path / "load")))
    assert_same(got, duck_rows(operational.LOAD_OPERATIONAL_TABLES_SQL, d))
