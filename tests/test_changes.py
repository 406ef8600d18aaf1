import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import sequential as seq
from tests.helpers import norm
from trayline.plans import changes as jobs
from trayline.sources.audit_table import read_audit


def _pd(d, name):
    df = pd.read_parquet(os.path.join(d, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_localize(None) if df[c].dt.tz is not None else df[c]
    return df.astype(object).where(df.notna(), None)


def _as_rows(snap: dict, cols):
    out = []
    for r in snap.values():
        row = []
        for c in cols:
            v = r.get(c)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if hasattr(v, "date") and type(v).__name__ == "date":
                pass
            row.append(norm(v))
        out.append(tuple(row))
    return sorted(out, key=lambda t: t[0])


def _spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda t: t[0])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_batch_equals_one_by_one(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = jobs.apply_order_commands(spark, d, str(tmp_path / "o"))
    snap, audit, outbox = seq.apply_orders(_pd(d, "meal_orders"), _pd(d, "order_commands"), _pd(d, "users"),
                                   _pd(d, "patients"), _pd(d, "menu_items"))
    assert _spark_rows(got) == _as_rows(snap, got.columns)
    aud = spark.read.parquet(str(tmp_path / "o" / "audit_logs"))
    assert sorted((r.source_id, r.entity_id, r.action) for r in aud.collect()) == sorted(audit)
    box = spark.read.parquet(str(tmp_path / "o" / "outbox"))
    assert sorted((r.event_id, r.room, r.event) for r in box.collect()) == sorted(outbox)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_patient_batch_equals_one_by_one(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = jobs.apply_patient_commands(spark, d, str(tmp_path / "p"))
    snap = seq.apply_patients(_pd(d, "patients"), _pd(d, "patient_commands"), _pd(d, "users"),
                              _pd(d, "meal_orders"))
    assert _spark_rows(got) == _as_rows(snap, got.columns)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tiffin_batch_equals_one_by_one(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = jobs.apply_tiffin_commands(spark, d, str(tmp_path / "t"))
    snap = seq.apply_tiffin(_pd(d, "tiffin_orders"), _pd(d, "tiffin_commands"), _pd(d, "users"))
    assert _spark_rows(got) == _as_rows(snap, got.columns)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_batch_matches_sql(spark, request, which, tmp_path):
    from tests.helpers import assert_same, duck_rows, rows_of
    from trayline.operators import changes
    d = request.getfixturevalue(which)
    got = jobs.apply_order_commands(spark, d, str(tmp_path / "o"))
    assert_same(rows_of(got), duck_rows(changes.APPLY_ORDER_COMMANDS_SQL, d))
    audit = spark.read.parquet(str(tmp_path / "o" / "audit_logs"))
    assert_same(rows_of(audit.select("source_id", "entity", "entity_id", "action", "details", "user_id", "created_at")),
                duck_rows(changes.BUILD_AUDIT_LOG_SQL, d))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tiffin_batch_matches_sql(spark, request, which, tmp_path):
    from tests.helpers import assert_same, duck_rows, rows_of
    from trayline.operators import changes
    d = request.getfixturevalue(which)
    got = jobs.apply_tiffin_commands(spark, d, str(tmp_path / "t"))
    assert_same(rows_of(got), duck_rows(changes.APPLY_TIFFIN_COMMANDS_SQL, d))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_patient_batch_matches_sql(spark, request, which, tmp_path):
    from tests.helpers import assert_same, duck_rows, rows_of
    from trayline.operators import changes
    d = request.getfixturevalue(which)
    got = jobs.apply_patient_commands(spark, d, str(tmp_path / "p"))
    assert_same(rows_of(got), duck_rows(changes.APPLY_PATIENT_COMMANDS_SQL, d))


def test_a_given_record_number_is_taken(spark):
    """Made-up forms: the second types the number that the first was given, the fifth that of the third,
    which has it only because the second was rejected."""
    from trayline.operators import changes
    from trayline.sources import schemas
    users = spark.createDataFrame([(1, "admin", "admin", "A")], schemas.USERS)
    mrns = ["", "MRN-0000000000001", None, "MRN-0000000000009", "MRN-0000000000002", "MRN-0000000000004", ""]
    rows = [(i, "create", 1, m, "Jane Doe", "A-1") for i, m in enumerate(mrns)]
    commands = spark.createDataFrame(rows, "seq long, op string, user_id long, mrn string, full_name string, room_number string")
    commands = commands.select(*[F.col(f.name) if f.name in commands.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in schemas.PATIENT_COMMANDS.fields])
    got = changes.apply_patient_commands(spark.createDataFrame([], schemas.PATIENTS), commands, users,
                                         spark.createDataFrame([], schemas.MEAL_ORDERS))
    assert {r.id: r.mrn[-2:] for r in got["snapshot"].collect()} == {1: "01", 2: "02", 3: "09", 4: "04", 5: "05"}
    assert [(r.seq, r.reason) for r in got["rejected"].orderBy("seq").collect()] == [(1, "duplicate_mrn"), (4, "duplicate_mrn")]


def test_blank_status_of_an_update_is_pending(spark):
    from trayline.operators import changes
    from trayline.sources import schemas
    users = spark.createDataFrame([(1, "r", "receptionist", "R")], schemas.USERS)
    now = dt.datetime(2025, 1, 1)
    order = (7, "P", "W", "Vegan", 1, now.date(), "ready", now, now, 1, "")
    form = {"ts": now, "user_id": 1, "id": 7, "patient_name": "P", "ward": "W", "food_type": "Vegan", "quantity": "1e1",
            "order_date": "2025-01-02", "notes": None}
    commands = spark.createDataFrame([{**form, "seq": 1, "op": "update", "status": ""}, {**form, "seq": 2, "op": "status", "status": ""}],
                                     schemas.TIFFIN_COMMANDS)
    got = changes.apply_tiffin_commands(spark.createDataFrame([order], schemas.TIFFIN_ORDERS), commands, users)
    assert [(r.status, r.quantity) for r in got["snapshot"].collect()] == [("pending", 10)]
    assert [(r.seq, r.reason) for r in got["rejected"].collect()] == [(2, "bad_status")]


def test_batches_share_one_audit_table(spark, sf0001, tmp_path):
    audit = str(tmp_path / "audit")
    jobs.build_audit_log(spark, sf0001, audit)
    orders = read_audit(spark, audit).count()
    jobs.apply_tiffin_commands(spark, sf0001, str(tmp_path / "t"), audit)
    both = read_audit(spark, audit).count()
    everything = jobs.audit_trail(spark, sf0001, audit).count()
    assert 0 < orders < both < everything == jobs.audit_trail(spark, sf0001, audit).count()
    assert read_audit(spark, audit).select("source", "source_id").distinct().count() == everything
