"""Operators without SQL checked against plain-Python versions row by row."""

import csv
import io
import os
import re

import pandas as pd
import pytest

from tests import sequential as seq
from tests.helpers import assert_same, duck_rows, rows_of
from trayline.operators import access, events as E
from trayline.plans import events as event_jobs
from trayline.plans import quality as quality_jobs
from trayline.plans import reports as report_jobs
from trayline.plans import worklists as worklist_jobs
from trayline.sources import operational


def _records(d, table):
    df = pd.read_parquet(os.path.join(d, f"{table}.parquet"))
    return [{k: seq.nn(v) for k, v in r.items()} for r in df.to_dict("records")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_patients_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.seq: {k: list(v) for k, v in r.errors.items()}
           for r in quality_jobs.validate_patients(spark, d).collect()}
    want = {r["seq"]: seq.patient_errors(r) for r in _records(d, "patient_commands")
            if r["op"] in ("create", "update")}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_tiffin_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.seq: list(r.errors) for r in quality_jobs.validate_tiffin_orders(spark, d).collect()}
    foods = {"Vegetarian", "Non-Vegetarian", "Vegan", "Diabetic", "Light"}
    want = {}
    for r in _records(d, "tiffin_commands"):
        if r["op"] not in ("create", "update"):
            continue
        t = {c: seq.js_trim(r[c]) for c in ["patient_name", "ward", "food_type", "quantity", "order_date"]}
        errs = [c for c in ["patient_name", "ward"] if not t[c]]
        if not t["food_type"] or t["food_type"] not in foods:
            errs.append("food_type")
        q = t["quantity"] or ""
        if not (re.fullmatch(r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", q) and float(q) >= 1 and float(q) % 1 == 0):
            errs.append("quantity")
        if seq.iso_date(t["order_date"]) is None:
            errs.append("order_date")
        want[r["seq"]] = errs
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_menu_tags_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = rows_of(worklist_jobs.menu_dietary_tags(spark, d))
    want = []
    for r in _records(d, "menu_items"):
        tags = [seq.js_trim(p) for p in (r["dietary"] or "").split(",")]
        for i, t in enumerate([t for t in tags if t]):
            low = t.lower()
            want.append((r["id"], i + 1, t, "vegan" in low, "vegetarian" in low, "diabetic" in low,
                         "sodium" in low, "gluten" in low))
    assert_same(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_permissions_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.event_id: r.label for r in event_jobs.audit_permissions(spark, d).collect()}
    want = {}
    for r in _records(d, "requests"):
        role, res, act = r["role"], r["resource"], r["method"].lower()
        if not role:
            label = "unauthenticated"
        elif role == "admin":
            label = "allowed"
        else:
            acts = access.PERMISSIONS.get(role, {}).get(res)
            label = "allowed" if acts and (act in acts or "*" in acts) else "forbidden"
        want[r["event_id"]] = label
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_routes_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(rows_of(event_jobs.route_events(spark, d)), duck_rows(E.ROUTE_EVENTS_SQL, d))


def test_seed_summary_matches_sql(spark, odd):
    got = rows_of(quality_jobs.seed_if_empty(spark, odd))
    assert_same(got, duck_rows(operational.SEED_IF_EMPTY_SQL, odd))


def test_csv_export_parses_back_to_report_rows(spark, odd, tmp_path):
    out = str(tmp_path / "csv")
    got = rows_of(report_jobs.export_report_csv(spark, odd, out_dir=out))
    want = rows_of(report_jobs.report_rows(spark, odd, days=30, weeks=12, top=25))
    assert sorted(got) == sorted(want)
    files = [f for f in os.listdir(os.path.join(out, "report.csv")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, "report.csv", files[0]), newline="") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[0] == ["Section", "Label", "Count"]
    assert all(len(row) == 3 for row in parsed)
    assert [tuple(r) for r in parsed[1:]] == [w[1:] for w in sorted(want)]


def test_bundle_sections_match_report_rows(spark, odd, tmp_path):
    bundle = rows_of(report_jobs.report_bundle(spark, odd, out_dir=str(tmp_path / "b")))
    rows = sorted(rows_of(report_jobs.report_rows(spark, odd)))
    names = {"daily": "Daily", "weekly": "Weekly", "top_dish": "TopDish", "dietary": "Dietary",
             "waste": "Waste"}
    assert len(bundle) == len(rows)
    for section in names:
        labels = [b[2] for b in sorted((b for b in bundle if b[0] == section), key=lambda b: b[1])]
        expect = [r[2] for r in rows if r[1] == names[section]]
        assert [("null" if x is None else x) for x in labels] == expect
