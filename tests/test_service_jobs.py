"""The jobs that join several parts: status history, cascades, workbook, log audit, nightly refresh."""

import datetime as dt
import os

import pytest

from tests.helpers import assert_same, duck_rows, rows_of
from trayline.operators import changes as C, reports as R, service_audit, worklists as W
from trayline.plans import changes, reports, worklists
from trayline.sources import schemas
from trayline.sources.audit_table import read_audit

CASES = [
    (changes.order_status_history, C.ORDER_STATUS_HISTORY_SQL),
    (changes.propagate_staff_and_dish_deletes, C.DISH_AND_STAFF_DELETES_SQL),
    (reports.report_workbook_values, R.WASTE_SHEET_SQL),
    (worklists.dashboard_recent_labels, W.DASHBOARD_LABELS_SQL),
    (worklists.unmet_diets, W.UNMET_DIETS_SQL),
]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, tables)), duck_rows(sql, tables))


def test_wide_waste_holds_every_cell(spark, odd):
    wide = {(r.day, ward, value) for r in reports.waste_matrix_wide(spark, odd).collect() for ward, value in r.waste.items()}
    assert wide == {(r.day, r.ward, r.waste_percent or 0.0) for r in reports.waste_matrix(spark, odd).collect()}


def test_workbook_waste_equals_its_sheet(spark, odd):
    rows = reports.report_bundle_workbook(spark, odd).collect()
    assert list(dict.fromkeys(r.section for r in rows)) == R.SHEET_NAMES
    rows = [r for r in rows if r.section == "Waste"]
    sheet = reports.report_workbook_values(spark, odd).collect()
    assert sorted((r.label, r.value) for r in rows) == sorted(
        (f"{r.day} | {r.ward}", float(r.waste_percent)) for r in sheet)


def test_nightly_refresh_writes_each_audit_row_once(spark, sf0001, tmp_path):
    first, second = (rows_of(changes.nightly_refresh(spark, sf0001, str(tmp_path / run))) for run in "ab")
    assert first and first == second
    one, two = (read_audit(spark, str(tmp_path / run / "audit_logs")) for run in "ab")
    assert one.count() == one.select("source", "source_id").distinct().count() == two.count()
    with pytest.raises(Exception, match="(?i)already exists"):
        changes.nightly_refresh(spark, sf0001, str(tmp_path / "a"))


def test_log_audit_rules(spark):
    """Small logs made up for this test."""
    at = dt.datetime(2025, 1, 1, 12)
    day = dt.timedelta(hours=24)

    def table(schema, *rows):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    users = table(schemas.USERS, dict(id=7, username="nurse1", role="nurse"))
    attempt = dict(ts=at, username="nurse1", portal="hospital", password_ok=True)
    attempts = table(schemas.LOGIN_ATTEMPTS, dict(attempt, event_id=1, channel="api"), dict(attempt, event_id=2, channel="form"),
                     dict(attempt, event_id=3, channel="api", password_ok=False))
    out = dict(ts=at, method="POST", route="/api/auth/logout", token_id="t")
    requests = table(schemas.REQUESTS, dict(out, event_id=1, token_issued_at=at), dict(out, event_id=2, token_issued_at=at - day),
                     dict(out, event_id=3, route="/logout", role="nurse"), dict(out, event_id=4, route="/logout", role=""),
                     dict(out, event_id=5, method="GET"))
    event = dict(channel="socket", socket_id="s", actor=(7, "nurse1", "kitchen", "N"), payload='{"status": "delivered"}')
    events = table(schemas.SERVICE_EVENTS, dict(event, event_id=1, ts=at, kind="authenticate"),
                   dict(event, event_id=2, ts=at, kind="order-status-update"),
                   dict(event, event_id=3, ts=at, kind="emergency-notification", channel="http"),
                   dict(event, event_id=4, ts=at + day, kind="disconnect", actor=None),
                   dict(event, event_id=5, ts=at + 2 * day, kind="disconnect"))
    got = service_audit.audit_service_logs(attempts, users, requests, events)
    assert sorted((r.source, r.event_id, r.action, r.entity_id, r.details) for r in got.collect()) == [
        ("login_attempts", 1, "api_login", 7, "hospital"),
        ("requests", 1, "api_logout", None, ""), ("requests", 3, "logout", None, ""),
        ("service_events", 1, "socket_authenticated", 7, '{"socketId":"s"}'),
        ("service_events", 2, "order_status_update", 7, '{"status": "delivered"}'),
        ("service_events", 4, "socket_disconnected", 7, '{"socketId":"s"}')]
