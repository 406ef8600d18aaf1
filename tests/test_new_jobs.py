"""Presence over time, addresses, tracks, notices, raw paths, searches, text extracts and the forecast."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows_of
from trayline.operators import access, reports
from trayline.plans import changes, events, reports as report_jobs, worklists
from trayline.sources import schemas
from trayline.sources.tables import read_table
from trayline.sources.text_extracts import load_text_extract


def connections(spark, folder):
    rows = events.track_presence(spark, folder).select("role", "connected_at", "disconnected_at").collect()
    return [(r.role, r.connected_at, r.disconnected_at) for r in rows]


def open_at(rows, at):
    return Counter(role for role, start, end in rows if start <= at and (end is None or end > at))


def test_open_connections_over_time(spark, odd):
    rows = connections(spark, odd)
    moments = {(role, at) for role, start, end in rows for at in (start, end) if at}
    want = {(role, at): (open_at(rows, at)[role], open_at(rows, at).total()) for role, at in moments}
    got = events.presence_timeline(spark, odd).collect()
    assert {(r.role, r["at"]): (r.connections, r.total) for r in got} == want and len(got) == len(want)


def test_open_connections_at_status_requests(spark, odd):
    rows = connections(spark, odd)
    asked = read_table(spark, odd, "requests").where("method = 'GET' AND route = '/api/realtime/status'")
    valid = events.audit_token_use(spark, odd).where("label = 'VALID'")
    want = {r.event_id: r.ts for r in asked.join(valid, "event_id").collect()}
    got = events.presence_at_status_requests(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        users = {"null" if k is None else k: v for k, v in open_at(rows, want[r.event_id]).items()}
        assert (r.ts, r.user_counts, r.connected_users) == (want[r.event_id], users, sum(users.values()))


def test_login_report_by_address(spark, odd):
    attempts = read_table(spark, odd, "login_attempts").distinct().join(events.classify_logins(spark, odd), "event_id")
    by_ip = defaultdict(list)
    for r in attempts.orderBy("ts", "event_id").collect():
        by_ip[r.ip].append(r)
    want = []
    for ip, rows in by_ip.items():
        tries, longest = 0, None
        for r in rows:
            longest, tries = (max(longest or 0, tries), 0) if r.outcome == "success" else (longest, tries + 1)
        outcomes = Counter(r.outcome for r in rows)
        good, limited = outcomes["success"], outcomes["rate_limited"]
        want.append((ip, len(rows), good, len(rows) - good - limited, limited, len({r.username for r in rows}), longest))
    assert_same(rows_of(events.login_report_by_address(spark, odd)), want)


def test_delivery_tracks(spark, odd):
    import json
    accepted = {r.event_id for r in events.ingest_events(spark, odd).where("accepted").collect()}
    days = defaultdict(list)
    rows = read_table(spark, odd, "service_events").where("kind = 'delivery-location-update'").distinct()
    for r in rows.orderBy("ts", "event_id").collect():
        if r.event_id in accepted:
            p = json.loads(r.payload)
            place = p.get("latitude"), p.get("longitude")
            if all(type(v) in (int, float) for v in place) and abs(place[0]) <= 90 and abs(place[1]) <= 180:
                days[r.actor.id if r.actor else None, r.ts.date()].append((r.ts, *place, p.get("orderId")))

    def way(a, b):
        lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    got = {(r.user_id, r.day): r for r in events.delivery_tracks(spark, odd).collect()}
    assert got.keys() == days.keys() and got
    for k, track in days.items():
        r, last = got[k], track[-1]
        assert (r.positions, r.first_at, r.last_at, r.last_latitude, r.last_longitude) == (len(track), track[0][0], *last[:3])
        assert r.last_order_id == (last[3] if type(last[3]) is int else None)
        assert r.distance_km == pytest.approx(sum(way(a[1:3], b[1:3]) for a, b in zip(track, track[1:])), abs=1e-6)


def test_audit_trail_runs_twice(spark, odd, tmp_path):
    path = str(tmp_path / "audit")
    first = changes.audit_trail(spark, odd, path).collect()
    assert len({(r.source, r.source_id) for r in first}) == len(first)
    assert {r.source for r in first} == {"order_commands", "patient_commands", "tiffin_commands", "login_attempts",
                                         "requests", "service_events"}
    assert sorted(map(repr, changes.audit_trail(spark, odd, path).collect())) == sorted(map(repr, first))
    low, high = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 8)
    week = Counter((r.user_id, r.entity, r.action) for r in first if low <= r.created_at < high)
    assert {(r.user_id, r.entity, r.action): r.actions for r in changes.staff_activity(spark, odd).collect()} == dict(week)


def test_cancelled_orders_are_announced_once(spark, odd):
    history = changes.order_status_history(spark, odd).where("to_status = 'cancelled'").collect()
    want = [(r.seq, r.changed_at, "orders-room", "order-cancelled", r.order_id, r.changed_by)
            for r in history if r.from_status != "cancelled"]
    got = [tuple(r) for r in changes.cancelled_order_notices(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_raw_paths(spark):
    """Made-up requests."""
    cases = [("POST", "/ORDERS/17/STATUS", "kitchen", "/orders/:id/status", "allowed"),
             ("GET", "/orders/17/status", "kitchen", None, "not_found"), ("GET", "/orders/?a=/b?c", "x", "/orders", "allowed"),
             ("GET", "/orders//", "x", None, "not_found"), ("POST", "/orders//status", "admin", None, "not_found"),
             ("POST", "/orders/../status", "nurse", "/orders/:id/status", "forbidden"), ("GET", "", "x", None, "not_found"),
             ("GET", "/admin/reports/export.csv", None, "/admin/reports/export.csv", "unauthenticated"),
             ("get", "/orders", "x", None, "not_found"), ("PUT", "/api/tiffin-orders/:id", "admin", "/api/tiffin-orders/:id", "allowed"),
             ("GET", None, "x", None, "not_found"), ("GET", "/menu/7", "x", None, "not_found")]
    rows = spark.createDataFrame([(i, c[2], c[0], c[1]) for i, c in enumerate(cases)],
                                 "event_id long, role string, method string, path string")
    got = access.audit_raw_paths(rows.union(rows)).orderBy("event_id").collect()
    assert [(r.path, r.route, r.label) for r in got] == [(c[1], c[3], c[4]) for c in cases]


def test_listed_patterns_keep_their_label(spark, odd):
    requests = read_table(spark, odd, "requests")
    raw = access.audit_raw_paths(requests.withColumn("path", F.replace("route", F.lit(":id"), F.lit("9"))))
    assert_same(rows_of(raw.select("event_id", "label")), rows_of(events.audit_route_access(spark, odd)))


def test_lists_of_patients_are_not_broadcast(spark, sf001, capsys):
    worklists.search_patients_for_forms(spark, sf001).explain()
    inside, listed = [], []
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        inside = [d for d in inside if d < depth] + [depth] * ("BroadcastExchange" in line)
        listed += [line] * ("explode(" in line)
        assert not (inside and "explode(" in line)
    assert listed


def test_damaged_records_leave_others_alone(spark, tmp_path):
    """Made-up extract with odd texts, a short record and values of the wrong kind."""
    tail = "2025-01-01 10:00:00.123456,2025-01-01 10:00:00,7,\"unknown\",0,"
    lines = ['1,2,3,"a ""b"", c\nd\r\n e ","placed",' + tail, "2,5", '3,2,3,"",,' + tail, '4,2,x,"n\n\n","placed",' + tail,
             '5,2,3,,"placed",' + tail.replace("2025-01-01", "2024-13-45", 1), '6,2,3," ","null",' + tail]
    (tmp_path / "extract").mkdir()
    (tmp_path / "extract" / "part-0.csv").write_text("\n".join(lines) + "\n", newline="")
    got = load_text_extract(spark, str(tmp_path / "extract"), schemas.MEAL_ORDERS, "id", str(tmp_path / "out")).collect()
    rows = {r.id: (r.reason, r.special_instructions, r.status, r.patient_id) for r in got}
    assert rows == {1: (None, 'a "b", c\nd\r\n e ', "placed", 2), 2: ("missing_columns", None, None, None), 3: (None, "", None, 2),
                    4: ("bad_value", None, None, None), 5: ("bad_value", None, None, None), 6: (None, " ", "null", 2)}
    assert {r.created_at for r in got if not r.reason} == {dt.datetime(2025, 1, 1, 10, 0, 0, 123456)}
    apart = {r.id: r.record for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert apart == {2: lines[1], 4: lines[3], 5: lines[4]}


def test_forecast_beats_last_week(spark, sf001):
    orders, menu = read_table(spark, sf001, "meal_orders"), read_table(spark, sf001, "menu_items")
    counts = Counter((r.item_id, r.created_at.date()) for r in orders.select("id", "item_id", "created_at").distinct().collect())
    got = report_jobs.forecast_dish_orders(spark, sf001).collect()
    assert len(got) == 7 * menu.count() == len({(r.item_id, r.day) for r in got})
    own = sum((r.expected - counts[r.item_id, r.day]) ** 2 for r in got)
    repeated = sum((counts[r.item_id, r.day - dt.timedelta(7)] - counts[r.item_id, r.day]) ** 2 for r in got)
    assert own < repeated
    earlier = reports.forecast_dish_orders(orders.where("created_at < '2025-01-08'"), menu)
    assert_same(rows_of(earlier), rows_of(report_jobs.forecast_dish_orders(spark, sf001)))
