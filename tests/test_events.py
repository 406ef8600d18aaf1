import datetime as dt
import os

import pandas as pd
import numpy as np
import pytest

from tests.helpers import assert_same, duck_rows, rows_of
from trayline.operators import access, events as E
from trayline.plans import events as jobs

CASES = [
    ("ingest_events", E.INGEST_EVENTS_SQL),
    ("route_broadcasts", E.ROUTE_BROADCASTS_SQL),
    ("track_presence", E.TRACK_PRESENCE_SQL),
    ("presence_by_role", E.PRESENCE_BY_ROLE_SQL),
    ("sessionize_activity", E.SESSIONIZE_ACTIVITY_SQL),
    ("route_private_messages", E.ROUTE_PRIVATE_MESSAGES_SQL),
    ("audit_route_access", access.AUDIT_ROUTE_ACCESS_SQL),
    ("audit_token_use", access.AUDIT_TOKEN_USE_SQL),
    ("notification_feed", E.NOTIFICATION_FEED_SQL),
    ("room_membership", E.ROOM_MEMBERSHIP_SQL),
    ("audit_permissions", access.AUDIT_PERMISSIONS_SQL),
    ("classify_logins", access.CLASSIFY_LOGINS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_events_match_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(getattr(jobs, name)(spark, d)), duck_rows(sql, d))


def test_limiter_fold_boundaries():
    # Attempts at seconds 0, 1, 2, 3, 4, 5, 899, 900, 900.5 and 901.
    secs = [0, 1, 2, 3, 4, 5, 899, 900, 900.5, 901]
    flags = access.admit_in_order(np.array([int(s * 1_000_000) for s in secs]))
    rejected = [s for s, f in zip(secs, flags) if not f]
    assert rejected == [5, 899, 900.5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_login_outcomes_match_one_by_one(spark, request, which):
    odd = request.getfixturevalue(which)
    got = {r.event_id: (r.admitted, r.outcome, r.user_type)
           for r in jobs.classify_logins(spark, odd).collect()}
    attempts = pd.read_parquet(os.path.join(odd, "login_attempts.parquet")).drop_duplicates("event_id")
    users = pd.read_parquet(os.path.join(odd, "users.parquet")).sort_values("id")
    roles = dict(zip(users["username"], users["role"]))
    attempts = attempts.sort_values(["ts", "event_id"])
    kept = {}
    want = {}
    for a in attempts.itertuples():
        role = roles.get(a.username)
        pw = None if pd.isna(a.password_ok) else bool(a.password_ok)
        portal = None if pd.isna(a.portal) else a.portal
        if a.channel == "form":
            t = a.ts.value // 1000
            window = [k for k in kept.get(a.ip, []) if k > t - 900_000_000]
            admitted = len(window) < 5
            if admitted:
                window.append(t)
            kept[a.ip] = window
            if not admitted:
                out = "rate_limited"
            elif (role is None or portal not in ("mess", "hospital")
                  or (portal == "mess" and role != "admin") or (portal == "hospital" and role == "admin")):
                out = "invalid_role"
            elif portal == "mess" and pw is None:
                out = "missing_password_hash"
            elif pw is not True:
                out = "invalid_password"
            else:
                out = "success"
        else:
            admitted = True
            if role is None or pw is not True:
                out = "INVALID_CREDENTIALS"
            elif (portal == "mess" and role != "admin") or (portal == "hospital" and role == "admin"):
                out = "INSUFFICIENT_PRIVILEGES"
            else:
                out = "success"
        utype = None
        if out == "success":
            utype = "mess_owner" if portal == "mess" else ("receptionist" if role == "receptionist" else "hospital")
        want[a.event_id] = (admitted, out, utype)
    assert got == want


def test_limiter_on_a_burst(spark):
    base = dt.datetime(2025, 1, 1)
    secs = [0, 1, 2, 3, 4, 5, 899, 900, 900.5, 901]
    rows = [(i, base + dt.timedelta(seconds=s), "203.0.113.66", "form", "hospital", "nurse1", True)
            for i, s in enumerate(secs)]
    # The same times from another address over the API are never limited.
    rows += [(100 + i, base + dt.timedelta(seconds=s), "198.51.100.7", "api", "hospital", "nurse1", True)
             for i, s in enumerate(secs)]
    rows.append(rows[3])
    attempts = spark.createDataFrame(rows, "event_id long, ts timestamp, ip string, channel string, "
                                           "portal string, username string, password_ok boolean")
    users = spark.createDataFrame([(1, "nurse1", "nurse", "Nurse Joy")],
                                  "id long, username string, role string, full_name string")
    got = {r.event_id: r.outcome for r in access.classify_logins(attempts, users).collect()}
    limited = sorted(secs[i] for i, o in got.items() if o == "rate_limited")
    assert limited == [5, 899, 900.5]
    assert all(got[100 + i] == "success" for i in range(len(secs)))


def test_room_membership_rules(spark):
    ev = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 1, 9), "socket", "authenticate", "s1", (1, "a", "admin", "A"), "{}"),
        (2, dt.datetime(2025, 1, 1, 10), "socket", "join-room", "s1", (1, "a", "admin", "A"), '"kitchen-room"'),
        (3, dt.datetime(2025, 1, 1, 10), "socket", "join-room", "s1", (1, "a", "admin", "A"), '"lobby"'),
        (4, dt.datetime(2025, 1, 1, 11), "socket", "disconnect", "s1", None, None),
        (5, dt.datetime(2025, 1, 1, 12), "socket", "join-room", "s1", (1, "a", "admin", "A"), '"nurse-room"'),
        (6, dt.datetime(2025, 1, 1, 9), "socket", "authenticate", "s2", (2, "n", "nurse", "N"), "{}"),
        (7, dt.datetime(2025, 1, 1, 10), "socket", "join-room", "s2", (2, "n", "nurse", "N"), '"admin-room"'),
        (8, dt.datetime(2025, 1, 1, 9), "socket", "authenticate", "s3", (3, "c", "chef", "C"), "{}"),
    ], "event_id long, ts timestamp, channel string, kind string, socket_id string, "
       "actor struct<id:long,username:string,role:string,full_name:string>, payload string")
    got = sorted((r.socket_id, r.room, r.joined_at.hour, r.left_at.hour if r.left_at else None)
                 for r in E.room_membership(ev, E.track_presence(ev)).collect())
    assert got == [
        ("s1", "admin-room", 9, 11), ("s1", "kitchen-room", 10, 11), ("s1", "notifications-room", 9, 11),
        ("s1", "orders-room", 9, 11),
        ("s2", "notifications-room", 9, None), ("s2", "nurse-room", 9, None), ("s2", "orders-room", 9, None),
        ("s3", "notifications-room", 9, None), ("s3", "orders-room", 9, None),
    ]


def test_session_gap_of_exactly_eight_hours_stays(spark):
    base = dt.datetime(2025, 1, 1)
    req = spark.createDataFrame(
        [(1, base, "s"), (2, base + dt.timedelta(hours=8), "s"),
         (3, base + dt.timedelta(hours=16, seconds=1), "s"), (3, base + dt.timedelta(hours=16, seconds=1), "s")],
        "event_id long, ts timestamp, session_id string")
    got = sorted((r.session_start, r.requests) for r in E.sessions(req).collect())
    assert got == [(base, 2), (base + dt.timedelta(hours=16, seconds=1), 1)]


def test_one_token_with_most_requests(spark):
    """A busy token, revoked twice: labels follow the latest revocation, to the microsecond."""
    day = dt.timedelta(hours=24)
    first, second = dt.datetime(2025, 1, 1, 10, 30), dt.datetime(2025, 1, 3, 8)
    tick = dt.timedelta(microseconds=1)
    times = {first - tick: "VALID", first: "TOKEN_REVOKED", first + day - tick: "TOKEN_REVOKED",
             first + day: "VALID", second: "TOKEN_REVOKED", second + day: "VALID"}
    times |= {first + dt.timedelta(minutes=i): "TOKEN_REVOKED" for i in range(1, 1000)}
    requests = [(i, ts, "busy", ts) for i, ts in enumerate(times)] + [(-1, first, None, first), (-2, first, "old", first - day)]
    labels = access.audit_token_use(
        spark.createDataFrame(requests, "event_id long, ts timestamp, token_id string, token_issued_at timestamp"),
        spark.createDataFrame([("busy", first), ("busy", first), ("busy", second), (None, first)],
                              "token_id string, revoked_at timestamp"))
    assert {r.event_id: r.label for r in labels.collect()} == {
        **dict(enumerate(times.values())), -1: "NO_TOKEN", -2: "INVALID_TOKEN"}


def test_private_messages_reach_open_connections_only(spark):
    at = dt.datetime(2025, 1, 1, 12)
    hour = dt.timedelta(hours=1)
    actor = (1, "a", "admin", "A")
    ev = spark.createDataFrame([
        (1, at, "socket", "authenticate", "s1", actor, "{}"),
        (2, at + 30 * hour, "socket", "disconnect", "s1", actor, "{}"),
        (3, at + hour, "socket", "authenticate", "s2", actor, "{}"),
        (4, at + 29 * hour, "socket", "private-message", "s1", actor, '{"userId": 1}'),
        (5, at + 30 * hour, "socket", "private-message", "s1", actor, '{"userId": 1}'),
        (6, at, "socket", "private-message", "s1", actor, '{"userId": 1}'),
        (7, at + 90 * hour, "socket", "private-message", "s1", actor, '{"userId": 1}'),
    ], "event_id long, ts timestamp, channel string, kind string, socket_id string, "
       "actor struct<id:long,username:string,role:string,full_name:string>, payload string")
    got = sorted((r.event_id, r.socket_id) for r in E.route_private_messages(ev, E.track_presence(ev)).collect())
    assert got == [(4, "s1"), (4, "s2"), (5, "s2"), (6, "s1"), (7, "s2")]
