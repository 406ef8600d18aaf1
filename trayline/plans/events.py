"""Event, presence, session and access-audit jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import access, events as ev
from trayline.session import apply_defaults
from trayline.sources.tables import once, read_table


def _read(spark: SparkSession, tables_dir: str, *names: str):
    apply_defaults(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each socket or HTTP event, with the first failing check as reason."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.ingest_events(e)


def route_broadcasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms each accepted system broadcast goes to, with its type."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.route_broadcasts(e)


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room messages (outbox rows) that accepted events cause."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.route_events(e).select("event_id", "ts", "room", "event")


def notification_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox messages as user notifications with severity and an acknowledgement flag."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.notification_feed(ev.route_events(e)).select(
        "event_id", "room", "event", "severity", "needs_ack")


def track_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One interval per socket connection, from authentication to disconnect."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.track_presence(e)


def presence_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open connections per role and in total at the end of the log."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.presence_by_role(ev.track_presence(e))


def room_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms each connection belongs to and for how long."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.room_membership(e, ev.track_presence(e))


def route_private_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections each accepted private message is delivered to."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.route_private_messages(e, ev.track_presence(e))


def sessionize_activity(spark: SparkSession, tables_dir: str, as_of="2025-01-08 00:00:00") -> DataFrame:
    """Idle-timeout sessions per session id with age, remaining time and validity at as_of."""
    (r,) = _read(spark, tables_dir, "requests")
    return ev.session_status(ev.sessions(r), as_of)


def audit_route_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request labelled not_found, unauthenticated, forbidden or allowed by the route
    policy."""
    (r,) = _read(spark, tables_dir, "requests")
    return access.audit_route_access(r)


def audit_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request labelled by the role/resource/action permission map."""
    (r,) = _read(spark, tables_dir, "requests")
    return access.audit_permissions(r)


def audit_token_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's token labelled missing, revoked, expired or valid."""
    r, v = _read(spark, tables_dir, "requests", "revocations")
    return access.audit_token_use(r, v)


def classify_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limiter decision, outcome and user type of every login attempt."""
    a, u = _read(spark, tables_dir, "login_attempts", "users")
    return access.classify_logins(a, u)


def presence_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open connections per role, and over all roles, after every connect and disconnect."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.open_connections_over_time(ev.track_presence(e))


def presence_at_status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each real-time status request with a valid token was answered: the open
    connections in total and per role."""
    r, v, e = _read(spark, tables_dir, "requests", "revocations", "service_events")
    asked = r.where("method = 'GET' AND route = '/api/realtime/status'")
    valid = access.audit_token_use(asked, v).where("label = 'VALID'")
    return ev.presence_at(once(asked.select("event_id", "ts"), "event_id").join(valid, "event_id"), ev.track_presence(e))


def delivery_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each delivery person went each day: positions, distance, last place and order."""
    (e,) = _read(spark, tables_dir, "service_events")
    return ev.delivery_tracks(e)


def login_report_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, failures, lockouts and tried usernames of each address, and the most failures
    in a row before a success."""
    a, u = _read(spark, tables_dir, "login_attempts", "users")
    return access.login_report_by_address(a, access.classify_logins(a, u))
