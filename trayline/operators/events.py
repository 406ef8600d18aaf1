"""Socket and HTTP events: acceptance, routing, presence and sessions.

Routing is stateless and row-local, so the same functions serve batch jobs
and streaming queries.  Presence and sessions need events in time order per
socket or session; they use ``trayline.operators.sequences`` so a busy
socket or session is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.operators.routing import (ROLE_ROOMS, created_routes, everyone_routes, parse_payload,
                                        route, status_routes, target_rooms)
from trayline.operators.sequences import carry_forward, next_in_order, running_total
from trayline.sources.schemas import ROOMS
from trayline.sources.tables import once

# Kinds whose payload need not be a JSON object.
FREE_PAYLOAD_KINDS = ["authenticate", "disconnect", "join-room", "menu-reloaded"]
EARTH_RADIUS_KM = 6371.0
STATUS_ROLES = ["kitchen", "delivery", "admin"]


def rejection_reason(kind: Column, channel: Column, actor: Column, payload: Column,
                     message: Column) -> Column:
    """First failing check of an event, or NULL when it is accepted."""
    role = actor.getField("role")
    # As the only element of an array, so that text behind the object counts.
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    is_object = F.coalesce(F.json_object_keys(payload).isNotNull() & alone, F.lit(False))
    forbidden = F.coalesce(
        ((kind == "order-status-update") & ~role.isin(*STATUS_ROLES)) |
        ((kind == "delivery-location-update") & (role != F.lit("delivery"))) |
        ((kind == "system-broadcast") & (role != F.lit("admin"))), F.lit(False))
    # A NULL role compares as unknown; an authenticated actor without a role
    # is refused where a role is required.
    forbidden = forbidden | (kind.isin("order-status-update", "delivery-location-update",
                                       "system-broadcast") & role.isNull())
    missing_message = ((channel == "http") & kind.isin("emergency-notification", "system-broadcast") &
                       F.coalesce(message == F.lit(""), F.lit(True)))
    return (F.when(actor.isNull() & (kind != "authenticate"), F.lit("unauthenticated"))
            .when(~kind.isin(*FREE_PAYLOAD_KINDS) & ~is_object, F.lit("bad_payload"))
            .when(forbidden, F.lit("forbidden"))
            .when(missing_message, F.lit("missing_message")))


def parsed(events: DataFrame) -> DataFrame:
    """Events with the parsed payload ``p`` and the rejection ``reason``."""
    e = events.withColumn("p", parse_payload(F.col("payload")))
    return e.withColumn("reason", rejection_reason(F.col("kind"), F.col("channel"), F.col("actor"),
                                                   F.col("payload"), F.col("p.message")))


def ingest_events(events: DataFrame) -> DataFrame:
    """(event_id, accepted, reason) once per event."""
    e = parsed(once(events, "event_id"))
    return e.select("event_id", F.col("reason").isNull().alias("accepted"), "reason")


def event_routes(kind: Column, channel: Column, p: Column) -> Column:
    """Array of (room, event) messages an accepted event causes."""
    rooms = target_rooms(p.getField("targetRoles"))
    broadcast = F.transform(rooms, lambda r: route(r, F.lit("system-notification")))
    return (F.when(kind == "order-created", created_routes())
            .when(kind == "order-status-update", status_routes(p.getField("status"), channel))
            .when(kind.isin("consumption-recorded", "menu-reloaded"), everyone_routes("orders:updated"))
            .when(kind == "delivery-location-update",
                  F.array(route("admin-room", "delivery-location-updated"),
                          route("nurse-room", "delivery-location-updated")))
            .when(kind == "emergency-notification",
                  F.array(route("*", "emergency-notification"), route("admin-room", "admin-alert")))
            .when(kind == "system-broadcast", broadcast)
            .otherwise(F.array().cast("array<struct<room:string,event:string>>")))


def broadcast_type(p: Column) -> Column:
    return F.coalesce(p.getField("type"), F.lit("info"))


def route_events(events: DataFrame) -> DataFrame:
    """Outbox rows (event_id, ts, room, event, type, priority, payload) for
    accepted events."""
    return routes_of(parsed(once(events, "event_id")))


def routes_of(checked: DataFrame) -> DataFrame:
    """Outbox rows of events already parsed and checked by ``parsed``; the events
    may be a stream."""
    e = checked.where(F.col("reason").isNull())
    emergency = F.col("kind") == "emergency-notification"
    http = F.col("channel") == "http"
    # Emergencies default to priority medium over a socket and high over
    # HTTP; only HTTP defaults their type to 'emergency'.
    priority = F.when(emergency, F.coalesce(F.col("p.priority"),
                                            F.when(http, F.lit("high")).otherwise(F.lit("medium")))) \
        .otherwise(F.col("p.priority"))
    kind_type = (F.when(F.col("kind") == "system-broadcast", broadcast_type(F.col("p")))
                 .when(emergency & http, F.coalesce(F.col("p.type"), F.lit("emergency")))
                 .when(emergency, F.col("p.type")))
    return e.select(
        "event_id", "ts", F.explode(event_routes(F.col("kind"), F.col("channel"), F.col("p"))).alias("r"),
        kind_type.alias("type"), priority.alias("priority"), "payload"
    ).select("event_id", "ts", F.col("r.room").alias("room"), F.col("r.event").alias("event"),
             "type", "priority", "payload")


def route_broadcasts(events: DataFrame) -> DataFrame:
    """(event_id, room, type) for accepted system broadcasts."""
    e = parsed(once(events, "event_id")).where((F.col("reason").isNull()) &
                                                (F.col("kind") == "system-broadcast"))
    return e.select("event_id", F.explode(target_rooms(F.col("p.targetRoles"))).alias("room"),
                    broadcast_type(F.col("p")).alias("type"))


SEVERITY = {
    "info": ["order-created", "new-order-kitchen", "order-assigned-kitchen", "order-ready-delivery",
             "delivery-location-updated", "orders:updated"],
    "success": ["order-updated", "order-status-updated", "order-delivered"],
    "warning": ["order-cancelled", "admin-alert"],
    "error": ["emergency-notification"],
}


def notification_feed(outbox: DataFrame) -> DataFrame:
    """(event_id, room, event, severity, needs_ack, title, body) per outbox
    row; acknowledgement is needed only for priority 'critical'."""
    sev = F.when(F.col("event") == "system-notification", F.col("type"))
    for level, names in SEVERITY.items():
        sev = sev.when(F.col("event").isin(*names), F.lit(level))
    title = F.initcap(F.translate(F.col("event"), "-:_", "   "))
    body = F.coalesce(F.get_json_object("payload", "$.message"),
                      F.concat(F.lit("Order "), F.get_json_object("payload", "$.orderId"),
                               F.lit(": "), F.translate(F.coalesce(
                                   F.get_json_object("payload", "$.status"), F.lit("updated")), "_", " ")),
                      F.col("event"))
    return outbox.select("event_id", "room", "event", sev.alias("severity"),
                         F.coalesce(F.col("priority") == F.lit("critical"), F.lit(False)).alias("needs_ack"),
                         title.alias("title"), body.alias("body"))


# ------------------------------------------------------------ connections

def connections(events: DataFrame) -> DataFrame:
    """One row per connection: (event_id, socket_id, user_id, role, connected_at,
    disconnected_at, closed_by, notice_room).

    An authenticate with an actor opens a connection and closes any open one on
    its socket; a disconnect closes it; a connection therefore ends at the
    socket's next such event.  ``event_id`` is that of the authenticate and
    ``closed_by`` that of the disconnect, NULL if another authenticate ended the
    connection.  ``notice_room`` is the room that hears of it."""
    e = once(events.select("event_id", "ts", "kind", "socket_id", "actor"), "event_id").where(
        F.col("socket_id").isNotNull() &
        (((F.col("kind") == "authenticate") & F.col("actor").isNotNull()) | (F.col("kind") == "disconnect")))
    n = next_in_order(e, "socket_id", "ts", "event_id", ["ts", "kind", "event_id"])
    return n.where(F.col("kind") == "authenticate").select(
        "event_id", "socket_id", F.col("actor.id").alias("user_id"), F.col("actor.role").alias("role"),
        F.col("ts").alias("connected_at"), F.col("next_ts").alias("disconnected_at"),
        F.when(F.col("next_kind") == "disconnect", F.col("next_event_id")).alias("closed_by"),
        _own_room(F.col("actor.role")).alias("notice_room"))


def track_presence(events: DataFrame) -> DataFrame:
    """(socket_id, connected_at, user_id, role, disconnected_at) per connection."""
    return connections(events).select("socket_id", "connected_at", "user_id", "role", "disconnected_at")


def connection_notices(found: DataFrame) -> DataFrame:
    """(event_id, ts, room, event, user_id) for ``connections``: one message per
    connection and one per disconnect that closes one."""
    came = found.select("event_id", F.col("connected_at").alias("ts"), F.col("notice_room").alias("room"),
                        F.lit("user-connected").alias("event"), "user_id")
    left = found.where(F.col("closed_by").isNotNull()).select(
        F.col("closed_by").alias("event_id"), F.col("disconnected_at").alias("ts"),
        F.col("notice_room").alias("room"), F.lit("user-disconnected").alias("event"), "user_id")
    return came.unionByName(left)


def presence_by_role(connections: DataFrame) -> DataFrame:
    """Open connections per role text plus 'all'; roles at zero are absent."""
    open_ = connections.where(F.col("disconnected_at").isNull())
    per_role = open_.groupBy("role").agg(F.count(F.lit(1)).alias("connections"))
    total = open_.agg(F.count(F.lit(1)).alias("connections")).select(
        F.lit("all").alias("role"), "connections").where(F.col("connections") > 0)
    return per_role.unionByName(total)


def open_connections_over_time(connections: DataFrame) -> DataFrame:
    """(role, at, connections, total) at every moment at which a connection of the role
    opens or closes: how many of the role, and of all roles, are open just after it."""
    opened = connections.select("role", F.col("connected_at").alias("at"), F.lit(1).alias("change"))
    ended = connections.where(F.col("disconnected_at").isNotNull()).select(
        "role", F.col("disconnected_at").alias("at"), F.lit(-1).alias("change"))
    changes = opened.unionByName(ended).groupBy("role", "at").agg(F.sum("change").alias("change"))
    per_role = running_total(changes, ["role"], ["at"], "change", "connections")
    overall = running_total(changes.groupBy("at").agg(F.sum("change").alias("change")), [], ["at"], "change", "total")
    return per_role.join(overall.select("at", "total"), "at").select("role", "at", "connections", "total")


def presence_at(requests: DataFrame, connections: DataFrame) -> DataFrame:
    """(event_id, ts, connected_users, user_counts): the connections open at the time of
    each request, in total and per role text ('null' without a role).

    Each request stands once per role in that role's log of changes, and the running
    sum up to it is the answer; there are few roles."""
    named = connections.withColumn("role", F.coalesce("role", F.lit("null")))
    opened = named.select("role", F.col("connected_at").alias("ts"), F.lit(1).alias("change"))
    ended = named.where(F.col("disconnected_at").isNotNull()).select(
        "role", F.col("disconnected_at").alias("ts"), F.lit(-1).alias("change"))
    changes = opened.unionByName(ended).groupBy("role", "ts").agg(F.sum("change").alias("change"))
    roles = changes.agg(F.collect_set("role")).scalar()
    asked = requests.select("event_id", "ts", F.explode(roles).alias("role"), F.lit(0).cast("long").alias("change"))
    # Without an event, changes come before the requests of the same moment.
    both = running_total(changes.withColumn("event_id", F.lit(None).cast("long")).unionByName(asked), ["role"],
                         ["ts", "event_id"], "change", "open")
    counts = both.where("event_id IS NOT NULL AND open > 0").groupBy("event_id").agg(
        F.sum("open").alias("connected_users"), F.map_from_entries(F.collect_list(F.struct("role", "open"))).alias("user_counts"))
    return requests.select("event_id", "ts").join(counts, "event_id", "left").select(
        "event_id", "ts", F.coalesce("connected_users", F.lit(0)).alias("connected_users"),
        F.coalesce("user_counts", F.create_map().cast("map<string,bigint>")).alias("user_counts"))


def delivery_tracks(events: DataFrame) -> DataFrame:
    """Per delivery person and UTC day: the number of positions, when the first and last
    were sent, the last place and order, and the way covered in km.

    Positions are accepted location updates with both coordinates as numbers in
    range.  The way is the sum of great-circle distances between neighbouring ones."""
    e = parsed(once(events, "event_id")).where(
        F.col("reason").isNull() & (F.col("kind") == "delivery-location-update"))
    p = e.select("event_id", "ts", F.col("actor.id").alias("user_id"), F.to_date("ts").alias("day"), F.col("p.latitude").alias("latitude"),
                 F.col("p.longitude").alias("longitude"), F.col("p.orderId").alias("order_id")).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    in_order = Window.partitionBy("user_id", "day").orderBy("ts", "event_id")
    here, before = ([F.radians(c) for c in pair] for pair in (
        (F.col("latitude"), F.col("longitude")), (F.lag("latitude").over(in_order), F.lag("longitude").over(in_order))))
    half = (F.pow(F.sin((here[0] - before[0]) / 2), 2)
            + F.cos(here[0]) * F.cos(before[0]) * F.pow(F.sin((here[1] - before[1]) / 2), 2))
    way = F.when(half.isNull(), 0.0).otherwise(2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half))))
    last = F.max(F.struct("ts", "event_id", "latitude", "longitude", "order_id"))
    return p.withColumn("way", way).groupBy("user_id", "day").agg(
        F.count("*").alias("positions"), F.min("ts").alias("first_at"), last.alias("l"), F.sum("way").alias("distance_km")).select(
        "user_id", "day", "positions", "first_at", F.col("l.ts").alias("last_at"), F.col("l.latitude").alias("last_latitude"),
        F.col("l.longitude").alias("last_longitude"), F.col("l.order_id").alias("last_order_id"), "distance_km")


def _room_name(payload: Column) -> Column:
    """The room a join-room payload names when it is a JSON string."""
    wrapped = F.get_json_object(F.concat(F.lit('{"r":'), payload, F.lit("}")), "$.r")
    return F.when(F.ltrim(payload).startswith('"'), wrapped)


def _own_room(role: Column) -> Column:
    """The room of a role, or the common one for any other text."""
    rooms = F.create_map(*[F.lit(x) for pair in ROLE_ROOMS.items() for x in pair])
    return F.coalesce(F.try_element_at(rooms, role), F.lit("notifications-room"))


def room_membership(events: DataFrame, connections: DataFrame) -> DataFrame:
    """(socket_id, connected_at, room, joined_at, left_at): each connection's
    default rooms from connect, plus rooms an admin joined while connected.

    Connections of one socket never overlap, so a request to join belongs to the
    latest one before it, which is carried forward in time order."""
    defaults = connections.select(
        "socket_id", "connected_at", "disconnected_at",
        F.explode(F.array_distinct(F.array(_own_room(F.col("role")), F.lit("orders-room"),
                                           F.lit("notifications-room")))).alias("room"),
        F.col("connected_at").alias("joined_at"))
    joins = once(events.select("event_id", "ts", "kind", "socket_id", "payload"), "event_id").where(
        (F.col("kind") == "join-room") & F.col("socket_id").isNotNull()).select(
        "socket_id", "ts", _room_name(F.col("payload")).alias("room")).where(F.col("room").isin(*ROOMS))
    opened = connections.select("socket_id", F.col("connected_at").alias("ts"), "disconnected_at",
                                F.struct("connected_at", "disconnected_at", "role").alias("c"))
    # At the same moment connections come before requests, the one that lasts after the others.
    order = ["ts", "room IS NOT NULL", "disconnected_at IS NULL", "disconnected_at"]
    timeline = carry_forward(opened.unionByName(joins, allowMissingColumns=True), "socket_id",
                             [F.expr(o) for o in order], "c")
    joined = timeline.where(F.col("room").isNotNull() & (F.col("c.role") == "admin") & F.coalesce(
        F.col("ts") < F.col("c.disconnected_at"), F.col("c").isNotNull()))
    both = defaults.unionByName(joined.select("socket_id", "c.connected_at", "c.disconnected_at", "room",
                                              F.col("ts").alias("joined_at")))
    return both.groupBy("socket_id", "connected_at", "room").agg(
        F.min("joined_at").alias("joined_at"), F.max(F.struct(
            F.col("disconnected_at").isNull(), "disconnected_at"))["disconnected_at"].alias("left_at"))


def route_private_messages(events: DataFrame, connections: DataFrame) -> DataFrame:
    """(event_id, socket_id, user_id): each accepted private message goes to
    every connection its target user has open at that moment.

    Messages meet only the connections that were open on their day, so a busy
    user is spread over as many tasks as the log has days."""
    e = parsed(once(events, "event_id")).where(
        F.col("reason").isNull() & (F.col("kind") == "private-message") & F.col("p.userId").isNotNull())
    msgs = e.select("event_id", "ts", F.col("p.userId").alias("user_id"), F.to_date("ts").alias("day"))
    newest = events.agg(F.max("ts")).scalar()
    days = F.sequence(F.to_date("connected_at"), F.to_date(F.coalesce("disconnected_at", newest)))
    open_on = connections.select("user_id", "socket_id", "connected_at", "disconnected_at",
                                 F.explode(days).alias("day"))
    return (msgs.join(open_on, ["user_id", "day"])
            .where((F.col("connected_at") <= F.col("ts")) &
                   (F.col("disconnected_at").isNull() | (F.col("ts") < F.col("disconnected_at"))))
            .select("event_id", "socket_id", "user_id"))


# --------------------------------------------------------------- sessions

SESSION_GAP_SECONDS = 8 * 3600


def hourly_stretches(requests: DataFrame) -> DataFrame:
    """(session_id, session_start, session_end, requests) per session id and hour.

    An hour is shorter than the gap that ends a session, so its requests belong
    together.  They are summed up before the shuffle, however many there are."""
    r = once(requests.select("event_id", "ts", "session_id"), "event_id")
    return r.groupBy("session_id", F.date_trunc("hour", "ts").alias("_hour")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests")).drop("_hour")


def merge_stretches(stretches: DataFrame, *more: Column) -> DataFrame:
    """Join the stretches of a session id that are at most 8 hours apart or overlap.

    ``more`` are further aggregates over the stretches of a session.  A session id
    has at most a few stretches an hour, so a window per id stays small."""
    in_order = Window.partitionBy("session_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    begins = F.coalesce(F.col("session_start") > before + gap, F.lit(True))
    runs = stretches.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_order))
    return runs.groupBy("session_id", "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), *more).drop("_run")


def sessions(requests: DataFrame) -> DataFrame:
    """(session_id, session_start, session_end, requests): a request more
    than 8 hours after the previous one of its session id starts a new
    session; exactly 8 hours stays in it."""
    return merge_stretches(hourly_stretches(requests))


def session_status(sess: DataFrame, as_of=dt.datetime(2025, 1, 8)) -> DataFrame:
    """Adds age_seconds, remaining_seconds (8 hours minus the idle time) and
    is_valid at ``as_of``, in whole seconds rounded down."""
    at = F.unix_micros(F.lit(as_of).cast("timestamp"))
    age = F.floor((at - F.unix_micros("session_start")) / F.lit(1_000_000)).cast("long")
    remaining = F.floor((F.lit(SESSION_GAP_SECONDS * 1_000_000) - (at - F.unix_micros("session_end")))
                        / F.lit(1_000_000)).cast("long")
    return sess.select("session_id", "session_start", "session_end", "requests",
                       age.alias("age_seconds"), remaining.alias("remaining_seconds"),
                       (remaining > 0).alias("is_valid"))


# SQL statements of the same event views over tables registered under their
# own names, used to cross-check the DataFrame plans.
_ACCEPTED_SQL = """
  SELECT *, CASE
    WHEN actor IS NULL AND kind <> 'authenticate' THEN 'unauthenticated'
    WHEN kind NOT IN ('authenticate', 'disconnect', 'join-room', 'menu-reloaded')
         AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
      THEN 'bad_payload'
    WHEN (kind = 'order-status-update' AND coalesce(actor.role NOT IN ('kitchen', 'delivery', 'admin'), true))
      OR (kind = 'delivery-location-update' AND coalesce(actor.role <> 'delivery', true))
      OR (kind = 'system-broadcast' AND coalesce(actor.role <> 'admin', true)) THEN 'forbidden'
    WHEN channel = 'http' AND kind IN ('emergency-notification', 'system-broadcast')
         AND coalesce(json_extract_string(payload, '$.message'), '') = '' THEN 'missing_message'
    END AS reason
  FROM (SELECT DISTINCT * FROM service_events)"""

INGEST_EVENTS_SQL = "SELECT event_id, reason IS NULL AS accepted, reason FROM (" + _ACCEPTED_SQL + ")"

ROUTE_BROADCASTS_SQL = """
WITH b AS (
  SELECT event_id, coalesce(json_extract_string(payload, '$.type'), 'info') AS type,
         CASE WHEN json_type(payload, '$.targetRoles') = 'ARRAY'
              THEN CAST(json_extract_string(payload, '$.targetRoles[*]') AS VARCHAR[]) END AS targets
  FROM (""" + _ACCEPTED_SQL + """) WHERE reason IS NULL AND kind = 'system-broadcast'),
rooms(target, room) AS (VALUES ('admin', 'admin-room'), ('nurse', 'nurse-room'),
  ('kitchen', 'kitchen-room'), ('delivery', 'delivery-room'), ('receptionist', 'receptionist-room'),
  ('orders', 'orders-room'), ('notifications', 'notifications-room'))
SELECT event_id, '*' AS room, type FROM b WHERE targets IS NULL OR len(targets) = 0
UNION
SELECT b.event_id, r.room, b.type
FROM (SELECT event_id, type, unnest(targets) AS target FROM b WHERE len(targets) > 0) b
JOIN rooms r ON r.target = b.target
"""

TRACK_PRESENCE_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, kind, socket_id, actor FROM service_events
  WHERE socket_id IS NOT NULL
    AND ((kind = 'authenticate' AND actor IS NOT NULL) OR kind = 'disconnect')),
n AS (SELECT *, lead(ts) OVER (PARTITION BY socket_id ORDER BY ts, event_id) AS next_ts FROM e)
SELECT socket_id, ts AS connected_at, actor.id AS user_id, actor.role AS role, next_ts AS disconnected_at
FROM n WHERE kind = 'authenticate'
"""

SESSIONIZE_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT event_id, ts, session_id FROM requests),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 8 HOURS
                     THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY session_id ORDER BY ts, event_id
                             ROWS UNBOUNDED PRECEDING) AS k FROM g),
s AS (SELECT session_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
      FROM n GROUP BY session_id, k)
SELECT session_id, session_start, session_end, requests,
  CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-08 00:00:00+00') - epoch_us(session_start)) / 1000000.0) AS BIGINT)
    AS age_seconds,
  CAST(floor((28800000000 - (epoch_us(TIMESTAMPTZ '2025-01-08 00:00:00+00') - epoch_us(session_end)))
             / 1000000.0) AS BIGINT) AS remaining_seconds,
  floor((28800000000 - (epoch_us(TIMESTAMPTZ '2025-01-08 00:00:00+00') - epoch_us(session_end)))
        / 1000000.0) > 0 AS is_valid
FROM s
"""

ROUTE_PRIVATE_MESSAGES_SQL = """
WITH c AS (""" + TRACK_PRESENCE_SQL + """),
m AS (SELECT event_id, ts, CAST(json_extract(payload, '$.userId') AS BIGINT) AS user_id
      FROM (""" + _ACCEPTED_SQL + """)
      WHERE reason IS NULL AND kind = 'private-message'
        AND json_type(payload, '$.userId') IN ('UBIGINT', 'BIGINT'))
SELECT m.event_id, c.socket_id, m.user_id
FROM m JOIN c ON c.user_id = m.user_id AND c.connected_at <= m.ts
  AND (c.disconnected_at IS NULL OR m.ts < c.disconnected_at)
"""

PRESENCE_BY_ROLE_SQL = """
WITH c AS (""" + TRACK_PRESENCE_SQL + """)
SELECT role, count(*) AS connections FROM c WHERE disconnected_at IS NULL GROUP BY role
UNION ALL
SELECT 'all', count(*) FROM c WHERE disconnected_at IS NULL HAVING count(*) > 0
"""

ROUTE_EVENTS_SQL = """
WITH a AS (SELECT * FROM (""" + _ACCEPTED_SQL + """) WHERE reason IS NULL),
r(kind, cond, room, event) AS (VALUES
  ('order-created', NULL, 'orders-room', 'order-created'),
  ('order-created', NULL, 'kitchen-room', 'new-order-kitchen'),
  ('order-status-update', 'socket', 'orders-room', 'order-updated'),
  ('order-status-update', 'http', 'orders-room', 'order-status-updated'),
  ('order-status-update', 'in_kitchen', 'kitchen-room', 'order-assigned-kitchen'),
  ('order-status-update', 'out_for_delivery', 'delivery-room', 'order-ready-delivery'),
  ('order-status-update', 'delivered', 'nurse-room', 'order-delivered'),
  ('consumption-recorded', NULL, '*', 'orders:updated'),
  ('menu-reloaded', NULL, '*', 'orders:updated'),
  ('delivery-location-update', NULL, 'admin-room', 'delivery-location-updated'),
  ('delivery-location-update', NULL, 'nurse-room', 'delivery-location-updated'),
  ('emergency-notification', NULL, '*', 'emergency-notification'),
  ('emergency-notification', NULL, 'admin-room', 'admin-alert'))
SELECT a.event_id, a.ts, r.room, r.event FROM a JOIN r ON r.kind = a.kind
  AND (r.cond IS NULL
       OR (r.cond IN ('socket', 'http') AND r.cond = CASE WHEN a.channel = 'socket' THEN 'socket' ELSE 'http' END)
       OR r.cond = json_extract_string(a.payload, '$.status'))
UNION ALL
SELECT b.event_id, e.ts, b.room, 'system-notification' FROM (""" + ROUTE_BROADCASTS_SQL + """) b
JOIN (SELECT DISTINCT event_id, ts FROM service_events) e ON e.event_id = b.event_id
"""

SESSIONS_SQL = ("SELECT session_id, session_start, session_end, requests FROM ("
                + SESSIONIZE_ACTIVITY_SQL + ")")

NOTIFICATION_FEED_SQL = """
WITH r AS (""" + ROUTE_EVENTS_SQL + """),
e AS (SELECT DISTINCT event_id, payload FROM service_events)
SELECT r.event_id, r.room, r.event,
  CASE WHEN r.event = 'system-notification'
         THEN coalesce(json_extract_string(e.payload, '$.type'), 'info')
       WHEN r.event IN ('order-created', 'new-order-kitchen', 'order-assigned-kitchen',
                        'order-ready-delivery', 'delivery-location-updated', 'orders:updated') THEN 'info'
       WHEN r.event IN ('order-updated', 'order-status-updated', 'order-delivered') THEN 'success'
       WHEN r.event IN ('order-cancelled', 'admin-alert') THEN 'warning'
       WHEN r.event = 'emergency-notification' THEN 'error' END AS severity,
  coalesce(json_extract_string(e.payload, '$.priority') = 'critical', false) AS needs_ack
FROM r JOIN e ON e.event_id = r.event_id
"""

ROOM_MEMBERSHIP_SQL = """
WITH c AS (""" + TRACK_PRESENCE_SQL + """),
d AS (
  SELECT socket_id, connected_at, unnest(list_distinct([
           CASE WHEN role IN ('admin', 'nurse', 'kitchen', 'delivery', 'receptionist') THEN role || '-room'
                ELSE 'notifications-room' END, 'orders-room', 'notifications-room'])) AS room,
         connected_at AS joined_at, disconnected_at
  FROM c),
j AS (SELECT DISTINCT event_id, ts, socket_id, payload FROM service_events
      WHERE kind = 'join-room' AND socket_id IS NOT NULL),
jr AS (
  SELECT ts, socket_id,
         CASE WHEN ltrim(payload) LIKE '"%' AND json_valid('{"r":' || payload || '}')
              THEN json_extract_string('{"r":' || payload || '}', '$.r') END AS room
  FROM j),
a AS (
  SELECT c.socket_id, c.connected_at, jr.room, jr.ts AS joined_at, c.disconnected_at
  FROM jr JOIN c ON c.socket_id = jr.socket_id AND c.connected_at <= jr.ts
   AND (c.disconnected_at IS NULL OR jr.ts < c.disconnected_at)
  WHERE c.role = 'admin'
    AND jr.room IN ('admin-room', 'nurse-room', 'kitchen-room', 'delivery-room', 'receptionist-room',
                    'orders-room', 'notifications-room'))
SELECT socket_id, connected_at, room, min(joined_at) AS joined_at, any_value(disconnected_at) AS left_at
FROM (SELECT * FROM d UNION ALL SELECT * FROM a)
GROUP BY socket_id, connected_at, room
"""
