"""Routing service events to rooms: which messages each event causes.

Routes are Column expressions producing an array of (room, event) structs,
so one ``explode`` turns an event stream into outbox rows with no join and no
shuffle; the same functions run on batch and streaming DataFrames.  Room '*'
means every connected client.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trayline.sources.schemas import EVENT_PAYLOAD, ROLES

ROLE_ROOMS = {r: f"{r}-room" for r in ROLES}
# Broadcast targets that name a room directly.
EXTRA_TARGETS = {"orders": "orders-room", "notifications": "notifications-room"}


def route(room: str | Column, event: str | Column) -> Column:
    r = F.lit(room) if isinstance(room, str) else room
    e = F.lit(event) if isinstance(event, str) else event
    return F.struct(r.alias("room"), e.alias("event"))


def created_routes() -> Column:
    """A new order goes to the orders room and, once, to the kitchen."""
    return F.array(route("orders-room", "order-created"), route("kitchen-room", "new-order-kitchen"))


def status_routes(status: Column, channel: Column) -> Column:
    """A status update always tells the orders room (order-updated over a
    socket, order-status-updated over HTTP) and the team that acts next."""
    general = F.when(channel == F.lit("socket"), F.lit("order-updated")).otherwise(
        F.lit("order-status-updated"))
    return F.array_compact(F.array(
        route("orders-room", general),
        F.when(status == F.lit("in_kitchen"), route("kitchen-room", "order-assigned-kitchen")),
        F.when(status == F.lit("out_for_delivery"), route("delivery-room", "order-ready-delivery")),
        F.when(status == F.lit("delivered"), route("nurse-room", "order-delivered"))))


def everyone_routes(event: str) -> Column:
    return F.array(route("*", event))


def target_rooms(targets: Column) -> Column:
    """Rooms for a broadcast's target list: each distinct known target's
    room; unknown targets drop; a missing or empty list means everyone."""
    lookup = F.create_map(*[x for k, v in {**ROLE_ROOMS, **EXTRA_TARGETS}.items()
                            for x in (F.lit(k), F.lit(v))])
    rooms = F.array_distinct(F.array_compact(F.transform(targets, lambda t: lookup[t])))
    return F.when(F.coalesce(F.size(targets), F.lit(0)) <= 0, F.array(F.lit("*"))).otherwise(rooms)


def parse_payload(payload: Column) -> Column:
    return F.from_json(payload, EVENT_PAYLOAD)
