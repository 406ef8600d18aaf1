"""Streaming jobs over a folder of tables.

Each job takes in what its log holds since the last run with the same ``out_dir``
and returns the results over everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import events as ev
from trayline.session import apply_defaults, new_work_dir
from trayline.sources.tables import read_table, table_path
from trayline.streaming import jobs


def route_service_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the event log: accept or reject each event and append the room messages to an outbox."""
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "route-events")
    jobs.run_route_service_events(spark, table_path(tables_dir, "service_events"), work)
    return jobs.read_outbox(spark, work).select("event_id", "ts", "room", "event")


def _connections(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "connections")
    jobs.run_connections(spark, table_path(tables_dir, "service_events"), work)
    return jobs.read_connections(spark, work)


def presence_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the event log into connection intervals and report open connections per role."""
    return ev.presence_by_role(_connections(spark, tables_dir, out_dir))


def connection_intervals_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the event log into connection intervals, each with the room that hears of it."""
    return _connections(spark, tables_dir, out_dir).drop("closed_by")


def login_guard_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream login attempts through the per-address limiter and classify each outcome."""
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "login-guard")
    jobs.run_login_guard(spark, table_path(tables_dir, "login_attempts"), read_table(spark, tables_dir, "users"), work)
    return jobs.read_login_outcomes(spark, work).select("event_id", "admitted", "outcome", "user_type")


def session_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the request log into idle-timeout sessions."""
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "sessions")
    jobs.run_sessions(spark, table_path(tables_dir, "requests"), work)
    return jobs.read_sessions(spark, work)


def token_revocation_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream requests and revocations together and label each request's token."""
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "tokens")
    jobs.run_token_use(spark, table_path(tables_dir, "requests"), table_path(tables_dir, "revocations"), work)
    return jobs.read_token_labels(spark, work)


def live_ward_board(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order commands and keep the open meal orders per ward and status."""
    apply_defaults(spark)
    work = out_dir or new_work_dir(spark, "ward-board")
    orders, users, patients, menu = (
        read_table(spark, tables_dir, name) for name in ("meal_orders", "users", "patients", "menu_items"))
    jobs.run_ward_board(spark, table_path(tables_dir, "order_commands"), orders, users, patients, menu, work)
    return jobs.read_ward_board(spark, work).select(
        "ward", "placed", "in_kitchen", "out_for_delivery", "oldest_open")
