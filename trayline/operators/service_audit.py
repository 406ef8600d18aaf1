"""Audit rows that the service's own logs give: logins, logouts, socket
connections, status updates and emergencies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.operators import access, events as ev
from trayline.sources.tables import once


def _rows(df: DataFrame, source: str, entity: str, action: str | Column, details: Column,
          user: Column, event_id: str = "event_id", at: str = "ts") -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), F.col(event_id).alias("event_id"), F.lit(entity).alias("entity"),
        user.cast("long").alias("entity_id"), (F.lit(action) if isinstance(action, str) else action).alias("action"),
        details.alias("details"), user.cast("long").alias("user_id"), F.col(at).alias("created_at"))


def audit_service_logs(attempts: DataFrame, users: DataFrame, requests: DataFrame, events: DataFrame) -> DataFrame:
    """(source, event_id, entity, entity_id, action, details, user_id, created_at),
    one row per logged event that leaves an audit row.

    The request log names no user, so logouts have none.  An expired token cannot
    log out; a revoked one can."""
    known = users.select("username", F.col("id").alias("user"), F.col("role").alias("known_role"))
    logins = once(attempts.where("channel = 'api'"), "event_id").join(known, "username")
    outcome, user_type = access.login_outcome(F.col("channel"), F.col("portal"), F.col("known_role"),
                                              F.col("password_ok"), F.lit(True))
    logins = logins.where(outcome == "success")

    posts = once(requests.where("method = 'POST' AND route IN ('/logout', '/api/auth/logout')").select(
        "event_id", "ts", "route", "role", "token_id", "token_issued_at"), "event_id")
    expired = F.coalesce(F.col("ts") >= F.col("token_issued_at") + F.expr(access.TOKEN_LIFETIME), F.lit(False))
    page = F.col("route") == "/logout"
    logouts = posts.where(F.when(page, F.coalesce(F.col("role") != "", F.lit(False)))
                          .otherwise(F.col("token_id").isNotNull() & ~expired))

    found = ev.connections(events)
    socket = F.to_json(F.struct(F.col("socket_id").alias("socketId")))
    accepted = ev.parsed(once(events, "event_id")).where(F.col("reason").isNull() & (F.col("channel") == "socket"))
    acted = accepted.where(F.col("kind").isin("order-status-update", "emergency-notification"))
    return reduce(DataFrame.unionByName, [
        _rows(logins, "login_attempts", "auth", "api_login", user_type, F.col("user")),
        _rows(logouts, "requests", "auth", F.when(page, F.lit("logout")).otherwise(F.lit("api_logout")),
              F.lit(""), F.lit(None)),
        _rows(found, "service_events", "realtime", "socket_authenticated", socket, F.col("user_id"), at="connected_at"),
        _rows(found.where(F.col("closed_by").isNotNull()), "service_events", "realtime", "socket_disconnected", socket,
              F.col("user_id"), event_id="closed_by", at="disconnected_at"),
        _rows(acted, "service_events", "realtime", F.translate("kind", "-", "_"), F.col("payload"), F.col("actor.id")),
    ])


def staff_activity(audit: DataFrame, users: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """(user_id, username, role, entity, action, actions, first_at, last_at) of the audit
    rows in the ``days`` days before midnight of ``as_of``.  Rows without a user form
    groups of their own."""
    end = F.lit(as_of).cast("timestamp")
    week = audit.where((F.col("created_at") >= end - F.make_dt_interval(F.lit(days))) & (F.col("created_at") < end))
    done = week.groupBy("user_id", "entity", "action").agg(
        F.count("*").alias("actions"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    names = users.select(F.col("id").alias("user_id"), "username", "role")
    return done.join(names, "user_id", "left").select(
        "user_id", "username", "role", "entity", "action", "actions", "first_at", "last_at")
