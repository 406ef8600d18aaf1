"""Access audits over request and login logs.

These apply the service's authorization rules to logged requests instead of
live ones: route role lists, the role/resource/action permission map, token
revocation and lifetime, login outcomes and the per-address login limiter.
Policies are small fixed tables and are broadcast; everything else stays
partitioned as the logs are.
"""

from __future__ import annotations

import string
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.operators.sequences import next_in_order, running_total, split_on_gaps
from trayline.sources.tables import once

ANY_ROLE = "*"

# Route policy: (method, route pattern, roles allowed; '*' means any signed-in role).
ROUTE_POLICY = [
    ("GET", "/dashboard", ["*"]),
    ("GET", "/orders", ["*"]),
    ("GET", "/menu", ["*"]),
    ("GET", "/patients", ["*"]),
    ("GET", "/api/tiffin-orders", ["*"]),
    ("GET", "/api/realtime/status", ["*"]),
    ("GET", "/api/auth/session", ["*"]),
    ("POST", "/api/realtime/emergency", ["*"]),
    ("POST", "/api/auth/logout", ["*"]),
    ("POST", "/orders", ["nurse", "admin"]),
    ("POST", "/orders/:id/status", ["kitchen", "delivery", "admin"]),
    ("POST", "/orders/:id/consumption", ["delivery", "admin"]),
    ("POST", "/admin/menu/indian", ["admin"]),
    ("GET", "/admin/patients", ["admin"]),
    ("POST", "/admin/patients", ["admin"]),
    ("GET", "/admin/reports", ["admin"]),
    ("GET", "/admin/reports/export.csv", ["admin"]),
    ("POST", "/api/realtime/broadcast", ["admin"]),
    ("GET", "/receptionist/tiffin-orders", ["receptionist", "admin"]),
    ("POST", "/api/tiffin-orders", ["receptionist", "admin"]),
    ("PUT", "/api/tiffin-orders/:id", ["receptionist", "admin"]),
    ("DELETE", "/api/tiffin-orders/:id", ["receptionist", "admin"]),
]

# The role -> resource -> actions permission map the service defines but
# never mounts.  Admin is allowed everything regardless.
PERMISSIONS = {
    "admin": {"*": ["*"], "orders": ["get", "post", "put", "delete"],
              "patients": ["get", "post", "put", "delete"], "menu": ["get", "post", "put", "delete"],
              "reports": ["get", "post"], "tiffin_orders": ["get", "post", "put", "delete"]},
    "nurse": {"orders": ["get", "post"], "patients": ["get"], "menu": ["get"]},
    "kitchen": {"orders": ["get", "put"], "menu": ["get"]},
    "delivery": {"orders": ["get", "put"], "menu": ["get"]},
    "receptionist": {"tiffin_orders": ["get", "post", "put", "delete"], "patients": ["get"],
                     "menu": ["get"]},
}


def _signed_out(role: Column) -> Column:
    return role.isNull() | (role == F.lit(""))


def _route_label(role: Column, allowed: Column) -> Column:
    """Outcome of a request by its ``role`` and the roles that its route allows (NULL: no such route)."""
    return (F.when(allowed.isNull(), F.lit("not_found"))
            .when(_signed_out(role), F.lit("unauthenticated"))
            .when(F.array_contains(allowed, role) | F.array_contains(allowed, F.lit(ANY_ROLE)), F.lit("allowed"))
            .otherwise(F.lit("forbidden")))


def _with_allowed_roles(requests: DataFrame) -> DataFrame:
    """Add ``roles``: those that the policy lists for the request's method and route pattern."""
    policy = requests.sparkSession.createDataFrame(ROUTE_POLICY, "method string, route string, roles array<string>")
    return requests.join(F.broadcast(policy), ["method", "route"], "left")


def audit_route_access(requests: DataFrame) -> DataFrame:
    """(event_id, label): not_found for unlisted (method, route); else
    unauthenticated without a role; allowed when the role is listed exactly
    or the route takes any role; else forbidden."""
    r = once(requests.select("event_id", "role", "method", "route"), "event_id")
    return _with_allowed_roles(r).select("event_id", _route_label(F.col("role"), F.col("roles")).alias("label"))


def _route_tree() -> dict:
    """The policy's patterns as a tree: method, then one part of the path after another;
    under None stands the pattern that ends there."""
    tree: dict = {}
    for method, route, _ in ROUTE_POLICY:
        node = tree.setdefault(method, {})
        for part in route.split("/"):
            node = node.setdefault(part, {})
        node[None] = route
    return tree


def matching_route(method: Column, path: Column) -> Column:
    """The listed pattern that a raw path matches, NULL if there is none.

    The query string, one slash at the end and the case of ASCII letters don't
    matter; ``:id`` stands for one part that is not empty.  Patterns share their
    common beginnings, so a path is compared part by part, not pattern by pattern."""
    plain = F.regexp_replace(F.substring_index(path, "?", 1), r"/\z", "")
    parts = F.split(F.translate(plain, string.ascii_uppercase, string.ascii_lowercase), "/", -1)

    def below(node: dict, depth: int) -> Column:
        part = F.get(parts, F.lit(depth))
        # A listed word goes before a placeholder.
        found = [F.when(part != "" if name == ":id" else part == name, below(child, depth + 1))
                 for name, child in sorted(node.items(), key=lambda item: item[0] == ":id") if name is not None]
        ends = [F.when(F.size(parts) == depth, F.lit(node[None]))] if None in node else []
        return F.coalesce(*ends, *found)

    return F.coalesce(*(F.when(method == name, below(node, 0)) for name, node in _route_tree().items()))


def audit_raw_paths(requests: DataFrame) -> DataFrame:
    """(event_id, path, route, label) of requests with the raw ``path`` that a web log holds
    (``event_id``, ``role``, ``method``, ``path``), labelled as ``audit_route_access`` does."""
    r = once(requests.select("event_id", "role", "method", "path"), "event_id").withColumn(
        "route", matching_route(F.col("method"), F.col("path")))
    return _with_allowed_roles(r).select("event_id", "path", "route", _route_label(F.col("role"), F.col("roles")).alias("label"))


def audit_permissions(requests: DataFrame) -> DataFrame:
    """(event_id, role, resource, action, label) by the permission map:
    unauthenticated without a role; admin always allowed; others need the
    action, or '*', listed for their role and the request's resource."""
    spark = requests.sparkSession
    rows = [(role, res, acts) for role, m in PERMISSIONS.items() for res, acts in m.items()]
    perms = spark.createDataFrame(rows, "role string, resource string, actions array<string>")
    r = once(requests.select("event_id", "role", "resource", "method"), "event_id") \
        .withColumn("action", F.lower("method"))
    j = r.join(F.broadcast(perms), ["role", "resource"], "left")
    label = (F.when(_signed_out(F.col("role")), F.lit("unauthenticated"))
             .when(F.col("role") == F.lit("admin"), F.lit("allowed"))
             .when(F.coalesce(F.array_contains("actions", F.col("action")) |
                              F.array_contains("actions", F.lit("*")), F.lit(False)), F.lit("allowed"))
             .otherwise(F.lit("forbidden")))
    return j.select("event_id", "role", "resource", "action", label.alias("label"))


TOKEN_LIFETIME = "INTERVAL 24 HOURS"
REVOCATION_SPAN = "INTERVAL 24 HOURS"


def audit_token_use(requests: DataFrame, revocations: DataFrame) -> DataFrame:
    """(event_id, label), first match wins: NO_TOKEN, TOKEN_REVOKED (a
    revocation of the token at or before the request and less than 24 hours
    before it), INVALID_TOKEN (past its 24-hour lifetime), VALID.

    Only a token's latest revocation before a request matters.  It is carried
    forward in time order within each hour of a token, so a busy token is spread
    over many tasks; revocations, the far smaller log, are copied into the hours
    that they reach.  Requests without a token stand alone.
    """
    used = once(requests.select("event_id", "ts", "token_id", "token_issued_at"), "event_id").withColumn(
        "hour", F.date_trunc("hour", "ts"))
    ended = F.date_trunc("hour", "revoked_at")
    reached = F.sequence(ended, ended + F.expr(REVOCATION_SPAN), F.expr("INTERVAL 1 HOUR"))
    revoked = revocations.where(F.col("token_id").isNotNull()).select("token_id", "revoked_at").distinct().select(
        "token_id", "revoked_at", F.col("revoked_at").alias("ts"), F.explode(reached).alias("hour"))
    alone = F.when(F.col("token_id").isNull(), F.col("event_id"))
    so_far = (Window.partitionBy("token_id", "hour", alone).orderBy("ts", F.col("event_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = used.unionByName(revoked, allowMissingColumns=True).withColumn(
        "revoked_at", F.last("revoked_at", ignorenulls=True).over(so_far))
    label = (F.when(F.col("token_id").isNull(), F.lit("NO_TOKEN"))
             .when(F.col("ts") < F.col("revoked_at") + F.expr(REVOCATION_SPAN), F.lit("TOKEN_REVOKED"))
             .when(F.col("ts") >= F.col("token_issued_at") + F.expr(TOKEN_LIFETIME), F.lit("INVALID_TOKEN"))
             .otherwise(F.lit("VALID")))
    return both.where(F.col("event_id").isNotNull()).select("event_id", label.alias("label"))


AUDIT_ROUTE_ACCESS_SQL = """
WITH policy(method, route, roles) AS (VALUES
  ('GET', '/dashboard', ['*']), ('GET', '/orders', ['*']), ('GET', '/menu', ['*']),
  ('GET', '/patients', ['*']), ('GET', '/api/tiffin-orders', ['*']),
  ('GET', '/api/realtime/status', ['*']), ('GET', '/api/auth/session', ['*']),
  ('POST', '/api/realtime/emergency', ['*']), ('POST', '/api/auth/logout', ['*']),
  ('POST', '/orders', ['nurse', 'admin']),
  ('POST', '/orders/:id/status', ['kitchen', 'delivery', 'admin']),
  ('POST', '/orders/:id/consumption', ['delivery', 'admin']),
  ('POST', '/admin/menu/indian', ['admin']), ('GET', '/admin/patients', ['admin']),
  ('POST', '/admin/patients', ['admin']), ('GET', '/admin/reports', ['admin']),
  ('GET', '/admin/reports/export.csv', ['admin']), ('POST', '/api/realtime/broadcast', ['admin']),
  ('GET', '/receptionist/tiffin-orders', ['receptionist', 'admin']),
  ('POST', '/api/tiffin-orders', ['receptionist', 'admin']),
  ('PUT', '/api/tiffin-orders/:id', ['receptionist', 'admin']),
  ('DELETE', '/api/tiffin-orders/:id', ['receptionist', 'admin']))
SELECT r.event_id,
  CASE WHEN p.roles IS NULL THEN 'not_found'
       WHEN r.role IS NULL OR r.role = '' THEN 'unauthenticated'
       WHEN list_contains(p.roles, r.role) OR list_contains(p.roles, '*') THEN 'allowed'
       ELSE 'forbidden' END AS label
FROM (SELECT DISTINCT event_id, role, method, route FROM requests) r
LEFT JOIN policy p ON p.method = r.method AND p.route = r.route
"""

AUDIT_TOKEN_USE_SQL = """
SELECT r.event_id,
  CASE WHEN r.token_id IS NULL THEN 'NO_TOKEN'
       WHEN EXISTS (SELECT 1 FROM revocations v WHERE v.token_id = r.token_id
                    AND v.revoked_at <= r.ts AND r.ts < v.revoked_at + INTERVAL 24 HOURS)
         THEN 'TOKEN_REVOKED'
       WHEN r.ts >= r.token_issued_at + INTERVAL 24 HOURS THEN 'INVALID_TOKEN'
       ELSE 'VALID' END AS label
FROM (SELECT DISTINCT event_id, ts, token_id, token_issued_at FROM requests) r
"""


# ------------------------------------------------------------------ logins

FORM_PORTALS = ["mess", "hospital"]
LIMIT_ATTEMPTS = 5
LIMIT_WINDOW_SECONDS = 900
RETRY_AFTER_SECONDS = 900


def login_outcome(channel: Column, portal: Column, role: Column, password_ok: Column,
                  admitted: Column) -> tuple[Column, Column]:
    """(outcome, user_type) of a login attempt given the user's role (NULL
    for an unknown user) and whether the limiter admitted it."""
    known = role.isNotNull()
    ok = F.coalesce(password_ok, F.lit(False))
    wrong_portal = (~F.coalesce(portal.isin(*FORM_PORTALS), F.lit(False)) |
                    ((portal == "mess") & (role != "admin")) |
                    ((portal == "hospital") & (role == "admin")))
    form = (F.when(~admitted, F.lit("rate_limited"))
            .when(~known | wrong_portal, F.lit("invalid_role"))
            .when((portal == "mess") & password_ok.isNull(), F.lit("missing_password_hash"))
            .when(~ok, F.lit("invalid_password"))
            .otherwise(F.lit("success")))
    api_portal_bad = F.coalesce(((portal == "mess") & (role != "admin")) |
                                ((portal == "hospital") & (role == "admin")), F.lit(False))
    api = (F.when(~known | ~ok, F.lit("INVALID_CREDENTIALS"))
           .when(api_portal_bad, F.lit("INSUFFICIENT_PRIVILEGES"))
           .otherwise(F.lit("success")))
    outcome = F.when(channel == "form", form).otherwise(api)
    user_type = F.when(outcome == "success",
                       F.when(portal == "mess", F.lit("mess_owner"))
                       .when(role == "receptionist", F.lit("receptionist"))
                       .otherwise(F.lit("hospital")))
    return outcome, user_type


LIMITER_OUT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("admitted", T.BooleanType()),
])


def admit_in_order(ts_us: np.ndarray, window_us: int = LIMIT_WINDOW_SECONDS * 1_000_000,
                   limit: int = LIMIT_ATTEMPTS) -> np.ndarray:
    """Which of one address's attempts, in (ts, event_id) order, are admitted:
    those with fewer than ``limit`` admitted ones in (t - window, t].

    Rejected attempts do not count, so once the limit is reached the next one
    admitted is the first after the oldest of the last ``limit`` has left the
    window."""
    admitted: list[int] = []
    at = 0
    while at < len(ts_us):
        if len(admitted) >= limit:
            at = max(at, int(np.searchsorted(ts_us, ts_us[admitted[-limit]] + window_us)))
            if at == len(ts_us):
                break
        admitted.append(at)
        at += 1
    flags = np.zeros(len(ts_us), bool)
    flags[admitted] = True
    return flags


def _limit_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fold every burst of one bucket: rows sorted by (address, burst, ts,
    event_id), each burst folded from an empty limiter."""
    pdf = pdf.sort_values(["ip", "burst", "ts_us", "event_id"], kind="mergesort")
    ips, bursts = pdf["ip"].to_numpy(), pdf["burst"].to_numpy()
    ts = pdf["ts_us"].to_numpy()
    flags = np.empty(len(pdf), dtype=bool)
    start = 0
    for i in range(1, len(pdf) + 1):
        if i == len(pdf) or ips[i] != ips[start] or bursts[i] != bursts[start]:
            flags[start:i] = admit_in_order(ts[start:i])
            start = i
    return pd.DataFrame({"event_id": pdf["event_id"].astype("int64").to_numpy(), "admitted": flags})


def limiter_bursts(form_attempts: DataFrame) -> DataFrame:
    """Tag each form attempt with its burst: a pause of at least the window
    length empties the limiter, so attempts after it never depend on earlier
    ones and each burst can be folded on its own."""
    return split_on_gaps(form_attempts, key="ip", ts="ts", tie="event_id",
                         gap_seconds=LIMIT_WINDOW_SECONDS, inclusive=True, name="burst")


def rate_limit_attempts(attempts: DataFrame) -> DataFrame:
    """(event_id, admitted) for form attempts, per address in (ts, event_id)
    order.  Attempts are first split into independent bursts (distributed,
    skew-safe); only the fold inside one burst is sequential Python."""
    form = once(attempts.select("event_id", "ts", "ip", "channel"), "event_id").where(
        F.col("channel") == "form")
    bursts = limiter_bursts(form)
    # Bursts are hashed into buckets (16 per shuffle partition) so one Python
    # call folds many bursts; a hot address's bursts spread over buckets.
    buckets = max(256, 16 * int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return (bursts.select("ip", "burst", "event_id", F.unix_micros("ts").alias("ts_us"))
            .withColumn("_bucket", F.pmod(F.xxhash64("ip", "burst"), F.lit(buckets)))
            .groupBy("_bucket").applyInPandas(_limit_bucket, LIMITER_OUT))


def classify_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """(event_id, admitted, outcome, user_type) for every login attempt.
    API attempts are never limited."""
    a = once(attempts, "event_id")
    limited = rate_limit_attempts(a)
    u = users.select(F.col("username").alias("_u"), F.col("role").alias("_role"))
    j = (a.join(limited, "event_id", "left")
         .join(u, a["username"] == u["_u"], "left"))
    admitted = F.coalesce(F.col("admitted"), F.lit(True))
    outcome, user_type = login_outcome(F.col("channel"), F.col("portal"), F.col("_role"),
                                       F.col("password_ok"), admitted)
    return j.select("event_id", admitted.alias("admitted"), outcome.alias("outcome"),
                    user_type.alias("user_type"))


def login_report_by_address(attempts: DataFrame, classified: DataFrame) -> DataFrame:
    """(ip, attempts, succeeded, failed, rate_limited, usernames, tries_before_success).

    The last is the greatest number of attempts between two successes of the address,
    or before its first one; NULL without a success.  An attempt's number within
    its address is a running sum over slices of the log, so a busy address is spread
    over many tasks, and only the successes, told apart by those numbers, are compared."""
    a = once(attempts.select("event_id", "ts", "ip", "username"), "event_id").join(
        classified.select("event_id", "outcome"), "event_id")
    numbered = running_total(a.withColumn("one", F.lit(1).cast("long")), ["ip"], ["ts", "event_id"], "one", "number")
    succeeded = F.col("outcome") == "success"
    limited = F.col("outcome") == "rate_limited"
    names = numbered.groupBy("ip", "username").agg(
        F.count("*").alias("n"), F.count_if(succeeded).alias("good"), F.count_if(limited).alias("limited"))
    totals = names.groupBy("ip").agg(
        F.sum("n").alias("attempts"), F.sum("good").alias("succeeded"), F.sum("limited").alias("rate_limited"),
        F.count("username").alias("usernames"))
    steps = next_in_order(numbered.where(succeeded).select("ip", "ts", "event_id", "number"), "ip", "ts", "event_id", ["number"])
    tries = steps.groupBy("ip").agg(F.greatest(F.min("number") - 1, F.max(F.col("next_number") - F.col("number") - 1))
                                    .alias("tries_before_success"))
    return totals.join(tries, "ip", "left").select(
        "ip", "attempts", "succeeded", (F.col("attempts") - F.col("succeeded") - F.col("rate_limited")).alias("failed"),
        "rate_limited", "usernames", "tries_before_success")


AUDIT_PERMISSIONS_SQL = """
WITH p(role, resource, actions) AS (VALUES
  ('admin', '*', ['*']), ('admin', 'orders', ['get', 'post', 'put', 'delete']),
  ('admin', 'patients', ['get', 'post', 'put', 'delete']), ('admin', 'menu', ['get', 'post', 'put', 'delete']),
  ('admin', 'reports', ['get', 'post']), ('admin', 'tiffin_orders', ['get', 'post', 'put', 'delete']),
  ('nurse', 'orders', ['get', 'post']), ('nurse', 'patients', ['get']), ('nurse', 'menu', ['get']),
  ('kitchen', 'orders', ['get', 'put']), ('kitchen', 'menu', ['get']),
  ('delivery', 'orders', ['get', 'put']), ('delivery', 'menu', ['get']),
  ('receptionist', 'tiffin_orders', ['get', 'post', 'put', 'delete']), ('receptionist', 'patients', ['get']),
  ('receptionist', 'menu', ['get'])),
r AS (SELECT DISTINCT event_id, role, resource, lower(method) AS action FROM requests)
SELECT r.event_id, r.role, r.resource, r.action,
  CASE WHEN r.role IS NULL OR r.role = '' THEN 'unauthenticated'
       WHEN r.role = 'admin' THEN 'allowed'
       WHEN coalesce(list_contains(p.actions, r.action) OR list_contains(p.actions, '*'), false) THEN 'allowed'
       ELSE 'forbidden' END AS label
FROM r LEFT JOIN p ON p.role = r.role AND p.resource = r.resource
"""

CLASSIFY_LOGINS_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT * FROM login_attempts),
f AS (SELECT event_id, ip, epoch_us(ts) AS t,
             ROW_NUMBER() OVER (PARTITION BY ip ORDER BY ts, event_id) AS rn
      FROM a WHERE channel = 'form'),
lim(ip, rn, event_id, admitted, kept) AS (
  SELECT ip, rn, event_id, true, [t] FROM f WHERE rn = 1
  UNION ALL
  SELECT f.ip, f.rn, f.event_id,
         len(list_filter(lim.kept, lambda x: x > f.t - 900000000)) < 5,
         CASE WHEN len(list_filter(lim.kept, lambda x: x > f.t - 900000000)) < 5
              THEN list_append(list_filter(lim.kept, lambda x: x > f.t - 900000000), f.t)
              ELSE list_filter(lim.kept, lambda x: x > f.t - 900000000) END
  FROM lim JOIN f ON f.ip = lim.ip AND f.rn = lim.rn + 1),
u AS (SELECT username, arg_min(role, id) AS role FROM users GROUP BY username),
j AS (SELECT a.*, coalesce(lim.admitted, true) AS admitted, u.role
      FROM a LEFT JOIN lim ON lim.event_id = a.event_id LEFT JOIN u ON u.username = a.username),
o AS (
  SELECT event_id, admitted, portal, role, CASE
    WHEN channel = 'form' THEN CASE
      WHEN NOT admitted THEN 'rate_limited'
      WHEN role IS NULL OR coalesce(portal NOT IN ('mess', 'hospital'), true)
           OR (portal = 'mess' AND role <> 'admin') OR (portal = 'hospital' AND role = 'admin') THEN 'invalid_role'
      WHEN portal = 'mess' AND password_ok IS NULL THEN 'missing_password_hash'
      WHEN NOT coalesce(password_ok, false) THEN 'invalid_password'
      ELSE 'success' END
    ELSE CASE
      WHEN role IS NULL OR NOT coalesce(password_ok, false) THEN 'INVALID_CREDENTIALS'
      WHEN (portal = 'mess' AND role <> 'admin') OR (portal = 'hospital' AND role = 'admin')
        THEN 'INSUFFICIENT_PRIVILEGES'
      ELSE 'success' END
    END AS outcome
  FROM j)
SELECT event_id, admitted, outcome,
  CASE WHEN outcome = 'success' THEN
    CASE WHEN portal = 'mess' THEN 'mess_owner' WHEN role = 'receptionist' THEN 'receptionist' ELSE 'hospital' END
  END AS user_type
FROM o
"""
