"""The streaming jobs: event routing, connections, login guard, sessions, token
use and the ward board.

Each ``run_*`` function takes in what a source folder holds since the last run
and stops, so it can be scheduled repeatedly; it goes on from the checkpoint in
``out_dir``.  The functions beside it read the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators import access, events as ev
from trayline.operators.changes import apply_order_commands, settle
from trayline.operators.worklists import ward_board
from trayline.sources import schemas
from trayline.sources.tables import once
from trayline.streaming.by_day import DayTable, distinct_days
from trayline.streaming.by_key import BATCH, current_results, history, read_stream, update_by_key

OUTBOX = ["event_id", "ts", "room", "event", "type", "priority", "payload"]
NOTICE = ["event_id", "event", "ts", "room", "user_id"]
REJECTED = ["event_id", "ts", "channel", "kind", "socket_id", "payload", "reason"]


def routed_rows(events: DataFrame) -> DataFrame:
    """Outbox rows and rejected events of a stream as one row set, told
    apart by ``kind_of_row`` ('outbox' or 'rejected')."""
    checked = ev.parsed(events)
    outbox = ev.routes_of(checked).select(F.lit("outbox").alias("kind_of_row"), *OUTBOX)
    rejected = checked.where(F.col("reason").isNotNull()).select(F.lit("rejected").alias("kind_of_row"), *REJECTED)
    return outbox.unionByName(rejected, allowMissingColumns=True)


def run_route_service_events(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Accept or reject each event and append the room messages and the rejected
    events to ``out_dir/routed``.

    Routing looks at one event at a time, so no event can be late.  Spark's file
    sink commits each batch exactly once; an event that the log itself repeats is
    taken once by the readers below."""
    events = read_stream(spark, source, schemas.SERVICE_EVENTS, max_files_per_trigger)
    (routed_rows(events).writeStream.format("parquet").partitionBy("kind_of_row")
     .option("path", f"{out_dir}/routed").option("checkpointLocation", f"{out_dir}/checkpoint")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def read_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """The room messages written by the router."""
    return spark.read.parquet(f"{out_dir}/routed").where("kind_of_row = 'outbox'").select(*OUTBOX).distinct()


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected events written by the router, with their reason."""
    return spark.read.parquet(f"{out_dir}/routed").where("kind_of_row = 'rejected'").select(*REJECTED).distinct()


def run_connections(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep the connection intervals of every socket, and append the connect and
    disconnect notices not yet sent to ``out_dir/notices``."""
    events = read_stream(spark, source, schemas.SERVICE_EVENTS, max_files_per_trigger)
    relevant = events.where(F.col("socket_id").isNotNull() & F.col("kind").isin("authenticate", "disconnect"))
    update_by_key(relevant.select("event_id", "ts", "kind", "socket_id", "actor"), "socket_id", ev.connections, out_dir)
    notices = ev.connection_notices(read_connections(spark, out_dir)).select(*NOTICE)
    path = f"{out_dir}/notices"
    notices.limit(0).write.mode("append").parquet(path)  # the first run finds a table as well
    sent = spark.read.schema(notices.schema).parquet(path)
    notices.join(sent, ["event_id", "event"], "left_anti").select(*NOTICE).write.mode("append").parquet(path)


def read_connections(spark: SparkSession, out_dir: str) -> DataFrame:
    """The connections so far, as ``operators.events.connections`` gives them."""
    return current_results(spark, out_dir, "event_id")


def run_login_guard(spark: SparkSession, source: str, users: DataFrame, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Limit form logins per address and classify every attempt."""
    attempts = read_stream(spark, source, schemas.LOGIN_ATTEMPTS, max_files_per_trigger)
    update_by_key(attempts, "ip", lambda rows: access.classify_logins(rows, users), out_dir)


def read_login_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(event_id, admitted, outcome, user_type, retry_after_seconds) of each attempt."""
    wait = F.when(~F.col("admitted"), F.lit(access.RETRY_AFTER_SECONDS))
    return current_results(spark, out_dir, "event_id").withColumn("retry_after_seconds", wait)


STRETCH = "session_id string, session_start timestamp, session_end timestamp, requests long"


def _stretches(spark: SparkSession, out_dir: str) -> DayTable:
    """The sessions' current and earlier states, each under the day of its end."""
    return DayTable(spark, f"{out_dir}/stretches", f"{STRETCH}, closed boolean, merged boolean")


def _current(stretches: DataFrame) -> DataFrame:
    """The latest state of each session; those that became part of another are gone."""
    latest = F.max(F.struct("batch", "merged", "session_end", "requests", "closed")).alias("s")
    return stretches.groupBy("session_id", "session_start").agg(latest).where("NOT s.merged").select(
        "session_id", "session_start", "s.session_end", "s.requests", "s.closed", "s.batch")


def run_sessions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the idle-timeout sessions of every session id, and append each session to
    ``out_dir/closed`` once no request after the newest one seen can extend it.

    Of earlier requests only their ids are kept, by day, so that a copy counts
    once.  A batch joins its requests to the sessions that they can reach: those that
    end at most the allowed gap before its earliest request, or were still open.  A
    request that arrives after its session was closed changes the session, but does
    not close it a second time."""
    requests = read_stream(spark, source, schemas.REQUESTS, max_files_per_trigger)
    seen = DayTable(spark, f"{out_dir}/seen", "event_id long")
    progress = DayTable(spark, f"{out_dir}/progress", "newest timestamp")
    closed = DayTable(spark, f"{out_dir}/closed", STRETCH)
    stretches = _stretches(spark, out_dir)
    gap = F.make_dt_interval(secs=F.lit(ev.SESSION_GAP_SECONDS))

    def update(batch: DataFrame, number: int) -> None:
        arrived = settle(batch.distinct())
        known = seen.read(distinct_days(arrived, "ts")).where(F.col("batch") < number).select("event_id")
        fresh = settle(arrived.join(known, "event_id", "left_anti"))
        before = progress.read().where(F.col("batch") < number).agg(F.unix_micros(F.max("newest"))).first()[0]
        first, last = fresh.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
        if first is None:
            return
        newest = F.timestamp_micros(F.lit(max(last, before or last)))
        # Sessions that end earlier can neither be extended nor become closed now.
        earliest = dt.datetime.fromtimestamp(min(first, before or first) // 1_000_000 - ev.SESSION_GAP_SECONDS, dt.timezone.utc)
        active = _current(stretches.read(since=earliest.date()).where(F.col("batch") < number))
        parts = ev.hourly_stretches(fresh).withColumn("closed", F.lit(False)).unionByName(active, allowMissingColumns=True)
        merged = ev.merge_stretches(parts, F.max("closed").alias("was_closed"), F.collect_list(
            F.when(F.col("batch").isNotNull(), F.struct("session_start", "session_end"))).alias("earlier"),
            F.count("*").alias("parts"))
        ends = F.col("session_end") + gap < newest
        settled = settle(merged.withColumn("closed", F.col("was_closed") | ends).where(
            (F.col("parts") > F.size("earlier")) | (F.size("earlier") > 1) | (F.col("closed") != F.col("was_closed"))))
        replaced = settled.select("session_id", F.col("session_start").alias("start"), F.explode("earlier").alias("e")).where(
            "e.session_start <> start").select("session_id", "e.*", F.lit(0).cast("long").alias("requests"),
                                               F.lit(False).alias("closed"), F.lit(True).alias("merged"))
        current = settled.select("session_id", "session_start", "session_end", "requests", "closed", F.lit(False).alias("merged"))
        stretches.add(current.unionByName(replaced), "session_end", number)
        closed.add(settled.where("closed AND NOT was_closed").select("session_id", "session_start", "session_end", "requests"),
                   "session_end", number)
        seen.add(fresh.select("event_id", "ts").distinct(), "ts", number)
        progress.add(spark.range(1).select(newest.alias("newest")), "newest", number)

    (requests.select("event_id", "ts", "session_id").writeStream.foreachBatch(update)
     .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """(session_id, session_start, session_end, requests) of all sessions so far."""
    return _current(_stretches(spark, out_dir).read()).drop("closed", "batch")


def read_closed_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions as they were when they were closed, each once."""
    return DayTable(spark, f"{out_dir}/closed", STRETCH).read().drop("day", "batch")


def run_token_use(spark: SparkSession, requests_source: str, revocations_source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Label the token of every request.

    A revocation matters for 24 hours, so a batch looks only at the revocations of
    the days of its requests and of the days before; older ones are not read again,
    unless a late request needs them.  Late revocations relabel the requests
    of the token on their own and the next day.  Both logs are one stream, in which a
    row without ``event_id`` is a revocation."""
    requests = read_stream(spark, requests_source, schemas.REQUESTS, max_files_per_trigger)
    revocations = read_stream(spark, revocations_source, schemas.REVOCATIONS, max_files_per_trigger)
    both = requests.select("event_id", "ts", "token_id", "token_issued_at").unionByName(
        revocations.select("token_id", F.col("revoked_at").alias("ts")), allowMissingColumns=True)
    used = DayTable(spark, f"{out_dir}/requests", "event_id long, ts timestamp, token_id string, token_issued_at timestamp")
    revoked = DayTable(spark, f"{out_dir}/revocations", "token_id string, revoked_at timestamp")
    one_day = dt.timedelta(days=1)

    def update(batch: DataFrame, number: int) -> None:
        used.add(batch.where("event_id IS NOT NULL"), "ts", number)
        revoked.add(batch.where("event_id IS NULL").select("token_id", F.col("ts").alias("revoked_at")), "revoked_at", number)
        own = F.col("batch") == number
        days = distinct_days(batch.where("event_id IS NOT NULL"), "ts")
        revoked_on = distinct_days(batch.where("event_id IS NULL"), "ts")
        again = revoked_on | {d + one_day for d in revoked_on}
        tokens = revoked.read(revoked_on).where(own).select("token_id").distinct()
        columns = ["event_id", "ts", "token_id", "token_issued_at"]
        affected = used.read(days).where(own).select(*columns).unionByName(
            used.read(again).select(*columns).join(tokens, "token_id", "left_semi"))
        needed = days | again
        labels = access.audit_token_use(affected, revoked.read(needed | {d - one_day for d in needed}).select(
            "token_id", "revoked_at"))
        labels.withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").parquet(f"{out_dir}/results")

    (both.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def read_token_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """(event_id, label) of every request so far."""
    return current_results(spark, out_dir, "event_id")


def run_ward_board(spark: SparkSession, source: str, orders: DataFrame, users: DataFrame, patients: DataFrame,
                   menu: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Renew the board of open orders after each batch of order commands.

    A late command can change which id an order created after it gets.  So every
    batch applies all commands so far to the starting snapshot ``orders``; a few
    large batches are cheaper than many small ones.  A batch that is repeated after
    a failure adds the same rows again, which the readers take once.
    """
    def update(batch: DataFrame, number: int) -> None:
        batch.withColumn(BATCH, F.lit(number)).write.mode("append").partitionBy(BATCH).parquet(f"{out_dir}/history")
        commands = once(history(spark, out_dir, schemas.ORDER_COMMANDS).drop(BATCH), "seq")
        results = apply_order_commands(orders, commands, users, patients, menu)
        # A row without a board says that the batch is whole, also when no order is open.
        board = spark.range(1).select(F.lit(True).alias("whole")).unionByName(
            ward_board(results["snapshot"], patients).withColumn("whole", F.lit(False)), allowMissingColumns=True)
        for name, rows in (("rejected", results["rejected"]), ("board", board)):
            rows.withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").parquet(f"{out_dir}/{name}")

    commands = read_stream(spark, source, schemas.ORDER_COMMANDS, max_files_per_trigger)
    (commands.writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def _latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    last = spark.read.parquet(f"{out_dir}/board").where("whole").agg(F.max(BATCH)).scalar()
    return spark.read.parquet(f"{out_dir}/{name}").where(F.col(BATCH) == last).drop(BATCH).distinct()


def read_ward_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board after the last whole batch, as ``operators.worklists.ward_board`` gives it."""
    return _latest(spark, out_dir, "board").where(~F.col("whole")).drop("whole")


def read_rejected_commands(spark: SparkSession, out_dir: str) -> DataFrame:
    """All commands so far that were rejected, each with its ``reason``."""
    return _latest(spark, out_dir, "rejected")
