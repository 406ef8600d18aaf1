"""Streams equal their batch jobs over all rows seen so far, whatever arrives when."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows_of
from trayline.operators import events as E
from trayline.plans import changes, events as batch, streams
from trayline.sources import schemas
from trayline.sources.tables import read_table
from trayline.streaming import jobs

STREAMS = {
    "route_service_events": (["service_events"], batch.route_events),
    "presence_stream": (["service_events"], batch.presence_by_role),
    "login_guard_stream": (["login_attempts"], batch.classify_logins),
    "session_stream": (["requests"], lambda s, d: batch.sessionize_activity(s, d).select(
        "session_id", "session_start", "session_end", "requests")),
    "token_revocation_stream": (["requests", "revocations"], batch.audit_token_use),
}


def add_part(spark, source, target, table, newer_half: bool):
    """Append one half of a log, split at its median time, to the same log in ``target``."""
    rows = read_table(spark, source, table)
    ts = F.unix_micros("revoked_at" if table == "revocations" else "ts")
    middle = rows.agg(F.percentile_approx(ts, 0.5)).first()[0]
    part = rows.where(ts > middle if newer_half else ts <= middle)
    part.repartition(2).write.mode("append").parquet(os.path.join(target, f"{table}.parquet"))


@pytest.mark.parametrize("newer_first", [False, True])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_growing_log_equals_batch(spark, odd, tmp_path, name, newer_first):
    """A second run with the same folder goes on, also when the older half of the
    log comes last and the partition settings have changed."""
    tables, twin = STREAMS[name]
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    read_table(spark, odd, "users").write.parquet(os.path.join(logs, "users.parquet"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for newer in (newer_first, not newer_first):
            for table in tables:
                add_part(spark, odd, logs, table, newer)
            assert_same(rows_of(getattr(streams, name)(spark, logs, out)), rows_of(twin(spark, logs)))
            spark.conf.set("spark.sql.shuffle.partitions", "3")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert_same(rows_of(getattr(streams, name)(spark, logs, out)), rows_of(twin(spark, odd)))


def test_many_small_batches(spark, odd, tmp_path):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    for newer in (True, False):
        add_part(spark, odd, logs, "requests", newer)
    jobs.run_sessions(spark, os.path.join(logs, "requests.parquet"), out, max_files_per_trigger=1)
    assert_same(rows_of(jobs.read_sessions(spark, out)), rows_of(E.sessions(read_table(spark, odd, "requests"))))


@pytest.mark.parametrize("newer_first", [False, True])
def test_closed_sessions_are_told_once(spark, odd, tmp_path, newer_first):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    for newer in (newer_first, not newer_first):
        add_part(spark, odd, logs, "requests", newer)
        streams.session_stream(spark, logs, out)
    newest = read_table(spark, odd, "requests").agg(F.max(F.unix_micros("ts"))).first()[0]
    sessions = jobs.read_sessions(spark, out)
    over = F.lit(newest) - F.unix_micros("session_end") > ev_gap()
    closed = jobs.read_closed_sessions(spark, out)
    if not newer_first:  # no request was late, so each was closed in its final state
        assert_same(rows_of(closed), rows_of(sessions.where(over)))
    # Every session that is over was told: it holds at least one that was.
    same = (closed["session_id"] == sessions["session_id"]) & closed["session_start"].between(
        sessions["session_start"], sessions["session_end"])
    assert sessions.where(over).join(closed, same, "left_anti").count() == 0
    assert closed.count() == closed.select("session_id", "session_start").distinct().count()


def ev_gap() -> int:
    return E.SESSION_GAP_SECONDS * 1_000_000


def test_old_revocations_are_not_read(spark, tmp_path):
    """Made-up log: the second run's requests need no revocation of the first day, whose file is broken by then."""
    logs, out = tmp_path / "logs", str(tmp_path / "out")

    def run(day: int, revoked: bool):
        at = F.lit(f"2025-01-{day:02} 12:00:00").cast("timestamp")
        later = at + F.expr("INTERVAL 1 HOUR")
        row = spark.range(1).select(F.lit(day).cast("long").alias("event_id"), later.alias("ts"), F.lit("t").alias("token_id"),
                                    at.alias("token_issued_at"))
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REQUESTS.fields if f.name not in row.columns]
        row.select("*", *rest).write.mode("append").parquet(str(logs / "requests.parquet"))
        revocation = spark.range(int(revoked)).select(F.lit("t").alias("token_id"), at.alias("revoked_at"))
        revocation.write.mode("append").parquet(str(logs / "revocations.parquet"))
        return dict(map(tuple, streams.token_revocation_stream(spark, str(logs), out).collect()))

    assert run(1, revoked=True) == {1: "TOKEN_REVOKED"}
    for file in (tmp_path / "out" / "revocations" / "day=2025-01-01").glob("part-*"):
        file.write_bytes(b"broken")
    spark.catalog.clearCache()
    assert run(5, revoked=False) == {1: "TOKEN_REVOKED", 5: "VALID"}
    with pytest.raises(Exception):
        run(2, revoked=False)


def test_notices_are_sent_once(spark, odd, tmp_path):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    for newer in (False, True):
        add_part(spark, odd, logs, "service_events", newer)
        streams.connection_intervals_stream(spark, logs, out)
    want = E.connection_notices(E.connections(read_table(spark, odd, "service_events")))
    assert_same(rows_of(spark.read.parquet(os.path.join(out, "notices")).select(*jobs.NOTICE)), rows_of(want.select(*jobs.NOTICE)))


def test_rejected_events_carry_their_reason(spark, odd, tmp_path):
    jobs.run_route_service_events(spark, os.path.join(odd, "service_events.parquet"), str(tmp_path))
    want = batch.ingest_events(spark, odd).where("NOT accepted").select("event_id", "reason")
    assert_same(rows_of(jobs.read_rejected(spark, str(tmp_path)).select("event_id", "reason")), rows_of(want))


def test_login_limit_holds_across_runs(spark, tmp_path):
    """Six attempts made up for this test, the sixth alone in a second run."""
    users = spark.createDataFrame([(1, "nurse1", "nurse", "N")], schemas.USERS)
    attempts = str(tmp_path / "attempts")
    for ids in (range(5), [5]):
        rows = spark.createDataFrame([(i,) for i in ids], "event_id long").select(
            "event_id", F.timestamp_seconds(F.col("event_id")).alias("ts"), F.lit("10.0.0.1").alias("ip"),
            F.lit("form").alias("channel"), F.lit("hospital").alias("portal"), F.lit("nurse1").alias("username"),
            F.lit(True).alias("password_ok"))
        rows.write.mode("append").parquet(attempts)
        jobs.run_login_guard(spark, attempts, users, str(tmp_path / "guard"))
    got = {r.event_id: (r.outcome, r.retry_after_seconds)
           for r in jobs.read_login_outcomes(spark, str(tmp_path / "guard")).collect()}
    assert got == {**{i: ("success", None) for i in range(5)}, 5: ("rate_limited", 900)}


def test_ward_board_equals_a_plain_count(spark, odd, tmp_path):
    """The newer commands come first; the board follows the orders of the whole command log."""
    logs, out = str(tmp_path / "logs"), str(tmp_path / "out")
    for table in ("users", "patients", "menu_items", "meal_orders"):
        read_table(spark, odd, table).write.parquet(os.path.join(logs, f"{table}.parquet"))
    for newer in (True, False):
        add_part(spark, odd, logs, "order_commands", newer)
        got = rows_of(streams.live_ward_board(spark, logs, out))
    wards = {r.id: r.ward for r in read_table(spark, odd, "patients").collect()}
    board = {}
    for order in changes.apply_order_commands(spark, odd, str(tmp_path / "batch")).collect():
        if order.status in ("placed", "in_kitchen", "out_for_delivery") and order.patient_id in wards:
            board.setdefault(wards[order.patient_id], []).append((order.status, order.created_at))
    assert_same(got, [(ward, *(sum(s == status for s, _ in found) for status in ("placed", "in_kitchen", "out_for_delivery")),
                       min(at for _, at in found)) for ward, found in board.items()])
    rejected = jobs.read_rejected_commands(spark, out)
    assert 0 < rejected.count() == rejected.select("seq").distinct().count()
