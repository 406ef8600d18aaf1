"""Applying batches of change commands to table snapshots.

The service changes one row per request.  Here a whole command log is applied
to a snapshot at once, with the result one-by-one application would give:

* commands are taken once per ``seq`` and in ``seq`` order;
* invalid commands are rejected first (a failed statement changes nothing);
* new rows get ids after the snapshot's largest id, in ``seq`` order;
* a command on a row applies only if the row exists at that point: it is in
  the snapshot or was created by an earlier command, and no earlier accepted
  delete removed it;
* each column takes its latest accepted writer.

Latest-writer selection is an aggregation per row id (``max`` of
``struct(seq, value)``), which Spark combines map-side, so a hot row costs
one partial result per task.  The snapshot meets the per-row changes in one
join, which adaptive execution turns into a broadcast when the changes are
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.text import trim_all
from trayline.operators.quality import (VALIDATE_PATIENTS_SQL, is_iso_date, patient_errors,
                                        trimmed_patient_form)
from trayline.operators.ranking import number_rows
from trayline.operators.routing import created_routes, everyone_routes, status_routes
from trayline.session import shared_dir
from trayline.sources import schemas
from trayline.sources.tables import once

ORDER_ROLES = {
    "create": ["nurse", "admin"],
    "status": ["kitchen", "delivery", "admin"],
    "consumption": ["delivery", "admin"],
}
WASTE_BY_CONSUMPTION = {"eaten": 0, "partial": 50, "refused": 100}


def settle(commands: DataFrame) -> DataFrame:
    """Save a batch's commands (checked, or with their target's existence)
    to the shared checkpoint folder.  Every result of a batch (snapshot,
    rejects, audit, outbox) reads them, so they are worked out once, and a
    lost executor re-reads them instead of re-running the whole lineage."""
    shared_dir(commands.sparkSession)
    return commands.checkpoint(eager=True)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def with_actor_role(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the actor's role (NULL when the user is unknown)."""
    roles = users.select(F.col("id").alias("_uid"), F.col("role").alias("actor_role"))
    return (commands.join(roles, commands["user_id"] == roles["_uid"], "left").drop("_uid"))


def new_ids(accepted_creates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Number accepted creates in seq order after the snapshot's largest id.
    ``snapshot`` may hold repeated rows (they share their id)."""
    top = snapshot.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(accepted_creates, ["seq"], "_n")
    return numbered.withColumn("new_id", (top + F.col("_n")).cast("long")).drop("_n")


def present_keys(big: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The values of ``wanted``'s single column that occur as ``big.key``.

    The wanted keys come from a command batch and are few; they are made
    distinct and semi-joined against ``big``, so ``big`` is filtered where it
    lies instead of being shuffled whole into a join with the batch.
    """
    w = wanted.select(F.col(wanted.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return big.select(key).join(w, key, "left_semi").distinct()


def existing_at(commands: DataFrame, snapshot_ids: DataFrame, created: DataFrame) -> DataFrame:
    """Flag ``exists`` on commands whose target row exists when they run:
    it is in the snapshot, or an earlier command created it."""
    known = present_keys(snapshot_ids, "id", commands.select("id")).select(
        F.col("id").alias("_sid"))
    c = created.select(F.col("new_id").alias("_cid"), F.col("seq").alias("_cseq"))
    out = (commands.join(known, commands["id"] == known["_sid"], "left")
           .join(c, commands["id"] == c["_cid"], "left"))
    return (out.withColumn("exists", F.col("_sid").isNotNull() |
                           F.coalesce(F.col("_cseq") < F.col("seq"), F.lit(False)))
            .drop("_sid", "_cid", "_cseq"))


def by_id(snapshot: DataFrame) -> DataFrame:
    """One row per id, hash-partitioned by id: the rows are shuffled once by
    id, copies (identical rows) are removed by a hash aggregate inside each
    partition, and the per-id changes (grouped by id as well) join it without
    moving the snapshot again."""
    return snapshot.repartition("id").distinct()


def latest(value: Column, when: Column, name: str) -> Column:
    """Aggregate: the value of the latest (by seq) row where ``when`` holds."""
    return F.max(F.when(when, F.struct(F.col("seq"), value.alias("v")))).alias(name)


# ---------------------------------------------------------------- meal orders

def order_commands_checked(commands: DataFrame, users: DataFrame, patients: DataFrame,
                           menu: DataFrame) -> DataFrame:
    """Commands once per seq with the actor's role and a ``reason`` (NULL
    for accepted commands)."""
    c = with_actor_role(once(commands, "seq"), users)
    pids = patients.select(F.col("id").alias("_p"), F.lit(True).alias("_patient_ok"))
    mids = menu.select(F.col("id").alias("_m"), F.lit(True).alias("_item_ok"))
    c = (c.join(pids, c["patient_id"] == pids["_p"], "left")
         .join(mids, c["item_id"] == mids["_m"], "left").drop("_p", "_m"))
    op = F.col("op")
    allowed = F.coalesce(
        F.when(op == "create", F.col("actor_role").isin(*ORDER_ROLES["create"]))
        .when(op == "status", F.col("actor_role").isin(*ORDER_ROLES["status"]))
        .when(op == "consumption", F.col("actor_role").isin(*ORDER_ROLES["consumption"])),
        F.lit(False))
    reason = first_reason(
        (F.col("user_id").isNull() | F.col("actor_role").isNull(), "unknown_user"),
        (~F.coalesce(op.isin(*ORDER_ROLES), F.lit(False)), "bad_op"),
        (~allowed, "forbidden"),
        ((op == "create") & F.col("_patient_ok").isNull(), "unknown_patient"),
        ((op == "create") & F.col("_item_ok").isNull(), "unknown_item"),
        ((op == "status") & ~F.coalesce(F.col("status").isin(*schemas.ORDER_STATUSES), F.lit(False)),
         "bad_status"),
    )
    return c.withColumn("reason", reason).drop("_patient_ok", "_item_ok")


def stored_consumption(value: Column) -> Column:
    known = F.coalesce(value.isin(*WASTE_BY_CONSUMPTION), F.lit(False))
    return F.when(known, value).otherwise(F.lit("unknown"))


def stored_waste(value: Column) -> Column:
    out = F.lit(0)
    for k, w in WASTE_BY_CONSUMPTION.items():
        out = F.when(value == F.lit(k), F.lit(w)).otherwise(out)
    return out.cast("int")


def _order_batch(snapshot: DataFrame, commands: DataFrame, users: DataFrame, patients: DataFrame,
                 menu: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All commands with their ``reason``, the accepted creates with their
    ``new_id``, and the other accepted ones with whether their order ``exists``."""
    checked = settle(order_commands_checked(commands, users, patients, menu))
    accepted = checked.where(F.col("reason").isNull())
    creates = settle(new_ids(accepted.where(F.col("op") == "create"), snapshot))
    # Repeated snapshot rows share their id, so the raw ids serve; the
    # de-duplicated snapshot is only needed for the rows themselves.
    updates = settle(existing_at(accepted.where(F.col("op") != "create"), snapshot.select("id"), creates))
    return checked, creates, updates


def apply_order_commands(snapshot: DataFrame, commands: DataFrame, users: DataFrame,
                         patients: DataFrame, menu: DataFrame) -> dict[str, DataFrame]:
    """Apply create, status and consumption commands.  Returns ``snapshot``
    (one row per resulting order), ``rejected`` (commands with a reason),
    ``audit`` (one row per accepted command) and ``outbox`` (room messages)."""
    checked, creates, updates = _order_batch(snapshot, commands, users, patients, menu)
    created_rows = creates.select(
        F.col("new_id").alias("id"), "patient_id", "item_id",
        F.coalesce("special_instructions", F.lit("")).alias("special_instructions"),
        F.lit("placed").alias("status"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.col("user_id").alias("created_by"),
        F.lit("unknown").alias("consumption_status"), F.lit(0).alias("waste_percent"),
        F.lit(None).cast("timestamp").alias("consumption_recorded_at"))
    applying = updates.where("exists")
    changes = applying.groupBy("id").agg(
        latest(F.col("status"), F.col("op") == "status", "_status"),
        latest(F.struct(stored_consumption(F.col("consumption_status")).alias("c"),
                        stored_waste(F.col("consumption_status")).alias("w"),
                        F.col("ts").alias("t")), F.col("op") == "consumption", "_cons"),
        F.max(F.struct("seq", "ts")).alias("_last"))
    cols = [f.name for f in schemas.MEAL_ORDERS.fields]
    # The snapshot and the changes are both partitioned by id, so their join
    # moves neither again; the batch's new orders are merged on their own.
    merged = _apply_order_changes(by_id(snapshot).join(changes, "id", "left")).unionByName(
        _apply_order_changes(created_rows.join(changes, "id", "left")))

    audit = order_audit(creates, updates)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        *[f.name for f in schemas.ORDER_COMMANDS.fields], "reason")
    outbox = order_outbox(creates, updates, snapshot, created_rows, patients, menu)
    return {"snapshot": merged.select(*cols), "rejected": rejected, "audit": audit, "outbox": outbox}


def _apply_order_changes(joined: DataFrame) -> DataFrame:
    """Each column of an order takes its latest writer, if any."""
    return joined.select(
        "id", "patient_id", "item_id", "special_instructions",
        F.coalesce(F.col("_status.v"), F.col("status")).alias("status"),
        "created_at",
        F.coalesce(F.col("_last.ts"), F.col("updated_at")).alias("updated_at"),
        "created_by",
        F.coalesce(F.col("_cons.v.c"), F.col("consumption_status")).alias("consumption_status"),
        F.coalesce(F.col("_cons.v.w"), F.col("waste_percent")).alias("waste_percent"),
        F.when(F.col("_cons").isNotNull(), F.col("_cons.v.t"))
        .otherwise(F.col("consumption_recorded_at")).alias("consumption_recorded_at"))


def order_status_history(snapshot: DataFrame, commands: DataFrame, users: DataFrame, patients: DataFrame,
                         menu: DataFrame) -> DataFrame:
    """(seq, order_id, from_status, to_status, since, changed_at, changed_by) of
    every accepted status command on an order that exists then.  A status that was
    not set by a command counts since the order's creation if it is 'placed', else
    since an unknown time."""
    _, creates, updates = _order_batch(snapshot, commands, users, patients, menu)
    changes = updates.where("exists AND op = 'status'").select("seq", "id", "status", "ts", "user_id")
    before = once(snapshot.select("id", F.col("status").alias("first_status"), "created_at")
                  .join(changes.select("id").distinct(), "id", "left_semi"), "id").unionByName(
        creates.select(F.col("new_id").alias("id"), F.lit("placed").alias("first_status"), F.col("ts").alias("created_at")))
    in_order = Window.partitionBy("id").orderBy("seq")
    first = F.row_number().over(in_order) == 1
    known_since = F.when(F.col("first_status") == "placed", F.col("created_at"))
    return changes.join(before, "id").select(
        "seq", F.col("id").alias("order_id"),
        F.when(first, F.col("first_status")).otherwise(F.lag("status").over(in_order)).alias("from_status"),
        F.col("status").alias("to_status"),
        F.when(first, known_since).otherwise(F.lag("ts").over(in_order)).alias("since"),
        F.col("ts").alias("changed_at"), F.col("user_id").alias("changed_by"))


def cancelled_order_notices(history: DataFrame) -> DataFrame:
    """(seq, ts, room, event, order_id, cancelled_by) for every change of
    ``order_status_history`` that cancels an order which was not cancelled."""
    was = F.coalesce(F.col("from_status") == "cancelled", F.lit(False))
    return history.where((F.col("to_status") == "cancelled") & ~was).select(
        "seq", F.col("changed_at").alias("ts"), F.lit("orders-room").alias("room"), F.lit("order-cancelled").alias("event"),
        "order_id", F.col("changed_by").alias("cancelled_by"))


def order_audit(creates: DataFrame, updates: DataFrame) -> DataFrame:
    """Audit rows for accepted order commands, superseded ones and ones on
    absent orders included: entity 'order', JSON details of stored values."""
    made = creates.select(
        "seq", F.lit("order").alias("entity"), F.col("new_id").alias("entity_id"),
        F.lit("created").alias("action"),
        F.to_json(F.struct(F.col("patient_id").alias("patientId"), F.col("item_id").alias("itemId"),
                           F.coalesce("special_instructions", F.lit("")).alias("specialInstructions")))
        .alias("details"), "user_id", F.col("ts").alias("created_at"))
    changed = updates.select(
        "seq", F.lit("order").alias("entity"), F.col("id").alias("entity_id"),
        F.when(F.col("op") == "status", F.lit("status_changed"))
        .otherwise(F.lit("consumption_recorded")).alias("action"),
        F.when(F.col("op") == "status", F.to_json(F.struct(F.col("status").alias("status"))))
        .otherwise(F.to_json(F.struct(
            stored_consumption(F.col("consumption_status")).alias("consumptionStatus"),
            stored_waste(F.col("consumption_status")).alias("wastePercent")))).alias("details"),
        "user_id", F.col("ts").alias("created_at"))
    return made.unionByName(changed)


def order_outbox(creates: DataFrame, updates: DataFrame, snapshot: DataFrame, created_rows: DataFrame,
                 patients: DataFrame, menu: DataFrame) -> DataFrame:
    """Room messages for accepted commands, as the order routers send them
    for HTTP requests: new orders, status updates (commands on absent orders
    send nothing) and consumption notices to everyone.

    Only the touched orders are looked up: the raw snapshot is semi-joined
    with the batch's few ids before its repeated rows are removed, so the
    full snapshot is never shuffled for this."""
    touched = (creates.select(F.col("new_id").alias("id")).unionByName(updates.select("id"))
               .where("id IS NOT NULL").distinct())
    cols = ["id", "patient_id", "item_id", "status", "consumption_status", "waste_percent"]
    before = once(snapshot.select(*cols).join(touched, "id", "left_semi"), "id") \
        .unionByName(created_rows.select(*cols))
    names = (before
             .join(patients.select(F.col("id").alias("patient_id"), F.col("full_name").alias("patient_name"),
                                   "room_number"), "patient_id", "left")
             .join(menu.select(F.col("id").alias("item_id"), F.col("name").alias("item_name")),
                   "item_id", "left"))
    details = F.to_json(F.struct("id", "patient_id", "item_id", "status", "patient_name",
                                 "room_number", "item_name"))
    made = (creates.select("seq", "ts", F.col("new_id").alias("id"))
            .join(names, "id", "left")
            .select("seq", "ts", F.explode(created_routes()).alias("r"), details.alias("payload")))
    moved = (updates.where("exists AND op = 'status'").select("seq", "ts", "id", F.col("status").alias("_new"))
             .join(names.drop("status"), "id", "left")
             .select("seq", "ts", F.explode(status_routes(F.col("_new"), F.lit("http"))).alias("r"),
                     F.to_json(F.struct("id", F.col("_new").alias("status"), "patient_name",
                                        "room_number", "item_name")).alias("payload")))
    eaten = (updates.where("exists AND op = 'consumption'")
             .select("seq", "ts", F.explode(everyone_routes("orders:updated")).alias("r"),
                     F.to_json(F.struct(F.lit("consumption").alias("type"), F.col("id").alias("orderId")))
                     .alias("payload")))
    out = made.unionByName(moved).unionByName(eaten)
    return out.select(F.col("seq").alias("event_id"), "ts", F.col("r.room").alias("room"),
                      F.col("r.event").alias("event"), "payload")


# ----------------------------------------------------------------- patients

def _blank(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")) == ""


def _given_mrn() -> Column:
    """The record number of a new patient whose form has none."""
    return F.concat(F.lit("MRN-"), F.lpad(F.col("new_id").cast("string"), 13, "0"))


def _without_given_mrns(checked: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Reject creates whose typed mrn an earlier create without one was given.

    A rejected create shifts the ids behind it, so the earliest clash is settled
    first.  Clashes are rare, as somebody must type the number of a patient yet to
    come; without such numbers in the batch no ids are worked out here."""
    creates = (F.col("op") == "create") & F.col("reason").isNull()
    top = snapshot.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    typed = F.when(F.col("mrn").rlike(r"^MRN-[0-9]{13}\z"), F.substring("mrn", 5, 13).cast("long")) > top
    while not checked.where(creates & typed).isEmpty():
        given = new_ids(checked.where(creates), snapshot).where(_blank("mrn")).select(
            _given_mrn().alias("mrn"), F.col("seq").alias("_given"))
        clash = checked.where(creates & typed).join(given, "mrn").where("seq > _given").agg(F.min("seq")).first()[0]
        if clash is None:
            break
        checked = settle(checked.withColumn("reason", F.when(F.col("seq") == clash, "duplicate_mrn").otherwise(F.col("reason"))))
    return checked


def apply_patient_commands(snapshot: DataFrame, commands: DataFrame, users: DataFrame,
                           orders: DataFrame) -> dict[str, DataFrame]:
    """Validate and apply patient create, update and delete commands.  Only
    admins may act.  Returns ``snapshot``, ``rejected`` and ``audit``."""
    c = with_actor_role(once(commands, "seq"), users)
    form = trimmed_patient_form(c)
    errors = patient_errors(form)
    referenced = present_keys(orders.select(F.col("patient_id").alias("_ref")), "_ref",
                              c.where(F.col("op") == "delete").select("id"))
    form = (form.join(referenced, form["id"] == referenced["_ref"], "left")
            .withColumn("_has_orders", F.col("_ref").isNotNull()).drop("_ref"))
    op = F.col("op")
    reason = first_reason(
        (F.col("actor_role").isNull() | (F.col("actor_role") != F.lit("admin")), "forbidden"),
        (~F.coalesce(op.isin("create", "update", "delete"), F.lit(False)), "bad_op"),
        (op.isin("create", "update") & (F.size(errors) > 0), "invalid"),
        ((op == "delete") & F.col("_has_orders"), "has_orders"),
    )
    checked = form.withColumn("reason", reason)
    # A given mrn must be new: not in the snapshot and not taken by an
    # earlier accepted create.  Blank mrns are generated from the new id.
    creates = checked.where((op == "create") & F.col("reason").isNull())
    given = creates.where(F.col("mrn") != F.lit(""))
    first_claim = given.groupBy("mrn").agg(F.min("seq").alias("_first"))
    taken = present_keys(snapshot.select(F.col("mrn").alias("_taken")), "_taken", given.select("mrn"))
    dup = (given.join(first_claim, "mrn").join(taken, F.col("mrn") == F.col("_taken"), "left")
           .where((F.col("seq") != F.col("_first")) | F.col("_taken").isNotNull())
           .select("seq", F.lit("duplicate_mrn").alias("_dup")))
    checked = _without_given_mrns(settle(checked.join(dup, "seq", "left").withColumn(
        "reason", F.coalesce("reason", "_dup")).drop("_dup")), snapshot)
    accepted = checked.where(F.col("reason").isNull())
    creates = new_ids(accepted.where(op == "create"), snapshot)
    created_rows = creates.select(
        F.col("new_id").alias("id"), F.when(_blank("mrn"), _given_mrn()).otherwise(F.col("mrn")).alias("mrn"),
        F.col("full_name"), F.col("room_number").alias("ward"), F.col("room_number").alias("bed"),
        F.coalesce("room_number", F.lit("")).alias("room_number"),
        F.coalesce("dietary_restrictions", F.lit("")).alias("dietary_restrictions"),
        F.coalesce("allergies", F.lit("")).alias("allergies"))
    others = existing_at(accepted.where(op != "create"), snapshot.select("id"), creates)
    # The first accepted delete of a row ends it; later commands change nothing.
    gone = (others.where("exists AND op = 'delete'").groupBy("id").agg(F.min("seq").alias("_deleted_at")))
    others = settle(others.join(gone, "id", "left")
                    .withColumn("exists", F.col("exists") &
                                F.coalesce(F.col("seq") <= F.col("_deleted_at"), F.lit(True)))
                    .drop("_deleted_at"))
    gone = others.where("exists AND op = 'delete'").groupBy("id").agg(F.min("seq").alias("_deleted_at"))
    edits = others.where("exists AND op = 'update'").groupBy("id").agg(
        latest(F.struct(F.col("full_name").alias("full_name"),
                        F.coalesce("room_number", F.lit("")).alias("room_number"),
                        F.coalesce("dietary_restrictions", F.lit("")).alias("dietary_restrictions"),
                        F.coalesce("allergies", F.lit("")).alias("allergies")),
               F.lit(True), "_u"))
    def apply(rows: DataFrame) -> DataFrame:
        kept = rows.join(gone.select("id"), "id", "left_anti").join(edits, "id", "left")
        return kept.select(
            "id", "mrn", F.coalesce(F.col("_u.v.full_name"), F.col("full_name")).alias("full_name"),
            "ward", "bed",
            *[F.when(F.col("_u").isNotNull(), F.col(f"_u.v.{c}")).otherwise(F.col(c)).alias(c)
              for c in ["room_number", "dietary_restrictions", "allergies"]])

    # Snapshot, deletes and edits are all partitioned by id: no second move.
    merged = apply(by_id(snapshot)).unionByName(apply(created_rows))
    audit = (creates.select("seq", F.col("new_id").alias("entity_id"), F.lit("created").alias("action"),
                            "full_name", "room_number", "ts")
             .unionByName(others.select("seq", F.col("id").alias("entity_id"),
                                        F.when(op == "update", F.lit("updated"))
                                        .otherwise(F.lit("deleted")).alias("action"),
                                        "full_name", "room_number", "ts"))
             .select("seq", F.lit("patient").alias("entity"), "entity_id", "action",
                     F.when(F.col("action") == "deleted", F.lit(""))
                     .otherwise(F.to_json(F.struct(F.col("full_name").alias("fullName"),
                                                   F.col("room_number").alias("roomNumber"))))
                     .alias("details"),
                     F.lit(None).cast("long").alias("user_id"), F.col("ts").alias("created_at")))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        *[f.name for f in schemas.PATIENT_COMMANDS.fields], "reason")
    return {"snapshot": merged, "rejected": rejected, "audit": audit}


# ------------------------------------------------------------ packed meals

def tiffin_quantity(text: Column) -> tuple[Column, Column]:
    """(quantity, is_fraction) from form text: a trimmed number; zero, blank
    or unparsable gives 1; negatives pass; fractions and numbers beyond an INT are
    flagged."""
    trimmed = trim_all(text)
    # The cast alone would also take type suffixes such as '5d'.
    v = F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), trimmed.try_cast("double"))
    fraction = F.coalesce((v != F.floor(v)) | (F.abs(v) > 2**31 - 1), F.lit(False))
    qty = F.when(v.isNull() | (v == 0), F.lit(1)).otherwise(v.try_cast("int"))
    return qty, fraction


def apply_tiffin_commands(snapshot: DataFrame, commands: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Apply packed-meal create, update, status and delete commands.
    Receptionists and admins may act.  Returns ``snapshot``, ``rejected``
    and ``audit``."""
    c = with_actor_role(once(commands, "seq"), users)
    qty, fraction = tiffin_quantity(F.col("quantity"))
    c = c.withColumn("_qty", qty).withColumn("_fraction", fraction)
    op = F.col("op")
    writes_form = op.isin("create", "update")
    new_status = F.when((op == "update") & _blank("status"), F.lit("pending")) \
        .otherwise(F.col("status"))
    c = c.withColumn("_status", new_status)
    reason = first_reason(
        (~F.coalesce(F.col("actor_role").isin("receptionist", "admin"), F.lit(False)), "forbidden"),
        (~F.coalesce(op.isin("create", "update", "status", "delete"), F.lit(False)), "bad_op"),
        (writes_form & F.col("_fraction"), "fractional_quantity"),
        (writes_form & ~is_iso_date(F.col("order_date")), "bad_date"),
        (op.isin("update", "status") &
         ~F.coalesce(F.col("_status").isin(*schemas.TIFFIN_STATUSES), F.lit(False)), "bad_status"),
    )
    checked = settle(c.withColumn("reason", reason))
    accepted = checked.where(F.col("reason").isNull())
    creates = new_ids(accepted.where(op == "create"), snapshot)
    created_rows = creates.select(
        F.col("new_id").alias("id"), "patient_name", "ward", "food_type",
        F.col("_qty").alias("quantity"), F.try_to_date("order_date", "yyyy-MM-dd").alias("order_date"),
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.col("user_id").alias("created_by"),
        F.coalesce("notes", F.lit("")).alias("notes"))
    others = existing_at(accepted.where(op != "create"), snapshot.select("id"), creates)
    gone = others.where("exists AND op = 'delete'").groupBy("id").agg(F.min("seq").alias("_deleted_at"))
    others = settle(others.join(gone, "id", "left")
                    .withColumn("exists", F.col("exists") &
                                F.coalesce(F.col("seq") <= F.col("_deleted_at"), F.lit(True)))
                    .drop("_deleted_at"))
    gone = others.where("exists AND op = 'delete'").groupBy("id").agg(F.min("seq").alias("_deleted_at"))
    live = others.where("exists AND op IN ('update', 'status')")
    edits = live.groupBy("id").agg(
        latest(F.struct(F.col("patient_name").alias("patient_name"), F.col("ward").alias("ward"),
                        F.col("food_type").alias("food_type"), F.col("_qty").alias("quantity"),
                        F.try_to_date("order_date", "yyyy-MM-dd").alias("order_date"),
                        F.coalesce("notes", F.lit("")).alias("notes")),
               op == "update", "_u"),
        latest(F.col("_status"), F.lit(True), "_s"),
        F.max(F.struct("seq", "ts")).alias("_last"))
    edited = ["patient_name", "ward", "food_type", "quantity", "order_date"]

    def apply(rows: DataFrame) -> DataFrame:
        kept = rows.join(gone.select("id"), "id", "left_anti").join(edits, "id", "left")
        return kept.select(
            "id",
            *[F.when(F.col("_u").isNotNull(), F.col(f"_u.v.{x}")).otherwise(F.col(x)).alias(x)
              for x in edited],
            F.coalesce(F.col("_s.v"), F.col("status")).alias("status"),
            "created_at", F.coalesce(F.col("_last.ts"), F.col("updated_at")).alias("updated_at"),
            "created_by",
            F.when(F.col("_u").isNotNull(), F.col("_u.v.notes")).otherwise(F.col("notes")).alias("notes"))

    merged = apply(by_id(snapshot)).unionByName(apply(created_rows))
    form_details = F.to_json(F.struct(F.col("patient_name").alias("patientName"),
                                      F.col("ward").alias("ward"), F.col("food_type").alias("foodType"),
                                      F.col("_qty").alias("quantity")), {"ignoreNullFields": "false"})
    audit = (creates.select("seq", F.col("new_id").alias("entity_id"), F.lit("created").alias("action"),
                            form_details.alias("details"), "user_id", "ts")
             .unionByName(others.select(
                 "seq", F.col("id").alias("entity_id"),
                 F.when(op == "update", F.lit("updated")).when(op == "status", F.lit("status_changed"))
                 .otherwise(F.lit("deleted")).alias("action"),
                 F.when(op == "update", form_details)
                 .when(op == "status", F.to_json(F.struct(F.col("_status").alias("status"))))
                 .otherwise(F.lit("")).alias("details"),
                 F.when(op == "status", F.col("user_id")).otherwise(F.lit(None).cast("long"))
                 .alias("user_id"), "ts"))
             .select("seq", F.lit("tiffin_order").alias("entity"), "entity_id", "action", "details",
                     "user_id", F.col("ts").alias("created_at")))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        *[f.name for f in schemas.TIFFIN_COMMANDS.fields], "reason")
    cols = [f.name for f in schemas.TIFFIN_ORDERS.fields]
    return {"snapshot": merged.select(*cols), "rejected": rejected, "audit": audit}


# ---------------------------------------------------------------- the menu

def replace_menu(old_menu: DataFrame, orders: DataFrame, new_menu: DataFrame,
                 ts="2025-01-08 00:00:00") -> dict[str, DataFrame]:
    """Replace the whole menu in one step.  Every old item and every meal
    order goes; new items get ids after the largest old id, in the order
    given by the new menu's ``position``.  Returns the new ``menu``, the
    empty ``orders`` snapshot, the ``audit`` row and the ``outbox`` notice."""
    top = old_menu.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    menu = new_menu.select((top + F.col("position")).cast("long").alias("id"), "name", "category", "dietary")
    spark = old_menu.sparkSession
    count = new_menu.agg(F.count(F.lit(1))).scalar()
    audit = spark.range(1).select(
        F.unix_micros(F.lit(ts).cast("timestamp")).alias("seq"), F.lit("menu").alias("entity"),
        F.lit(0).cast("long").alias("entity_id"), F.lit("replaced").alias("action"),
        F.to_json(F.struct(count.alias("count"))).alias("details"),
        F.lit(None).cast("long").alias("user_id"), F.lit(ts).cast("timestamp").alias("created_at"))
    outbox = spark.range(1).select(
        F.lit(0).cast("long").alias("event_id"), F.lit(ts).cast("timestamp").alias("ts"),
        F.lit("*").alias("room"), F.lit("orders:updated").alias("event"),
        F.to_json(F.struct(F.lit("menu_reloaded").alias("type"))).alias("payload"))
    return {"menu": menu, "orders": orders.limit(0), "audit": audit, "outbox": outbox}


PROPAGATE_DELETES_SQL = """
SELECT DISTINCT id, patient_id FROM meal_orders
WHERE patient_id IN (SELECT id FROM patient_commands WHERE op = 'delete' AND id IS NOT NULL)
  AND patient_id IN (SELECT id FROM patients)
"""


def cascade_patient_deletes(orders: DataFrame, patients: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """(id, patient_id) of meal orders that go with deleted patients when
    deletes cascade.  Deleted ids that are no patient delete nothing."""
    gone = (deleted_ids.select(F.col(deleted_ids.columns[0]).alias("patient_id"))
            .where(F.col("patient_id").isNotNull()).distinct()
            .join(patients.select(F.col("id").alias("patient_id")), "patient_id", "left_semi"))
    return once(orders.select("id", "patient_id").join(gone, "patient_id", "left_semi"), "id") \
        .select("id", "patient_id")


def cascade_dish_and_staff_deletes(orders: DataFrame, tiffin: DataFrame, dishes: DataFrame,
                                   staff: DataFrame) -> DataFrame:
    """(table_name, id, by_dish, by_user) of the orders that go with deleted
    ``dishes`` and ``staff`` accounts when deletes cascade."""
    dish = dishes.select(F.col("id").alias("item_id"), F.lit(True).alias("_dish")).distinct()
    user = staff.select(F.col("id").alias("created_by"), F.lit(True).alias("_user")).distinct()

    def reached(rows: DataFrame, table: str) -> DataFrame:
        by_dish, by_user = F.coalesce("_dish", F.lit(False)), F.coalesce("_user", F.lit(False))
        return once(rows.where(by_dish | by_user).select(
            F.lit(table).alias("table_name"), "id", by_dish.alias("by_dish"), by_user.alias("by_user")), "id")

    meals = orders.select("id", "item_id", "created_by").join(dish, "item_id", "left").join(user, "created_by", "left")
    packed = tiffin.select("id", "created_by").join(user, "created_by", "left").withColumn("_dish", F.lit(False))
    return reached(meals, "meal_orders").unionByName(reached(packed, "tiffin_orders"))


_ORDER_BATCH_CTES = """
WITH c AS (SELECT DISTINCT * FROM order_commands),
chk AS (
  SELECT c.*, CASE
    WHEN c.user_id IS NULL OR u.role IS NULL THEN 'unknown_user'
    WHEN c.op NOT IN ('create', 'status', 'consumption') THEN 'bad_op'
    WHEN NOT ((c.op = 'create' AND u.role IN ('nurse', 'admin'))
              OR (c.op = 'status' AND u.role IN ('kitchen', 'delivery', 'admin'))
              OR (c.op = 'consumption' AND u.role IN ('delivery', 'admin'))) THEN 'forbidden'
    WHEN c.op = 'create' AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id) THEN 'unknown_patient'
    WHEN c.op = 'create' AND NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.id = c.item_id) THEN 'unknown_item'
    WHEN c.op = 'status' AND coalesce(c.status NOT IN ('placed', 'in_kitchen', 'out_for_delivery', 'delivered',
                                                       'cancelled'), true) THEN 'bad_status'
    END AS reason
  FROM c LEFT JOIN users u ON u.id = c.user_id),
acc AS (SELECT * FROM chk WHERE reason IS NULL),
cr AS (SELECT acc.*, (SELECT coalesce(max(id), 0) FROM meal_orders) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
       FROM acc WHERE op = 'create'),
up AS (SELECT acc.*,
         coalesce(acc.id IN (SELECT id FROM meal_orders), false)
         OR EXISTS (SELECT 1 FROM cr WHERE cr.new_id = acc.id AND cr.seq < acc.seq) AS present,
         CASE WHEN acc.consumption_status IN ('eaten', 'partial', 'refused') THEN acc.consumption_status
              ELSE 'unknown' END AS cs,
         CASE acc.consumption_status WHEN 'partial' THEN 50 WHEN 'refused' THEN 100 ELSE 0 END AS w
       FROM acc WHERE op <> 'create')"""

BUILD_AUDIT_LOG_SQL = _ORDER_BATCH_CTES + """
SELECT seq, 'order' AS entity, new_id AS entity_id, 'created' AS action,
       CAST(json_object('patientId', patient_id, 'itemId', item_id,
                        'specialInstructions', coalesce(special_instructions, '')) AS VARCHAR) AS details,
       user_id, ts AS created_at
FROM cr
UNION ALL
SELECT seq, 'order', id, CASE WHEN op = 'status' THEN 'status_changed' ELSE 'consumption_recorded' END,
       CAST(CASE WHEN op = 'status' THEN json_object('status', status)
                 ELSE json_object('consumptionStatus', cs, 'wastePercent', w) END AS VARCHAR),
       user_id, ts
FROM up
"""

APPLY_ORDER_COMMANDS_SQL = _ORDER_BATCH_CTES + """,
chg AS (
  SELECT id,
         arg_max(status, seq) FILTER (WHERE op = 'status') AS st,
         arg_max(cs, seq) FILTER (WHERE op = 'consumption') AS cs,
         arg_max(w, seq) FILTER (WHERE op = 'consumption') AS w,
         arg_max(ts, seq) FILTER (WHERE op = 'consumption') AS cts,
         arg_max(ts, seq) AS last_ts
  FROM up WHERE present GROUP BY id),
base AS (
  SELECT * FROM (SELECT DISTINCT * FROM meal_orders)
  UNION ALL
  SELECT new_id, patient_id, item_id, coalesce(special_instructions, ''), 'placed', ts, ts, user_id,
         'unknown', 0, CAST(NULL AS TIMESTAMPTZ)
  FROM cr)
SELECT b.id, b.patient_id, b.item_id, b.special_instructions, coalesce(g.st, b.status) AS status,
       b.created_at, coalesce(g.last_ts, b.updated_at) AS updated_at, b.created_by,
       coalesce(g.cs, b.consumption_status) AS consumption_status,
       CAST(coalesce(g.w, b.waste_percent) AS INTEGER) AS waste_percent,
       CASE WHEN g.cts IS NOT NULL THEN g.cts ELSE b.consumption_recorded_at END AS consumption_recorded_at
FROM base b LEFT JOIN chg g ON g.id = b.id
"""

# White space trimmed from form values, for SQL's trim().
_WS_CHARS = "\t\n\x0b\x0c\r                  　﻿"

APPLY_TIFFIN_COMMANDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM tiffin_commands),
q AS (SELECT c.*, TRY_CAST(trim(c.quantity, '{ws}') AS DOUBLE) AS qd,
             CASE WHEN c.op = 'update' AND coalesce(c.status, '') = '' THEN 'pending' ELSE c.status END AS st
      FROM c),
chk AS (
  SELECT q.*,
    CASE WHEN qd IS NULL OR isnan(qd) OR qd = 0 THEN 1 ELSE CAST(qd AS INTEGER) END AS qty,
    CASE
      WHEN coalesce(u.role NOT IN ('receptionist', 'admin'), true) THEN 'forbidden'
      WHEN q.op NOT IN ('create', 'update', 'status', 'delete') THEN 'bad_op'
      WHEN q.op IN ('create', 'update') AND qd IS NOT NULL AND NOT isnan(qd) AND qd <> floor(qd)
        THEN 'fractional_quantity'
      WHEN q.op IN ('create', 'update')
           AND NOT coalesce(regexp_full_match(q.order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND try_strptime(q.order_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
      WHEN q.op IN ('update', 'status')
           AND coalesce(st NOT IN ('pending', 'confirmed', 'preparing', 'ready', 'delivered', 'cancelled'), true)
        THEN 'bad_status'
    END AS reason
  FROM q LEFT JOIN users u ON u.id = q.user_id),
acc AS (SELECT * FROM chk WHERE reason IS NULL),
cr AS (SELECT acc.*, (SELECT coalesce(max(id), 0) FROM tiffin_orders) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
       FROM acc WHERE op = 'create'),
up AS (SELECT acc.*, coalesce(acc.id IN (SELECT id FROM tiffin_orders), false)
                     OR EXISTS (SELECT 1 FROM cr WHERE cr.new_id = acc.id AND cr.seq < acc.seq) AS present
       FROM acc WHERE op <> 'create'),
gone AS (SELECT id, min(seq) AS del FROM up WHERE present AND op = 'delete' GROUP BY id),
live AS (SELECT up.* FROM up LEFT JOIN gone g ON g.id = up.id
         WHERE present AND (g.del IS NULL OR up.seq <= g.del) AND op IN ('update', 'status')),
chg AS (
  SELECT id,
    arg_max({{'pn': patient_name, 'wd': ward, 'ft': food_type, 'qty': qty,
              'od': CAST(order_date AS DATE), 'nt': coalesce(notes, '')}}, seq) FILTER (WHERE op = 'update') AS u,
    arg_max(st, seq) AS st, arg_max(ts, seq) AS last_ts
  FROM live GROUP BY id),
base AS (
  SELECT * FROM (SELECT DISTINCT * FROM tiffin_orders)
  UNION ALL
  SELECT new_id, patient_name, ward, food_type, qty, CAST(order_date AS DATE), 'pending', ts, ts, user_id,
         coalesce(notes, '')
  FROM cr)
SELECT b.id,
  CASE WHEN g.u IS NOT NULL THEN g.u.pn ELSE b.patient_name END AS patient_name,
  CASE WHEN g.u IS NOT NULL THEN g.u.wd ELSE b.ward END AS ward,
  CASE WHEN g.u IS NOT NULL THEN g.u.ft ELSE b.food_type END AS food_type,
  CAST(CASE WHEN g.u IS NOT NULL THEN g.u.qty ELSE b.quantity END AS INTEGER) AS quantity,
  CASE WHEN g.u IS NOT NULL THEN g.u.od ELSE b.order_date END AS order_date,
  coalesce(g.st, b.status) AS status, b.created_at, coalesce(g.last_ts, b.updated_at) AS updated_at,
  b.created_by,
  CASE WHEN g.u IS NOT NULL THEN g.u.nt ELSE b.notes END AS notes
FROM base b LEFT JOIN chg g ON g.id = b.id
WHERE b.id NOT IN (SELECT id FROM gone)
""".format(ws=_WS_CHARS)


def _apply_patient_commands_sql() -> str:
    ws = _WS_CHARS
    return f"""
WITH v AS ({VALIDATE_PATIENTS_SQL}),
c AS (SELECT DISTINCT * FROM patient_commands),
f AS (SELECT c.*, trim(full_name, '{ws}') AS fn, trim(mrn, '{ws}') AS m, trim(room_number, '{ws}') AS rn,
             trim(dietary_restrictions, '{ws}') AS dr, trim(allergies, '{ws}') AS al FROM c),
chk AS (
  SELECT f.*, CASE
    WHEN coalesce(u.role <> 'admin', true) THEN 'forbidden'
    WHEN f.op NOT IN ('create', 'update', 'delete') THEN 'bad_op'
    WHEN f.op IN ('create', 'update') AND NOT v.is_valid THEN 'invalid'
    WHEN f.op = 'delete' AND EXISTS (SELECT 1 FROM meal_orders o WHERE o.patient_id = f.id) THEN 'has_orders'
  END AS reason
  FROM f LEFT JOIN users u ON u.id = f.user_id LEFT JOIN v ON v.seq = f.seq),
firsts AS (SELECT m, min(seq) AS first_seq FROM chk WHERE reason IS NULL AND op = 'create' AND coalesce(m, '') <> ''
           GROUP BY m),
acc AS (
  SELECT chk.* FROM chk LEFT JOIN firsts ON firsts.m = chk.m
  WHERE reason IS NULL
    AND NOT (op = 'create' AND coalesce(chk.m, '') <> ''
             AND (chk.m IN (SELECT mrn FROM patients WHERE mrn IS NOT NULL) OR chk.seq <> firsts.first_seq))),
cr AS (SELECT acc.*, (SELECT coalesce(max(id), 0) FROM patients) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
       FROM acc WHERE op = 'create'),
up AS (SELECT acc.*, coalesce(acc.id IN (SELECT id FROM patients), false)
                     OR EXISTS (SELECT 1 FROM cr WHERE cr.new_id = acc.id AND cr.seq < acc.seq) AS present
       FROM acc WHERE op <> 'create'),
gone AS (SELECT id, min(seq) AS del FROM up WHERE present AND op = 'delete' GROUP BY id),
live AS (SELECT up.* FROM up LEFT JOIN gone g ON g.id = up.id
         WHERE present AND (g.del IS NULL OR up.seq <= g.del) AND op = 'update'),
chg AS (SELECT id, arg_max({{'fn': fn, 'rn': coalesce(rn, ''), 'dr': coalesce(dr, ''), 'al': coalesce(al, '')}},
                           seq) AS u
        FROM live GROUP BY id),
base AS (
  SELECT * FROM (SELECT DISTINCT * FROM patients)
  UNION ALL
  SELECT new_id, CASE WHEN coalesce(m, '') = '' THEN 'MRN-' || lpad(CAST(new_id AS VARCHAR), 13, '0') ELSE m END,
         fn, rn, rn, coalesce(rn, ''), coalesce(dr, ''), coalesce(al, '')
  FROM cr)
SELECT b.id, b.mrn, CASE WHEN g.u IS NOT NULL THEN g.u.fn ELSE b.full_name END AS full_name, b.ward, b.bed,
       CASE WHEN g.u IS NOT NULL THEN g.u.rn ELSE b.room_number END AS room_number,
       CASE WHEN g.u IS NOT NULL THEN g.u.dr ELSE b.dietary_restrictions END AS dietary_restrictions,
       CASE WHEN g.u IS NOT NULL THEN g.u.al ELSE b.allergies END AS allergies
FROM base b LEFT JOIN chg g ON g.id = b.id
WHERE b.id NOT IN (SELECT id FROM gone)
"""


APPLY_PATIENT_COMMANDS_SQL = _apply_patient_commands_sql()


ORDER_STATUS_HISTORY_SQL = _ORDER_BATCH_CTES + """,
base AS (SELECT DISTINCT id, status, created_at FROM meal_orders UNION ALL SELECT new_id, 'placed', ts FROM cr)
SELECT u.seq, u.id AS order_id,
       CASE WHEN lag(u.seq) OVER w IS NULL THEN b.status ELSE lag(u.status) OVER w END AS from_status,
       u.status AS to_status,
       CASE WHEN lag(u.seq) OVER w IS NOT NULL THEN lag(u.ts) OVER w
            WHEN b.status = 'placed' THEN b.created_at END AS since,
       u.ts AS changed_at, u.user_id AS changed_by
FROM up u JOIN base b ON b.id = u.id
WHERE u.present AND u.op = 'status'
WINDOW w AS (PARTITION BY u.id ORDER BY u.seq)
"""

DISH_AND_STAFF_DELETES_SQL = """
WITH d AS (SELECT id FROM menu_items WHERE coalesce(category NOT IN ('Breakfast', 'Lunch', 'Dinner', 'Snack'), true)),
u AS (SELECT id FROM users
      WHERE coalesce(role NOT IN ('admin', 'nurse', 'kitchen', 'delivery', 'receptionist'), true)),
r AS (SELECT DISTINCT 'meal_orders' AS table_name, id, coalesce(item_id IN (FROM d), false) AS by_dish,
             coalesce(created_by IN (FROM u), false) AS by_user FROM meal_orders
      UNION ALL
      SELECT DISTINCT 'tiffin_orders', id, false, coalesce(created_by IN (FROM u), false) FROM tiffin_orders)
SELECT * FROM r WHERE by_dish OR by_user
"""
