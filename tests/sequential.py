"""Plain-Python, one-command-at-a-time models of the change batches.

They apply commands in seq order to an in-memory snapshot exactly as the
service would one request at a time; tests compare them with the set-based
Spark operators.
"""

from __future__ import annotations

import math
import re

import pandas as pd

WS = "\t\n\x0b\x0c\r                  　﻿"
WS_RE = "\\t\\n\\x0b\\x0c\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff"


def js_trim(v):
    return None if v is None else v.strip(WS)


def nn(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def records(df: pd.DataFrame, key: str):
    out = {}
    for r in df.to_dict("records"):
        r = {k: nn(v) for k, v in r.items()}
        out.setdefault(r[key], r)
    return out


def utf16(s):
    return len(s.encode("utf-16-be")) // 2


RULES = [
    ("fullName", "full_name", True, 3, 100, "[a-zA-Z" + WS_RE + "'-.]"),
    ("mrn", "mrn", False, 3, 20, "[A-Z0-9\\-]"),
    ("roomNumber", "room_number", True, 1, 50, "[A-Z0-9\\-/.]"),
    ("ward", "ward", True, 1, 50, "[a-zA-Z0-9" + WS_RE + "\\-]"),
    ("dietaryRestrictions", "dietary_restrictions", False, 0, 500, "[a-zA-Z0-9" + WS_RE + ",\\-.]"),
    ("allergies", "allergies", False, 0, 500, "[a-zA-Z0-9" + WS_RE + ",\\-.]"),
]


def patient_errors(form: dict) -> dict:
    vals = {c: js_trim(form.get(c)) for _, c, *_ in RULES}
    if not vals["ward"]:
        vals["ward"] = vals["room_number"]
    errors = {}
    for key, col, required, lo, hi, allowed in RULES:
        v = vals[col]
        if not v:
            if required:
                errors[key] = ["required"]
            continue
        codes = []
        if utf16(v) < lo:
            codes.append("too_short")
        if utf16(v) > hi:
            codes.append("too_long")
        if not re.fullmatch(allowed + "+", v):
            codes.append("invalid_chars")
        if codes:
            errors[key] = codes
    return errors


def apply_orders(orders, commands, users, patients, menu):
    snap = records(orders, "id")
    roles = {r["id"]: r["role"] for r in users.to_dict("records")}
    pids, mids = set(patients["id"]), set(menu["id"])
    next_id = max(snap) if snap else 0
    allowed = {"create": {"nurse", "admin"}, "status": {"kitchen", "delivery", "admin"},
               "consumption": {"delivery", "admin"}}
    statuses = {"placed", "in_kitchen", "out_for_delivery", "delivered", "cancelled"}
    waste = {"eaten": 0, "partial": 50, "refused": 100}
    audit = []
    outbox = []
    for c in sorted(records(commands, "seq").values(), key=lambda r: r["seq"]):
        role = roles.get(c["user_id"]) if c["user_id"] is not None else None
        op = c["op"]
        if role is None or op not in allowed or role not in allowed[op]:
            continue
        if op == "create":
            if c["patient_id"] not in pids or c["item_id"] not in mids:
                continue
            next_id += 1
            snap[next_id] = dict(id=next_id, patient_id=c["patient_id"], item_id=c["item_id"],
                                 special_instructions=c["special_instructions"] or "",
                                 status="placed", created_at=c["ts"], updated_at=c["ts"],
                                 created_by=c["user_id"], consumption_status="unknown",
                                 waste_percent=0, consumption_recorded_at=None)
            audit.append((c["seq"], next_id, "created"))
            outbox += [(c["seq"], "orders-room", "order-created"), (c["seq"], "kitchen-room", "new-order-kitchen")]
            continue
        if op == "status" and c["status"] not in statuses:
            continue
        audit.append((c["seq"], c["id"], "status_changed" if op == "status" else "consumption_recorded"))
        row = snap.get(c["id"])
        if row is None:
            continue
        if op == "status":
            row["status"] = c["status"]
            outbox.append((c["seq"], "orders-room", "order-status-updated"))
            extra = {"in_kitchen": ("kitchen-room", "order-assigned-kitchen"),
                     "out_for_delivery": ("delivery-room", "order-ready-delivery"),
                     "delivered": ("nurse-room", "order-delivered")}.get(c["status"])
            if extra:
                outbox.append((c["seq"], *extra))
        else:
            outbox.append((c["seq"], "*", "orders:updated"))
            cs = c["consumption_status"]
            row["consumption_status"] = cs if cs in waste else "unknown"
            row["waste_percent"] = waste.get(cs, 0)
            row["consumption_recorded_at"] = c["ts"]
        row["updated_at"] = c["ts"]
    return snap, audit, outbox


def apply_patients(patients, commands, users, orders):
    snap = records(patients, "id")
    roles = {r["id"]: r["role"] for r in users.to_dict("records")}
    referenced = set(orders["patient_id"].dropna())
    mrns = {r["mrn"] for r in snap.values()}
    next_id = max(snap) if snap else 0
    for c in sorted(records(commands, "seq").values(), key=lambda r: r["seq"]):
        if roles.get(c["user_id"]) != "admin" or c["op"] not in ("create", "update", "delete"):
            continue
        if c["op"] == "delete":
            if c["id"] in referenced:
                continue
            snap.pop(c["id"], None)
            continue
        if patient_errors(c):
            continue
        name, room = js_trim(c["full_name"]), js_trim(c["room_number"]) or ""
        diet, allergies = js_trim(c["dietary_restrictions"]) or "", js_trim(c["allergies"]) or ""
        if c["op"] == "create":
            mrn = js_trim(c["mrn"]) or ""
            if mrn and mrn in mrns:
                continue
            next_id += 1
            mrn = mrn or "MRN-" + str(next_id).zfill(13)
            mrns.add(mrn)
            snap[next_id] = dict(id=next_id, mrn=mrn, full_name=name, ward=room, bed=room,
                                 room_number=room, dietary_restrictions=diet, allergies=allergies)
        elif c["id"] in snap:
            snap[c["id"]].update(full_name=name, room_number=room, dietary_restrictions=diet,
                                 allergies=allergies)
    return snap


def tiffin_qty(text):
    t = js_trim(text) if text is not None else ""
    try:
        v = float(t) if t else float("nan")
    except ValueError:
        v = float("nan")
    if math.isnan(v) or v == 0:
        return 1, False
    if v != math.floor(v):
        return None, True
    return int(v), False


def iso_date(text):
    import datetime as dt
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def apply_tiffin(tiffin, commands, users):
    snap = records(tiffin, "id")
    roles = {r["id"]: r["role"] for r in users.to_dict("records")}
    statuses = {"pending", "confirmed", "preparing", "ready", "delivered", "cancelled"}
    next_id = max(snap) if snap else 0
    for c in sorted(records(commands, "seq").values(), key=lambda r: r["seq"]):
        op = c["op"]
        if roles.get(c["user_id"]) not in ("receptionist", "admin"):
            continue
        if op not in ("create", "update", "status", "delete"):
            continue
        if op in ("create", "update"):
            qty, frac = tiffin_qty(c["quantity"])
            day = iso_date(c["order_date"])
            if frac or day is None:
                continue
        if op == "update":
            status = c["status"] or "pending"
        else:
            status = c["status"]
        if op in ("update", "status") and status not in statuses:
            continue
        if op == "create":
            next_id += 1
            snap[next_id] = dict(id=next_id, patient_name=c["patient_name"], ward=c["ward"],
                                 food_type=c["food_type"], quantity=qty, order_date=day,
                                 status="pending", created_at=c["ts"], updated_at=c["ts"],
                                 created_by=c["user_id"], notes=c["notes"] or "")
            continue
        row = snap.get(c["id"])
        if row is None:
            continue
        if op == "delete":
            del snap[c["id"]]
        elif op == "status":
            row.update(status=status, updated_at=c["ts"])
        else:
            row.update(patient_name=c["patient_name"], ward=c["ward"], food_type=c["food_type"],
                       quantity=qty, order_date=day, notes=c["notes"] or "", status=status,
                       updated_at=c["ts"])
    return snap
