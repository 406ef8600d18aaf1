"""Canonical schemas of the operational tables and logs, and their value lists."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

PATIENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mrn", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("bed", T.StringType()),
    T.StructField("room_number", T.StringType()),
    T.StructField("dietary_restrictions", T.StringType()),
    T.StructField("allergies", T.StringType()),
])

MENU_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("dietary", T.StringType()),
])

MEAL_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("special_instructions", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("created_by", T.LongType()),
    T.StructField("consumption_status", T.StringType()),
    T.StructField("waste_percent", T.IntegerType()),
    T.StructField("consumption_recorded_at", T.TimestampType()),
])

TIFFIN_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("food_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("created_by", T.LongType()),
    T.StructField("notes", T.StringType()),
])

AUDIT_LOGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("special_instructions", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("consumption_status", T.StringType()),
])

PATIENT_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("mrn", T.StringType()),
    T.StructField("room_number", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("dietary_restrictions", T.StringType()),
    T.StructField("allergies", T.StringType()),
])

TIFFIN_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("food_type", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("status", T.StringType()),
])

ACTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

SERVICE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("socket_id", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("payload", T.StringType()),
])

# Fields an event payload may carry; anything else in the JSON is ignored.
# A field whose JSON value has another type (a quoted id, a string where a
# list belongs) parses as NULL while the other fields keep their values.
EVENT_PAYLOAD = T.StructType([
    T.StructField("orderId", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("consumption_status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("targetRoles", T.ArrayType(T.StringType())),
    T.StructField("userId", T.LongType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("portal", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password_ok", T.BooleanType()),
])

REQUESTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("token_issued_at", T.TimestampType()),
])

REVOCATIONS = T.StructType([
    T.StructField("token_id", T.StringType()),
    T.StructField("revoked_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("room", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "users": USERS,
    "patients": PATIENTS,
    "menu_items": MENU_ITEMS,
    "meal_orders": MEAL_ORDERS,
    "tiffin_orders": TIFFIN_ORDERS,
    "audit_logs": AUDIT_LOGS,
    "order_commands": ORDER_COMMANDS,
    "patient_commands": PATIENT_COMMANDS,
    "tiffin_commands": TIFFIN_COMMANDS,
    "service_events": SERVICE_EVENTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "requests": REQUESTS,
    "revocations": REVOCATIONS,
}

# The column that identifies one logical row; repeated rows share it and are
# identical copies.  Revocations have no key: a repeated row is a repeat.
KEYS = {
    "users": "id",
    "patients": "id",
    "menu_items": "id",
    "meal_orders": "id",
    "tiffin_orders": "id",
    "order_commands": "seq",
    "patient_commands": "seq",
    "tiffin_commands": "seq",
    "service_events": "event_id",
    "login_attempts": "event_id",
    "requests": "event_id",
}

# Value lists of the service.
MENU_CATEGORIES = ["Breakfast", "Lunch", "Dinner", "Snack"]
ROLES = ["admin", "nurse", "kitchen", "delivery", "receptionist"]
STAFF_ROLES = ["admin", "nurse", "kitchen", "delivery"]
ORDER_STATUSES = ["placed", "in_kitchen", "out_for_delivery", "delivered", "cancelled"]
CONSUMPTION_STATUSES = ["unknown", "eaten", "partial", "refused"]
TIFFIN_STATUSES = ["pending", "confirmed", "preparing", "ready", "delivered", "cancelled"]
FOOD_TYPES = ["Vegetarian", "Non-Vegetarian", "Vegan", "Diabetic", "Light"]
ROOMS = [f"{r}-room" for r in ROLES] + ["orders-room", "notifications-room"]

# Columns a canonical row may not leave NULL.
REQUIRED = {
    "users": ["id", "username", "role", "full_name"],
    "patients": ["id", "mrn", "full_name", "ward", "bed", "room_number"],
    "menu_items": ["id", "name", "category"],
    "meal_orders": ["id", "patient_id", "item_id", "status", "created_at", "updated_at",
                    "created_by", "consumption_status", "waste_percent"],
    "tiffin_orders": ["id", "patient_name", "ward", "food_type", "quantity", "order_date",
                      "status", "created_at", "updated_at", "created_by"],
}

# Columns whose text must come from a value list (exact, case-sensitive).
ENUMS = {
    "users": {"role": ROLES},
    "meal_orders": {"status": ORDER_STATUSES, "consumption_status": CONSUMPTION_STATUSES},
    "tiffin_orders": {"status": TIFFIN_STATUSES},
}

# Natural keys that must be unique besides the id.
UNIQUE = {
    "users": ["username"],
    "patients": ["mrn"],
}
