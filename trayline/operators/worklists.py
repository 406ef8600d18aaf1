"""Order and packed-meal worklists, dashboards, alerts and the order workflow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.keywords import dietary_tags
from trayline.functions.text import is_empty
from trayline.operators.ranking import number_rows, sort_small
from trayline.sources.schemas import MEAL_ORDERS, STAFF_ROLES
from trayline.sources.tables import once

ORDER_COLUMNS = [f.name for f in MEAL_ORDERS.fields]
PATIENT_DETAILS = ["patient_name", "ward", "bed", "room_number", "dietary_restrictions", "allergies"]


def enrich_orders(orders: DataFrame, patients: DataFrame, menu: DataFrame,
                  order_cols: list[str] | None = None,
                  patient_cols: list[str] | None = None) -> DataFrame:
    """Orders (once per id) with their patient's details and the dish name.
    Orders whose patient or dish is missing drop out (inner joins).

    Filters applied to ``orders`` or ``patients`` by the caller reach the file
    scans; copies are identical, so filtering before de-duplication is safe.
    """
    order_cols = order_cols or ORDER_COLUMNS
    patient_cols = patient_cols or PATIENT_DETAILS
    o = once(orders.select(*dict.fromkeys(["id", "patient_id", "item_id"] + order_cols)), "id")
    p = patients.select(
        F.col("id").alias("_pid"),
        *[(F.col("full_name") if c == "patient_name" else F.col(c)).alias(c) for c in patient_cols])
    m = menu.select(F.col("id").alias("_mid"), F.col("name").alias("item_name"))
    joined = (o.join(p, o["patient_id"] == p["_pid"])
              .join(m, o["item_id"] == m["_mid"]))
    return joined.select(*order_cols, *patient_cols, "item_name")


def filter_orders(orders: DataFrame, patients: DataFrame, menu: DataFrame,
                  status: str | None = "delivered", ward: str | None = "Ward A") -> DataFrame:
    """Order list filtered by exact status and patient ward ('' or None
    disables a filter), numbered newest first."""
    if status:
        orders = orders.where(F.col("status") == F.lit(status))
    if ward:
        patients = patients.where(F.col("ward") == F.lit(ward))
    rows = enrich_orders(orders, patients, menu, ["id", "created_at", "status"],
                         ["ward", "patient_name"])
    numbered = number_rows(rows, [F.desc("created_at"), F.desc("id")], "position")
    return numbered.select("position", "id", "created_at", "status", "ward", "patient_name", "item_name")


def filter_tiffin_orders(tiffin: DataFrame, status: str | None = "delivered",
                         ward: str | None = "Ward A", order_date=None) -> DataFrame:
    """Packed-meal list filtered by exact status, ward and order date, latest
    order dates first."""
    if status:
        tiffin = tiffin.where(F.col("status") == F.lit(status))
    if ward:
        tiffin = tiffin.where(F.col("ward") == F.lit(ward))
    if order_date:
        tiffin = tiffin.where(F.col("order_date") == F.lit(order_date).cast("date"))
    cols = ["id", "patient_name", "ward", "food_type", "quantity", "order_date", "status",
            "created_at"]
    rows = once(tiffin.select(*cols), "id")
    numbered = number_rows(rows, [F.desc("order_date"), F.desc("created_at"), F.desc("id")],
                           "position")
    return numbered.select("position", *cols)


def _roles_seeing(status) -> "F.Column":
    """Staff roles whose dashboard lists an order of this status: admin and
    nurse see all, kitchen sees placed, delivery sees out_for_delivery."""
    return F.array_compact(F.array(
        F.lit("admin"), F.lit("nurse"),
        F.when(status == F.lit("placed"), F.lit("kitchen")),
        F.when(status == F.lit("out_for_delivery"), F.lit("delivery"))))


OPEN_STATUSES = ["placed", "in_kitchen", "out_for_delivery"]


def ward_board(orders: DataFrame, patients: DataFrame) -> DataFrame:
    """(ward, placed, in_kitchen, out_for_delivery, oldest_open): open orders per ward.

    ``orders`` holds every order once.  Orders without a known patient drop out, and
    wards without open orders have no row."""
    per_patient = orders.where(F.col("status").isin(OPEN_STATUSES)).groupBy("patient_id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in OPEN_STATUSES], F.min("created_at").alias("oldest_open"))
    wards = patients.select(F.col("id").alias("patient_id"), "ward")
    return per_patient.join(wards, "patient_id").groupBy("ward").agg(
        *[F.sum(s).alias(s) for s in OPEN_STATUSES], F.min("oldest_open").alias("oldest_open"))


def role_worklist(enriched: DataFrame) -> DataFrame:
    """(role, id, status, created_at) for every order each staff role sees.
    Receptionists see packed-meal orders instead and get no rows."""
    return enriched.select(F.explode(_roles_seeing(F.col("status"))).alias("role"),
                           "id", "status", "created_at")


def recent_orders(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k newest worklist rows per staff role.  The filter on row_number
    lets Spark keep only k rows per role inside each task before the
    shuffle, so no role's whole worklist meets in one task."""
    rows = enriched.select(F.explode(_roles_seeing(F.col("status"))).alias("role"),
                           "id", "patient_name", "item_name", "room_number", "status", "created_at")
    w = Window.partitionBy("role").orderBy(F.desc("created_at"), F.desc("id"))
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("role", F.col("rank").cast("int"), "id", "patient_name", "item_name",
                    "room_number", "status", "created_at")
            .transform(lambda d: sort_small(
                d, F.array_position(F.array(*[F.lit(r) for r in STAFF_ROLES]), F.col("role")), "rank")))


def staff_dashboard(enriched: DataFrame) -> DataFrame:
    """Per staff role, counts within its own worklist: total, delivered,
    in_kitchen and pending (placed).  Kitchen's in_kitchen is always 0.

    Orders are counted per status first (a partial aggregate: one row per
    status and task), and the role rows are derived from those few counts,
    so the order rows are never multiplied by role."""
    by_status = enriched.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    counts = by_status.select(F.explode(_roles_seeing(F.col("status"))).alias("role"), "status", "n") \
        .groupBy("role").agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("status") == "delivered", F.col("n")).otherwise(0)).alias("delivered"),
            F.sum(F.when(F.col("status") == "in_kitchen", F.col("n")).otherwise(0)).alias("in_kitchen"),
            F.sum(F.when(F.col("status") == "placed", F.col("n")).otherwise(0)).alias("pending"))
    roles = enriched.sparkSession.createDataFrame([(i, r) for i, r in enumerate(STAFF_ROLES)],
                                                  "_i int, role string")
    return (F.broadcast(roles).join(counts, "role", "left")
            .select("role", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ["total", "delivered", "in_kitchen", "pending"]],
                    "_i")
            .transform(lambda d: sort_small(d, "_i")).drop("_i"))


def receptionist_dashboard(tiffin: DataFrame) -> DataFrame:
    """One row: pending, confirmed, preparing and total packed-meal orders
    (rows, not quantities)."""
    t = once(tiffin.select("id", "status"), "id")
    return t.agg(
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("status") == "preparing").alias("preparing"),
        F.count(F.lit(1)).alias("total"))


def recent_tiffin_orders(tiffin: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the unfiltered packed-meal list (distributed top-k)."""
    cols = ["id", "patient_name", "ward", "food_type", "quantity", "status"]
    order = [F.desc("order_date"), F.desc("created_at"), F.desc("id")]
    t = once(tiffin.select(*cols, "order_date", "created_at"), "id")
    top = t.orderBy(*order).limit(k)
    ranked = number_rows(top, order, "rank", bounded=True)
    return sort_small(ranked.select(F.col("rank").cast("int"), *cols), "rank")


def _note_alert(c) -> "F.Column":
    return F.coalesce((c != F.lit("")) & (F.lower(c) != F.lit("no")), F.lit(False))


def order_alerts(enriched: DataFrame) -> DataFrame:
    """Diet, allergy and instruction flags per order.  No trimming: ' ' and
    'None' raise an alert; '', 'no' and NULL do not."""
    return enriched.select(
        "id",
        _note_alert(F.col("dietary_restrictions")).alias("diet_alert"),
        _note_alert(F.col("allergies")).alias("allergy_alert"),
        (~is_empty("special_instructions")).alias("instructions_alert"))


# The order workflow: (role, current status, next action).
NEXT_ACTIONS = [
    ("kitchen", "placed", "in_kitchen"),
    ("admin", "placed", "in_kitchen"),
    ("kitchen", "in_kitchen", "out_for_delivery"),
    ("admin", "in_kitchen", "out_for_delivery"),
    ("delivery", "out_for_delivery", "delivered"),
    ("admin", "out_for_delivery", "delivered"),
    ("delivery", "delivered", "record_consumption"),
    ("admin", "delivered", "record_consumption"),
]


def next_order_action(orders: DataFrame) -> DataFrame:
    """(id, role, action): the step each role may take next on each order.
    The workflow table has eight rows, so it is broadcast."""
    o = once(orders.select("id", "status"), "id")
    policy = orders.sparkSession.createDataFrame(NEXT_ACTIONS, "role string, status string, action string")
    return o.join(F.broadcast(policy), "status").select("id", "role", "action")


def labelled_extracts(enriched: DataFrame) -> DataFrame:
    """Readable order labels: status with spaces, room or 'N/A', the
    patient's initial and the creation time as 'MMM dd, yyyy HH:mm' (UTC)."""
    return enriched.select(
        "id",
        F.translate("status", "_", " ").alias("status_label"),
        F.when(is_empty("room_number"), F.lit("N/A")).otherwise(F.col("room_number")).alias("room_label"),
        F.upper(F.substring("patient_name", 1, 1)).alias("initial"),
        F.date_format("created_at", "MMM dd, yyyy HH:mm").alias("created_label"))


def dashboard_labels(recent: DataFrame) -> DataFrame:
    """``recent_orders`` with the dashboard's short labels: room or '-', status
    with spaces, creation time as 'MMM dd, HH:mm' (UTC)."""
    return recent.select(
        "role", "rank", "id", "patient_name", "item_name",
        F.when(is_empty("room_number"), F.lit("-")).otherwise(F.col("room_number")).alias("room_label"),
        F.translate("status", "_", " ").alias("status_label"),
        F.date_format("created_at", "MMM dd, HH:mm").alias("created_label"))


NO_DIET = ["no", "none"]


def unmet_diets(orders: DataFrame, patients: DataFrame, menu: DataFrame) -> DataFrame:
    """(id, patient_id, item_id, unmet) of the orders whose dish does not declare
    a diet that the patient needs; ``unmet`` lists those diets in order.  Tags are
    compared whole and without case."""
    def tags(text: str) -> Column:
        return F.transform(dietary_tags(F.col(text)), F.lower)

    needing = patients.select(F.col("id").alias("patient_id"), F.array_except(
        tags("dietary_restrictions"), F.array(*map(F.lit, NO_DIET))).alias("needs")).where(F.size("needs") > 0)
    dishes = menu.select(F.col("id").alias("item_id"), tags("dietary").alias("offers"))
    unmet = F.array_sort(F.array_except("needs", "offers"))
    return (once(orders.select("id", "patient_id", "item_id"), "id").join(needing, "patient_id").join(dishes, "item_id")
            .select("id", "patient_id", "item_id", unmet.alias("unmet")).where(F.size("unmet") > 0))


def order_details(orders: DataFrame, patients: DataFrame, menu: DataFrame, keys: DataFrame) -> DataFrame:
    """Notification payload for the given order ids: ids, status and waste
    with patient name, room and dish name.  Unknown ids give nothing."""
    wanted = orders.join(keys.select(F.col("id")).where(F.col("id").isNotNull()).distinct(),
                         "id", "left_semi")
    e = enrich_orders(wanted, patients, menu,
                      ["id", "patient_id", "item_id", "status", "consumption_status", "waste_percent"],
                      ["patient_name", "room_number"])
    return e


# SQL statements of the same worklists over tables registered under their
# own names, used to cross-check the DataFrame plans.
_ENRICHED_SQL = """
  SELECT o.*, p.full_name AS patient_name, p.ward, p.bed, p.room_number,
         p.dietary_restrictions, p.allergies, m.name AS item_name
  FROM (SELECT DISTINCT * FROM meal_orders) o
  JOIN patients p ON p.id = o.patient_id
  JOIN menu_items m ON m.id = o.item_id"""

ENRICH_ORDERS_SQL = "SELECT * FROM (" + _ENRICHED_SQL + ")"

FILTER_ORDERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS position,
       id, created_at, status, ward, patient_name, item_name
FROM (""" + _ENRICHED_SQL + """)
WHERE status = 'delivered' AND ward = 'Ward A'
ORDER BY position
"""

FILTER_TIFFIN_ORDERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY order_date DESC, created_at DESC, id DESC) AS position,
       id, patient_name, ward, food_type, quantity, order_date, status, created_at
FROM (SELECT DISTINCT * FROM tiffin_orders)
WHERE status = 'delivered' AND ward = 'Ward A'
ORDER BY position
"""

_ROLE_ROWS_SQL = """
  SELECT r.role, e.* FROM (""" + _ENRICHED_SQL + """) e
  JOIN (VALUES ('admin'), ('nurse'), ('kitchen'), ('delivery')) r(role)
    ON r.role IN ('admin', 'nurse')
    OR (r.role = 'kitchen' AND e.status = 'placed')
    OR (r.role = 'delivery' AND e.status = 'out_for_delivery')"""

ROLE_WORKLIST_SQL = "SELECT role, id, status, created_at FROM (" + _ROLE_ROWS_SQL + ")"

RECENT_ORDERS_SQL = """
SELECT role, CAST(rank AS INTEGER) AS rank, id, patient_name, item_name, room_number, status, created_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY role ORDER BY created_at DESC, id DESC) AS rank
      FROM (""" + _ROLE_ROWS_SQL + """))
WHERE rank <= 10
"""

STAFF_DASHBOARD_SQL = """
SELECT r.role, COUNT(w.id) AS total,
       COUNT(w.id) FILTER (WHERE w.status = 'delivered') AS delivered,
       COUNT(w.id) FILTER (WHERE w.status = 'in_kitchen') AS in_kitchen,
       COUNT(w.id) FILTER (WHERE w.status = 'placed') AS pending
FROM (VALUES (0, 'admin'), (1, 'nurse'), (2, 'kitchen'), (3, 'delivery')) r(i, role)
LEFT JOIN (""" + _ROLE_ROWS_SQL + """) w ON w.role = r.role
GROUP BY r.i, r.role ORDER BY r.i
"""

RECEPTIONIST_DASHBOARD_SQL = """
SELECT COUNT(*) FILTER (WHERE status = 'pending') AS pending,
       COUNT(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       COUNT(*) FILTER (WHERE status = 'preparing') AS preparing,
       COUNT(*) AS total
FROM (SELECT DISTINCT id, status FROM tiffin_orders)
"""

RECENT_TIFFIN_ORDERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date DESC, created_at DESC, id DESC) AS INTEGER) AS rank,
       id, patient_name, ward, food_type, quantity, status
FROM (SELECT DISTINCT * FROM tiffin_orders)
ORDER BY rank LIMIT 10
"""

ORDER_ALERTS_SQL = """
SELECT id,
  COALESCE(dietary_restrictions <> '' AND lower(dietary_restrictions) <> 'no', false) AS diet_alert,
  COALESCE(allergies <> '' AND lower(allergies) <> 'no', false) AS allergy_alert,
  COALESCE(special_instructions <> '', false) AS instructions_alert
FROM (""" + _ENRICHED_SQL + ")"

NEXT_ORDER_ACTION_SQL = """
SELECT o.id, a.role, a.action
FROM (SELECT DISTINCT id, status FROM meal_orders) o
JOIN (VALUES ('kitchen', 'placed', 'in_kitchen'), ('admin', 'placed', 'in_kitchen'),
             ('kitchen', 'in_kitchen', 'out_for_delivery'), ('admin', 'in_kitchen', 'out_for_delivery'),
             ('delivery', 'out_for_delivery', 'delivered'), ('admin', 'out_for_delivery', 'delivered'),
             ('delivery', 'delivered', 'record_consumption'),
             ('admin', 'delivered', 'record_consumption')) a(role, status, action)
  ON a.status = o.status
"""

LABELLED_EXTRACTS_SQL = """
SELECT id, replace(status, '_', ' ') AS status_label,
       CASE WHEN room_number IS NULL OR room_number = '' THEN 'N/A' ELSE room_number END AS room_label,
       upper(substring(patient_name, 1, 1)) AS initial,
       strftime(created_at AT TIME ZONE 'UTC', '%b %d, %Y %H:%M') AS created_label
FROM (""" + _ENRICHED_SQL + ")"

ORDER_DETAILS_SQL = """
SELECT id, patient_id, item_id, status, consumption_status, waste_percent, patient_name,
       room_number, item_name
FROM (""" + _ENRICHED_SQL + """)
WHERE id IN (SELECT id FROM order_commands WHERE id IS NOT NULL)
"""


def list_patients(patients: DataFrame) -> DataFrame:
    """All patients numbered by full name, then id."""
    numbered = number_rows(patients, ["full_name", "id"], "position")
    return numbered.select("position", "id", "mrn", "full_name", "ward", "bed", "room_number",
                           "dietary_restrictions", "allergies")


def labelled_tiffin_extracts(tiffin: DataFrame) -> DataFrame:
    """Readable packed-meal rows: order date as 'dd-MMM-yyyy' and the status
    in upper case."""
    t = once(tiffin.select("id", "patient_name", "ward", "food_type", "quantity", "order_date", "status"),
             "id")
    return t.select("id", "patient_name", "ward", "food_type", "quantity",
                    F.date_format("order_date", "dd-MMM-yyyy").alias("order_date_label"),
                    F.upper("status").alias("status_label"))


def labelled_patients(patients: DataFrame) -> DataFrame:
    """Patient cards: initial, room or 'N/A', ward or 'General'."""
    return patients.select(
        "id", F.upper(F.substring("full_name", 1, 1)).alias("initial"), "full_name", "mrn",
        F.when(is_empty("room_number"), F.lit("N/A")).otherwise(F.col("room_number")).alias("room_label"),
        F.when(is_empty("ward"), F.lit("General")).otherwise(F.col("ward")).alias("ward_label"))


LIST_PATIENTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY full_name, id) AS position, * FROM patients ORDER BY position
"""

LABELLED_TIFFIN_EXTRACTS_SQL = """
SELECT id, patient_name, ward, food_type, quantity, strftime(order_date, '%d-%b-%Y') AS order_date_label,
       upper(status) AS status_label
FROM (SELECT DISTINCT * FROM tiffin_orders)
"""

LABELLED_PATIENTS_SQL = """
SELECT id, upper(substring(full_name, 1, 1)) AS initial, full_name, mrn,
       CASE WHEN room_number IS NULL OR room_number = '' THEN 'N/A' ELSE room_number END AS room_label,
       CASE WHEN ward IS NULL OR ward = '' THEN 'General' ELSE ward END AS ward_label
FROM patients
"""


def staff_dashboard_view(enriched: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """What a staff member's dashboard shows: the worklist counts per role
    and the k newest worklist rows per role."""
    return {"counts": staff_dashboard(enriched), "recent": recent_orders(enriched, k)}


def receptionist_dashboard_view(tiffin: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """What the reception dashboard shows: packed-meal counts and the first
    k rows of the unfiltered list."""
    return {"counts": receptionist_dashboard(tiffin), "recent": recent_tiffin_orders(tiffin, k)}


DASHBOARD_LABELS_SQL = """
SELECT role, rank, id, patient_name, item_name,
       CASE WHEN coalesce(room_number, '') = '' THEN '-' ELSE room_number END AS room_label,
       replace(status, '_', ' ') AS status_label, strftime(created_at, '%b %d, %H:%M') AS created_label
FROM (""" + RECENT_ORDERS_SQL + """)
"""

UNMET_DIETS_SQL = """
WITH tags AS (
  SELECT 'patient' AS kind, id, unnest(string_split(lower(dietary_restrictions), ',')) AS tag FROM patients
  UNION ALL SELECT 'dish', id, unnest(string_split(lower(dietary), ',')) FROM menu_items),
t AS (SELECT DISTINCT kind, id, regexp_replace(tag, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS tag FROM tags)
SELECT o.id, o.patient_id, o.item_id, list(n.tag ORDER BY n.tag) AS unmet
FROM (SELECT DISTINCT id, patient_id, item_id FROM meal_orders) o
JOIN menu_items m ON m.id = o.item_id
JOIN t n ON n.kind = 'patient' AND n.id = o.patient_id AND n.tag NOT IN ('', 'no', 'none')
WHERE NOT EXISTS (SELECT 1 FROM t d WHERE d.kind = 'dish' AND d.id = o.item_id AND d.tag = n.tag)
GROUP BY ALL
"""
