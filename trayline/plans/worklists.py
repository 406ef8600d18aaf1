"""Worklist, dashboard, lookup and menu jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import lookups, menu as menu_ops, worklists as W
from trayline.session import apply_defaults
from trayline.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, *names: str):
    apply_defaults(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def _enriched(spark, tables_dir, order_cols=None, patient_cols=None):
    orders, patients, menu = _read(spark, tables_dir, "meal_orders", "patients", "menu_items")
    return W.enrich_orders(orders, patients, menu, order_cols, patient_cols)


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal orders joined with their patient's details and the dish name; orders missing either
    drop out."""
    return _enriched(spark, tables_dir)


def filter_orders(spark: SparkSession, tables_dir: str, status: str | None = "delivered",
                  ward: str | None = "Ward A") -> DataFrame:
    """The order list filtered by exact status and patient ward, numbered newest first."""
    orders, patients, menu = _read(spark, tables_dir, "meal_orders", "patients", "menu_items")
    return W.filter_orders(orders, patients, menu, status, ward)


def filter_tiffin_orders(spark: SparkSession, tables_dir: str, status: str | None = "delivered",
                         ward: str | None = "Ward A", order_date=None) -> DataFrame:
    """The packed-meal list filtered by exact status, ward and order date, numbered latest dates
    first."""
    (tiffin,) = _read(spark, tables_dir, "tiffin_orders")
    return W.filter_tiffin_orders(tiffin, status, ward, order_date)


def role_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders each staff role sees: admin and nurse all, kitchen placed, delivery out for
    delivery."""
    return W.role_worklist(_enriched(spark, tables_dir, ["id", "status", "created_at"], []))


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest worklist orders of each staff role."""
    return W.recent_orders(_enriched(spark, tables_dir, ["id", "status", "created_at"],
                                     ["patient_name", "room_number"]))


def dashboard_recent_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest worklist orders of each staff role with the dashboard's short labels."""
    return W.dashboard_labels(recent_orders(spark, tables_dir))


def unmet_diets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal orders whose dish does not declare a diet that the patient needs."""
    return W.unmet_diets(*_read(spark, tables_dir, "meal_orders", "patients", "menu_items"))


def staff_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard counts (total, delivered, in kitchen, pending) within each staff role's worklist;
    the dashboard's ten newest rows per role come from ``staff_dashboard_view``."""
    return staff_dashboard_view(spark, tables_dir)["counts"]


def staff_dashboard_view(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The staff dashboard: counts per role and the ten newest worklist rows per role."""
    return W.staff_dashboard_view(_enriched(spark, tables_dir, ["id", "status", "created_at"],
                                            ["patient_name", "room_number"]))


def receptionist_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard counts (pending, confirmed, preparing, total) of the packed-meal list; the
    dashboard's first ten rows come from ``receptionist_dashboard_view``."""
    return receptionist_dashboard_view(spark, tables_dir)["counts"]


def receptionist_dashboard_view(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The reception dashboard: packed-meal counts and the first ten rows of the list."""
    (tiffin,) = _read(spark, tables_dir, "tiffin_orders")
    return W.receptionist_dashboard_view(tiffin)


def recent_tiffin_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten packed-meal orders of the unfiltered list."""
    (tiffin,) = _read(spark, tables_dir, "tiffin_orders")
    return W.recent_tiffin_orders(tiffin)


def order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diet, allergy and special-instruction flags for every order on the list."""
    return W.order_alerts(_enriched(spark, tables_dir, ["id", "special_instructions"],
                                    ["dietary_restrictions", "allergies"]))


def next_order_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workflow step each staff role may take next on each order."""
    (orders,) = _read(spark, tables_dir, "meal_orders")
    return W.next_order_action(orders)


def labelled_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable order labels: status text, room or N/A, the patient's initial and the creation
    time."""
    return W.labelled_extracts(_enriched(spark, tables_dir, ["id", "status", "created_at"],
                                         ["patient_name", "room_number"]))


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names for the orders a command log touches: the payload of order notifications."""
    orders, patients, menu, commands = _read(spark, tables_dir, "meal_orders", "patients",
                                             "menu_items", "order_commands")
    return W.order_details(orders, patients, menu, commands.select("id"))


def lookup_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full patient rows for every patient id the meal orders refer to."""
    patients, orders = _read(spark, tables_dir, "patients", "meal_orders")
    return lookups.lookup_by_id(patients, orders.select("patient_id"))


def lookup_tiffin_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full packed-meal rows for every id the packed-meal commands target."""
    tiffin, commands = _read(spark, tables_dir, "tiffin_orders", "tiffin_commands")
    return lookups.lookup_by_id(tiffin, commands.select("id"))


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff account rows for every username tried at login (exact match; blank matches nothing)."""
    users, attempts = _read(spark, tables_dir, "users", "login_attempts")
    return lookups.lookup_users(users, attempts.select("username"))


def search_patients(spark: SparkSession, tables_dir: str, term: str | None = "a-1") -> DataFrame:
    """Patients whose 'full name room' text contains the search term, ignoring case."""
    (patients,) = _read(spark, tables_dir, "patients")
    return lookups.search_patients(patients, term)


def search_patients_for_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patients found for every name and room typed on patient forms, in one search."""
    patients, forms = _read(spark, tables_dir, "patients", "patient_commands")
    typed = forms.select("full_name").union(forms.select("room_number"))
    return lookups.search_patients_for_terms(patients, typed)


def menu_dietary_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dietary tag of each dish, with flags for diets the tag mentions."""
    (menu,) = _read(spark, tables_dir, "menu_items")
    return menu_ops.menu_dietary_tags(menu)


def classify_dishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first food keyword each dish name contains."""
    (menu,) = _read(spark, tables_dir, "menu_items")
    return menu_ops.classify_dishes(menu)


def menu_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu as shown: numbered by category and name, with tags and keyword."""
    (menu,) = _read(spark, tables_dir, "menu_items")
    return menu_ops.menu_page(menu)


def menu_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The menu grouped by category, each category holding its items in name order."""
    (menu,) = _read(spark, tables_dir, "menu_items")
    return menu_ops.menu_by_category(menu)


def list_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All patients numbered by full name, then id."""
    (patients,) = _read(spark, tables_dir, "patients")
    return W.list_patients(patients)


def labelled_tiffin_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable packed-meal rows: order date as dd-MMM-yyyy and the status in upper case."""
    (tiffin,) = _read(spark, tables_dir, "tiffin_orders")
    return W.labelled_tiffin_extracts(tiffin)


def labelled_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient cards: initial, room or N/A, ward or General."""
    (patients,) = _read(spark, tables_dir, "patients")
    return W.labelled_patients(patients)
