"""Data quality: form validation, declared-constraint checks and orphans.

Validation is row-local (no shuffle): every rule is a Column expression and
a form's errors are assembled with ``array_compact`` and ``map_filter``.
Constraint and reference checks aggregate keys first (partial aggregation
absorbs hot keys) and only then meet the rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.text import WHITESPACE_CLASS, full_match, trim_all, utf16_length
from trayline.sources import schemas
from trayline.sources.tables import once

_WS = WHITESPACE_CLASS[1:-1]

# Patient form rules: (error key, source column, required, min length,
# max length, allowed character class).
PATIENT_RULES = [
    ("fullName", "full_name", True, 3, 100, "[a-zA-Z" + _WS + "'()*+,\\-.]"),
    ("mrn", "mrn", False, 3, 20, "[A-Z0-9\\-]"),
    ("roomNumber", "room_number", True, 1, 50, "[A-Z0-9\\-/.]"),
    ("ward", "ward", True, 1, 50, "[a-zA-Z0-9" + _WS + "\\-]"),
    ("dietaryRestrictions", "dietary_restrictions", False, 0, 500, "[a-zA-Z0-9" + _WS + ",\\-.]"),
    ("allergies", "allergies", False, 0, 500, "[a-zA-Z0-9" + _WS + ",\\-.]"),
]


def trimmed_patient_form(commands: DataFrame) -> DataFrame:
    """Trim every form value of all white space; a blank ward takes the room."""
    cols = ["full_name", "mrn", "room_number", "ward", "dietary_restrictions", "allergies"]
    out = commands.withColumns({c: trim_all(c) for c in cols})
    return out.withColumn(
        "ward", F.when(F.coalesce(F.col("ward"), F.lit("")) == "", F.col("room_number"))
        .otherwise(F.col("ward")))


def field_codes(value: Column, required: bool, min_len: int, max_len: int, allowed: str) -> Column:
    """Error codes of one trimmed value: only 'required' when a required
    value is blank; nothing when an optional one is; else too_short,
    too_long and invalid_chars in that order."""
    blank = F.coalesce(value == F.lit(""), F.lit(True))
    n = utf16_length(value)
    codes = F.array_compact(F.array(
        F.when(n < min_len, F.lit("too_short")),
        F.when(n > max_len, F.lit("too_long")),
        F.when(~full_match(value, allowed), F.lit("invalid_chars"))))
    if required:
        return F.when(blank, F.array(F.lit("required"))).otherwise(codes)
    return F.when(blank, F.array().cast("array<string>")).otherwise(codes)


def patient_errors(form: DataFrame) -> Column:
    """MAP<error key, codes> of a trimmed patient form; failing keys only."""
    pairs = []
    for key, col, required, lo, hi, allowed in PATIENT_RULES:
        pairs += [F.lit(key), field_codes(F.col(col), required, lo, hi, allowed)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: F.size(v) > 0)


def validate_patients(commands: DataFrame) -> DataFrame:
    """(seq, is_valid, errors) for every create or update form, once per seq."""
    forms = once(commands.where(F.col("op").isin("create", "update")), "seq")
    checked = trimmed_patient_form(forms)
    errors = patient_errors(checked)
    return checked.select("seq", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def field_label(key: Column) -> Column:
    """'fullName' -> 'Full Name', 'mrn' -> 'Mrn': split before capitals."""
    spaced = F.regexp_replace(key, "([A-Z])", " $1")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 20))


def validation_errors(validated: DataFrame) -> DataFrame:
    """One row per (seq, field, position) error code of each form."""
    per_field = validated.select("seq", F.explode("errors").alias("field", "codes"))
    return per_field.select(
        "seq", "field", F.posexplode("codes").alias("pos", "code")).select(
        "seq", "field", (F.col("pos") + 1).cast("int").alias("position"),
        field_label(F.col("field")).alias("label"), "code")


def is_iso_date(text: Column) -> Column:
    """A valid calendar date written exactly as yyyy-MM-dd."""
    return F.coalesce(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z") &
        F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def whole_quantity(text: Column) -> Column:
    """A whole number of at least 1; '2.0' and '1e1' are such numbers, too."""
    number = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.coalesce((number >= 1) & (number % 1 == 0), F.lit(False))


def tiffin_form_errors(forms: DataFrame) -> Column:
    """Failing field names of a packed-meal form, in form order."""
    name, ward, food, qty, day = [trim_all(c) for c in
                                  ["patient_name", "ward", "food_type", "quantity", "order_date"]]
    blank = lambda c: F.coalesce(c == F.lit(""), F.lit(True))
    return F.array_compact(F.array(
        F.when(blank(name), F.lit("patient_name")),
        F.when(blank(ward), F.lit("ward")),
        F.when(blank(food) | ~F.coalesce(food.isin(*schemas.FOOD_TYPES), F.lit(False)),
               F.lit("food_type")),
        F.when(~whole_quantity(qty), F.lit("quantity")),
        F.when(~is_iso_date(day), F.lit("order_date"))))


def validate_tiffin_orders(commands: DataFrame) -> DataFrame:
    """(seq, is_valid, errors) for every packed-meal create or update form."""
    forms = once(commands.where(F.col("op").isin("create", "update")), "seq")
    errors = tiffin_form_errors(forms)
    return forms.select("seq", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def row_violations(table: str) -> Column:
    """Array of (column_name, rule) for the row-local rules of a table:
    not_null on required columns and enum on listed columns (NULL is not an
    enum violation)."""
    checks = []
    for c in schemas.REQUIRED.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                           F.lit("not_null").alias("rule"))))
    for c, values in schemas.ENUMS.get(table, {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values),
                             F.struct(F.lit(c).alias("column_name"), F.lit("enum").alias("rule"))))
    return F.array_compact(F.array(*checks))


def _shared_key_count(distinct_rows: DataFrame, key: str) -> DataFrame:
    """Number of rows whose ``key`` value is shared by rows of different id:
    the sizes of the key groups holding more than one id, from one
    aggregation (partial per task, so a hot key costs one row per task)."""
    groups = (distinct_rows.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")))
    return groups.where(F.col("ids") > 1).agg(F.sum("n").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, violations) for declared constraints.
    Identical copies count once."""
    parts = []
    for name, df in tables.items():
        rows = df.repartition("id").distinct()  # the id check below reuses this partitioning
        local = (rows.select(F.explode(row_violations(name)).alias("v"))
                 .groupBy(F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
                 .agg(F.count(F.lit(1)).alias("violations")))
        pk = (rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .agg(F.sum("n").alias("violations"))
              .select(F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"),
                      "violations"))
        table_parts = [local, pk]
        for key in schemas.UNIQUE.get(name, []):
            table_parts.append(
                _shared_key_count(rows, key)
                .select(F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), "violations"))
        for p in table_parts:
            parts.append(p.select(F.lit(name).alias("table_name"), "column_name", "rule",
                                  F.col("violations").cast("long").alias("violations")))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violations") > 0)


# Foreign keys: (table, column, target table).
REFERENCES = [
    ("meal_orders", "patient_id", "patients"),
    ("meal_orders", "item_id", "menu_items"),
    ("meal_orders", "created_by", "users"),
    ("tiffin_orders", "created_by", "users"),
]


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, column_name, missing_value) for every reference that
    points to no row.  Distinct referenced values are compared with the
    target first; only the rows holding a missing value are then picked."""
    parts = []
    for table, column, target in REFERENCES:
        src = tables[table].select("id", F.col(column).alias("value")).where(F.col("value").isNotNull())
        keys = src.select("value").distinct()
        missing = keys.join(tables[target].select(F.col("id").alias("value")), "value", "left_anti")
        rows = src.join(missing, "value", "left_semi").distinct()
        parts.append(rows.select(F.lit(table).alias("table_name"), "id",
                                 F.lit(column).alias("column_name"),
                                 F.col("value").alias("missing_value")))
    return reduce(DataFrame.unionByName, parts)


# SQL statements of the same checks, used to cross-check the plans.
FIND_ORPHANS_SQL = """
SELECT DISTINCT 'meal_orders' AS table_name, id, 'patient_id' AS column_name, patient_id AS missing_value
FROM meal_orders WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'meal_orders', id, 'item_id', item_id
FROM meal_orders WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'meal_orders', id, 'created_by', created_by
FROM meal_orders WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'tiffin_orders', id, 'created_by', created_by
FROM tiffin_orders WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
"""


def _part_sql(table: str, col: str, rule: str, count_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
            f"CAST(({count_sql}) AS BIGINT) AS violations")


def _check_constraints_sql() -> str:
    parts = []
    for t in ["users", "menu_items", "patients", "meal_orders", "tiffin_orders"]:
        rows = f"(SELECT DISTINCT * FROM {t})"
        for c in schemas.REQUIRED[t]:
            parts.append(_part_sql(t, c, "not_null", f"SELECT COUNT(*) FROM {rows} WHERE {c} IS NULL"))
        for c, values in schemas.ENUMS.get(t, {}).items():
            lst = ", ".join(f"'{v}'" for v in values)
            parts.append(_part_sql(t, c, "enum", f"SELECT COUNT(*) FROM {rows} "
                                                 f"WHERE {c} IS NOT NULL AND {c} NOT IN ({lst})"))
        parts.append(_part_sql(t, "id", "primary_key",
                               f"SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) AS n FROM {rows} "
                               f"WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"))
        for c in schemas.UNIQUE.get(t, []):
            parts.append(_part_sql(t, c, "unique",
                                   f"SELECT COUNT(*) FROM {rows} WHERE {c} IN (SELECT {c} FROM {rows} "
                                   f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(DISTINCT id) > 1)"))
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE violations > 0"


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()


# The white-space characters form values are trimmed of, for SQL's trim().
_WS_CHARS = "\t\n\x0b\x0c\r                  　﻿"

VALIDATE_TIFFIN_ORDERS_SQL = """
WITH f AS (
  SELECT seq, trim(patient_name, '{ws}') AS n, trim(ward, '{ws}') AS w, trim(food_type, '{ws}') AS ft,
         trim(quantity, '{ws}') AS q, trim(order_date, '{ws}') AS d
  FROM (SELECT DISTINCT * FROM tiffin_commands) WHERE op IN ('create', 'update')),
e AS (
  SELECT seq, list_filter([
    CASE WHEN coalesce(n, '') = '' THEN 'patient_name' END,
    CASE WHEN coalesce(w, '') = '' THEN 'ward' END,
    CASE WHEN coalesce(ft, '') = ''
           OR ft NOT IN ('Vegetarian', 'Non-Vegetarian', 'Vegan', 'Diabetic', 'Light') THEN 'food_type' END,
    CASE WHEN NOT coalesce(regexp_full_match(q, '[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                           AND TRY_CAST(q AS DOUBLE) >= 1 AND TRY_CAST(q AS DOUBLE) % 1 = 0, false)
      THEN 'quantity' END,
    CASE WHEN NOT coalesce(regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false) THEN 'order_date' END],
    lambda x: x IS NOT NULL) AS errors
  FROM f)
SELECT seq, len(errors) = 0 AS is_valid, errors FROM e
""".format(ws=_WS_CHARS)

_RE2_WS = "\\t\\n\\x{0B}\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}"


def _codes_sql(v: str, required: bool, lo: int, hi: int, allowed: str) -> str:
    n = f"(length({v}) + length(regexp_replace({v}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
    blank = "['required']" if required else "[]::VARCHAR[]"
    return (f"CASE WHEN coalesce({v}, '') = '' THEN {blank} ELSE list_filter(["
            f"CASE WHEN {n} < {lo} THEN 'too_short' END, CASE WHEN {n} > {hi} THEN 'too_long' END, "
            f"CASE WHEN NOT regexp_full_match({v}, '{allowed.replace(chr(39), chr(39) * 2)}+') "
            f"THEN 'invalid_chars' END], "
            f"lambda x: x IS NOT NULL) END")


def _validate_patients_sql() -> str:
    classes = {
        "fullName": "[a-zA-Z" + _RE2_WS + "'()*+,\\-.]",
        "mrn": "[A-Z0-9\\-]",
        "roomNumber": "[A-Z0-9\\-/.]",
        "ward": "[a-zA-Z0-9" + _RE2_WS + "\\-]",
        "dietaryRestrictions": "[a-zA-Z0-9" + _RE2_WS + ",\\-.]",
        "allergies": "[a-zA-Z0-9" + _RE2_WS + ",\\-.]",
    }
    cols = {"fullName": "fn", "mrn": "mrn", "roomNumber": "rn", "ward": "wd", "dietaryRestrictions": "dr",
            "allergies": "al"}
    entries = ", ".join(
        "{'k': '" + key + "', 'v': " + _codes_sql(cols[key], req, lo, hi, classes[key]) + "}"
        for key, _, req, lo, hi, _ in PATIENT_RULES)
    ws = _WS_CHARS
    return f"""
WITH f AS (
  SELECT seq, trim(full_name, '{ws}') AS fn, trim(mrn, '{ws}') AS mrn, trim(room_number, '{ws}') AS rn,
         CASE WHEN coalesce(trim(ward, '{ws}'), '') = '' THEN trim(room_number, '{ws}')
              ELSE trim(ward, '{ws}') END AS wd,
         trim(dietary_restrictions, '{ws}') AS dr, trim(allergies, '{ws}') AS al
  FROM (SELECT DISTINCT * FROM patient_commands) WHERE op IN ('create', 'update')),
e AS (SELECT seq, map_from_entries(list_filter([{entries}], lambda x: len(x.v) > 0)) AS errors FROM f)
SELECT seq, cardinality(errors) = 0 AS is_valid, errors FROM e
"""


# Patient form validation as SQL (RE2 classes spell the white-space set out).
VALIDATE_PATIENTS_SQL = _validate_patients_sql()

VALIDATION_ERRORS_SQL = """
WITH v AS (""" + VALIDATE_PATIENTS_SQL + """),
e AS (SELECT seq, unnest(map_entries(errors)) AS kv FROM v),
c AS (SELECT seq, kv.key AS field, unnest(kv.value) AS code, generate_subscripts(kv.value, 1) AS position
      FROM e),
s AS (SELECT *, regexp_replace(field, '([A-Z])', ' \\1', 'g') AS spaced FROM c)
SELECT seq, field, CAST(position AS INTEGER) AS position,
       upper(substring(spaced, 1, 1)) || substring(spaced, 2) AS label, code
FROM s
"""
