"""Admin reports: daily and weekly demand, top dishes, dietary mix, waste.

All reports count every order status, cancelled included, and take each
order once (repeated extract rows are identical copies of one order).  A
look-back window starts at midnight UTC of ``as_of - (days - 1)`` and has no
upper bound.  Aggregation happens before any dimension join, so a hot dish or
patient is reduced to one row per key by the map-side partial aggregate
before it meets the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.dates import (lookback_start, monday_week_key, percent_text,
                                      since, sunday_week_key, tenths_half_up, tenths_text)
from trayline.operators.ranking import number_rows, sort_small
from trayline.session import shared_dir
from trayline.sources.tables import once

AS_OF = "2025-01-08"


def _orders_since(orders: DataFrame, column: str, start, cols: list[str]) -> DataFrame:
    """Orders with ``column >= start``, pruned to ``cols``, once per id."""
    return once(orders.where(since(column, start)).select("id", *cols), "id")


def daily_meal_counts(orders: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """(day, count) of orders created from the window start; empty days absent."""
    start = lookback_start(as_of, days)
    o = _orders_since(orders, "created_at", start, ["created_at"])
    return sort_small(o.groupBy(F.to_date("created_at").alias("day"))
                      .agg(F.count(F.lit(1)).alias("count")), "day")


def weekly_meal_counts(orders: DataFrame, as_of=AS_OF, weeks: int = 8,
                       lookback_days: int | None = None) -> DataFrame:
    """(week 'YYYY-WW', count) with Monday-started weeks that split at New Year."""
    start = lookback_start(as_of, lookback_days or 7 * weeks)
    o = _orders_since(orders, "created_at", start, ["created_at"])
    return sort_small(o.groupBy(monday_week_key(F.to_date("created_at")).alias("week"))
                      .agg(F.count(F.lit(1)).alias("count")), "week")


def weekly_meal_counts_sunday(orders: DataFrame, as_of=AS_OF, weeks: int = 8,
                              lookback_days: int | None = None) -> DataFrame:
    """(week yyyyww, count) with Sunday-started weeks that never split."""
    start = lookback_start(as_of, lookback_days or 7 * weeks)
    o = _orders_since(orders, "created_at", start, ["created_at"])
    return sort_small(o.groupBy(sunday_week_key(F.to_date("created_at")).alias("week"))
                      .agg(F.count(F.lit(1)).alias("count")), "week")


def top_dishes(orders: DataFrame, menu: DataFrame, top: int = 10) -> DataFrame:
    """(rank, item_id, item_name, count): the most ordered dishes, by dish id,
    so dishes sharing a name stay apart.  Ties: name, then id."""
    counts = (once(orders.select("id", "item_id"), "id")
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("count")))
    return _best_dishes(counts, menu, top)


def _best_dishes(counts: DataFrame, menu: DataFrame, top: int) -> DataFrame:
    named = counts.join(menu.select(F.col("id").alias("item_id"), F.col("name").alias("item_name")),
                        "item_id")
    best = named.orderBy(F.desc("count"), F.asc("item_name"), F.asc("item_id")).limit(top)
    ranked = number_rows(best, [F.desc("count"), F.asc("item_name"), F.asc("item_id")],
                         "rank", bounded=True)
    return sort_small(ranked.select(F.col("rank").cast("int"), "item_id", "item_name", "count"), "rank")


def diet_label(restriction) -> "F.Column":
    """The restriction text unchanged, 'None' when it is empty after removing
    spaces (U+0020 only), NULL when NULL."""
    return F.when(F.btrim(restriction, F.lit(" ")) == F.lit(""), F.lit("None")).otherwise(restriction)


def diet_counts(orders: DataFrame, patients: DataFrame) -> DataFrame:
    """(restriction, count) of orders by the patient's whole restriction text."""
    per_patient = (once(orders.select("id", "patient_id"), "id")
                   .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")))
    return _by_restriction(per_patient, patients)


def _by_restriction(per_patient: DataFrame, patients: DataFrame) -> DataFrame:
    joined = per_patient.join(
        patients.select(F.col("id").alias("patient_id"), "dietary_restrictions"), "patient_id")
    return (joined.groupBy(diet_label(F.col("dietary_restrictions")).alias("restriction"))
            .agg(F.sum("n").alias("count")))


def forecast_dish_orders(orders: DataFrame, menu: DataFrame, as_of: str = AS_OF, days: int = 7, weeks: int = 8) -> DataFrame:
    """(item_id, day, expected): orders of each dish to expect on each of the ``days`` from ``as_of`` on.

    A dish's mean orders a day over the ``weeks`` before, times how busy that day of
    the week was over all dishes.  Only orders before ``as_of`` are used."""
    start = F.lit(as_of).cast("date")
    past = once(orders.select("id", "item_id", "created_at"), "id").where(
        (F.col("created_at") < start.cast("timestamp")) & (F.col("created_at") >= F.date_sub(start, 7 * weeks).cast("timestamp")))
    counts = past.groupBy("item_id", F.weekday("created_at").alias("weekday")).agg(F.count("*").alias("n"))
    busy = counts.groupBy("weekday").agg(F.sum("n").alias("on_weekday"))
    dishes = counts.groupBy("item_id").agg(F.sum("n").alias("of_dish"))
    total = counts.agg(F.sum("n")).scalar()
    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    rows = menu.select(F.col("id").alias("item_id"), ahead.alias("day")).withColumn("weekday", F.weekday("day"))
    expected = F.col("of_dish") * F.col("on_weekday") / (total * weeks)
    return rows.join(dishes, "item_id", "left").join(busy, "weekday", "left").select(
        "item_id", "day", F.coalesce(expected, F.lit(0.0)).alias("expected"))


def orders_by_diet(orders: DataFrame, patients: DataFrame) -> DataFrame:
    """(rank, restriction, count), by count descending then label (NULL first)."""
    ranked = number_rows(diet_counts(orders, patients),
                         [F.desc("count"), F.asc_nulls_first("restriction")], "rank")
    return ranked.select(F.col("rank").cast("int"), "restriction", "count")


def waste_cells(orders: DataFrame, patients: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """(day, ward, waste_sum, waste_n) per recorded day and current ward."""
    start = lookback_start(as_of, days)
    o = _orders_since(orders, "consumption_recorded_at", start,
                      ["patient_id", "consumption_recorded_at", "waste_percent"])
    per_patient = (o.groupBy(F.to_date("consumption_recorded_at").alias("day"), "patient_id")
                   .agg(F.sum("waste_percent").alias("s"), F.count("waste_percent").alias("n")))
    return _by_ward(per_patient, patients)


def _by_ward(per_patient: DataFrame, patients: DataFrame) -> DataFrame:
    joined = per_patient.join(patients.select(F.col("id").alias("patient_id"), "ward"), "patient_id")
    return (joined.groupBy("day", "ward")
            .agg(F.sum("s").alias("waste_sum"), F.sum("n").alias("waste_n")))


def _mean(cells: DataFrame) -> DataFrame:
    return cells.select(
        "day", "ward",
        F.when(F.col("waste_n") > 0, F.col("waste_sum").cast("double") / F.col("waste_n"))
        .alias("waste_percent"))


def waste_by_ward_daily(orders: DataFrame, patients: DataFrame, as_of=AS_OF,
                        days: int = 14) -> DataFrame:
    """(day, ward, waste_percent): mean recorded waste per ward and day of
    recording.  'unknown' consumption counts as its stored 0."""
    return _mean(waste_cells(orders, patients, as_of, days)).orderBy("day", "ward")


def waste_matrix(orders: DataFrame, patients: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Every observed day x every observed ward; 0 where a cell has no data.

    The observed days are bounded by the calendar days since the window
    start, so they travel as one small array (a scalar subquery) and each
    ward row is expanded with it; no cross join of data-sized inputs.
    """
    shared_dir(orders.sparkSession)
    # Small (days x wards) and read twice: saved once to the shared folder.
    cells = _mean(waste_cells(orders, patients, as_of, days)).checkpoint(eager=True)
    day_list = cells.select(F.sort_array(F.collect_set("day"))).scalar()
    grid = (cells.select("ward").distinct()
            .select(F.explode(day_list).alias("day"), "ward"))
    filled = (grid.join(cells.withColumn("_hit", F.lit(True)), ["day", "ward"], "left")
              .select("day", "ward",
                      F.when(F.col("_hit"), F.col("waste_percent"))
                      .otherwise(F.lit(0.0)).alias("waste_percent")))
    return filled.orderBy("day", "ward")


def waste_matrix_wide(orders: DataFrame, patients: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """(day, waste): per observed day a map from every observed ward to its mean
    waste, 0 where there is none.  Patients without a ward are left out, as a map
    has no NULL key."""
    cells = waste_matrix(orders, patients.where(F.col("ward").isNotNull()), as_of, days)
    cell = F.struct("ward", F.coalesce("waste_percent", F.lit(0.0)))
    return cells.groupBy("day").agg(F.map_from_entries(F.collect_list(cell)).alias("waste"))


def _waste_tenths() -> Column:
    """The mean of a waste cell in tenths, rounded once; 0 without a mean."""
    return F.when(F.col("waste_n") > 0, tenths_half_up(F.col("waste_sum"), F.col("waste_n"))).otherwise(F.lit(0))


def waste_sheet(orders: DataFrame, patients: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """(day, ward, waste_percent) as texts, the mean with one decimal."""
    return waste_cells(orders, patients, as_of, days).select(
        F.date_format("day", "yyyy-MM-dd").alias("day"), "ward", tenths_text(_waste_tenths()).alias("waste_percent"))


def order_counts(orders: DataFrame, as_of=AS_OF, days: int = 14, weeks: int = 8) -> DataFrame:
    """All counts that the report needs, from one pass over the orders.

    ``counted_by`` says what a row counts by: 'day', 'week', 'item_id', 'patient_id', or
    'waste_day', which goes with the patient.  Each has its key in the column of that name,
    NULL for orders outside the window.  ``count`` counts orders, ``s`` and ``n`` are sum and
    number of their waste values.
    """
    def within(column: str, n_days: int, key: Callable[[Column], Column] = lambda day: day) -> Column:
        return F.when(since(column, lookback_start(as_of, n_days)), key(F.to_date(column)))

    kept = ["created_at", "item_id", "patient_id", "consumption_recorded_at", "waste_percent"]
    keyed = once(orders.select("id", *kept), "id").select(
        within("created_at", days).alias("day"), within("created_at", 7 * weeks, monday_week_key).alias("week"),
        "item_id", "patient_id", within("consumption_recorded_at", days).alias("waste_day"), "waste_percent")
    keys = ["day", "week", "item_id", "waste_day", "patient_id"]
    counted_by = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    sets = [[k] for k in keys if k != "waste_day"] + [["waste_day", "patient_id"]]
    return keyed.groupingSets(sets, *keys).agg(
        counted_by.alias("counted_by"), F.count(F.lit(1)).alias("count"),
        F.sum("waste_percent").alias("s"), F.count("waste_percent").alias("n"))


def report_sections(orders: DataFrame, patients: DataFrame, menu: DataFrame,
                    as_of=AS_OF, days: int = 14, weeks: int = 8, top: int = 10) -> DataFrame:
    """The five report sections over one snapshot as
    (section_no, sort_n, sort_a, sort_b, label, count, waste_sum, waste_n).

    ``section_no`` orders Daily, Weekly, TopDish, Dietary, Waste; sort_n,
    sort_a (NULL first) and sort_b order rows inside a section, so the whole
    report is numbered by one distributed sort.  The orders are read once: their
    counts are saved to the shared folder, and the sections start from those.
    """
    shared_dir(orders.sparkSession)
    counts = order_counts(orders, as_of, days, weeks).checkpoint(eager=True)

    def counted(key: str, *values: Column | str) -> DataFrame:
        return counts.where((F.col("counted_by") == key) & F.col(key).isNotNull()).select(key, *values)

    none = F.lit(None).cast("long")

    def section(df, no, sort_n, sort_a, sort_b, label, count, waste_sum=none, waste_n=none):
        return df.select(F.lit(no).alias("section_no"), sort_n.cast("long").alias("sort_n"),
                         sort_a.alias("sort_a"), sort_b.alias("sort_b"), label.alias("label"),
                         count.alias("count"), waste_sum.alias("waste_sum"), waste_n.alias("waste_n"))

    day_text = F.date_format("day", "yyyy-MM-dd")
    daily = section(counted("day", "count"), 1, F.lit(0), day_text, F.lit(""),
                    day_text, F.col("count"))
    weekly = section(counted("week", "count"), 2, F.lit(0), F.col("week"), F.lit(""),
                     F.col("week"), F.col("count"))
    dishes = section(_best_dishes(counted("item_id", "count"), menu, top), 3, F.col("rank"), F.lit(""), F.lit(""),
                     F.col("item_name"), F.col("count"))
    diets = section(_by_restriction(counted("patient_id", F.col("count").alias("n")), patients), 4, -F.col("count"), F.col("restriction"), F.lit(""),
                    F.col("restriction"), F.col("count"))
    waste = section(_by_ward(counted("waste_day", "patient_id", "s", "n").withColumnRenamed("waste_day", "day"), patients), 5, F.lit(0), day_text, F.col("ward"),
                    F.concat(day_text, F.lit(" | "), F.col("ward")), none,
                    F.col("waste_sum"), F.col("waste_n"))
    return daily.unionByName(weekly).unionByName(dishes).unionByName(diets).unionByName(waste)


def section_order() -> list:
    return ["section_no", "sort_n", F.asc_nulls_first("sort_a"), F.asc_nulls_first("sort_b")]


def report_rows(orders: DataFrame, patients: DataFrame, menu: DataFrame, as_of=AS_OF,
                days: int = 14, weeks: int = 8, top: int = 10) -> DataFrame:
    """(line, Section, Label, Count) text rows as exported.  Waste is the mean
    in tenths rounded half up, exactly, with a percent sign."""
    names = F.element_at(F.array(*[F.lit(s) for s in
                                   ["Daily", "Weekly", "TopDish", "Dietary", "Waste"]]),
                         F.col("section_no"))
    waste_text = F.when(F.col("waste_n") > 0,
                        percent_text(tenths_half_up(F.col("waste_sum"), F.col("waste_n")))) \
        .otherwise(F.lit("0.0%"))
    rows = report_sections(orders, patients, menu, as_of, days, weeks, top).select(
        "section_no", "sort_n", "sort_a", "sort_b",
        names.alias("Section"),
        F.coalesce(F.col("label"), F.lit("null")).alias("Label"),
        F.when(F.col("section_no") == 5, waste_text)
        .otherwise(F.col("count").cast("string")).alias("Count"))
    numbered = number_rows(rows, section_order(), "line")
    return numbered.select("line", "Section", "Label", "Count")


SECTION_NAMES = ["daily", "weekly", "top_dish", "dietary", "waste"]
SHEET_NAMES = ["Daily", "Weekly", "Top Dishes", "Dietary", "Waste"]


def report_bundle_rows(orders: DataFrame, patients: DataFrame, menu: DataFrame, as_of=AS_OF,
                       days: int = 14, weeks: int = 8, top: int = 10, sheets: bool = False) -> DataFrame:
    """(section, position, label, value) for the five sections; value is the
    count as a double, or the unrounded mean waste.  ``sheets`` names the
    sections as the workbook's sheets and rounds the waste to one decimal."""
    names = F.element_at(F.array(*[F.lit(s) for s in (SHEET_NAMES if sheets else SECTION_NAMES)]), F.col("section_no"))
    mean = F.when(F.col("waste_n") > 0, F.col("waste_sum").cast("double") / F.col("waste_n"))
    value = F.when(F.col("section_no") == 5, _waste_tenths() / 10 if sheets else mean) \
        .otherwise(F.col("count").cast("double"))
    rows = report_sections(orders, patients, menu, as_of, days, weeks, top).select(
        "section_no", "sort_n", "sort_a", "sort_b", names.alias("section"), "label", value.alias("value"))
    numbered = number_rows(rows, section_order(), "_line")
    firsts = numbered.groupBy("section_no").agg(F.min("_line").alias("_first"))
    return (numbered.join(F.broadcast(firsts), "section_no")
            .select("section",
                    (F.col("_line") - F.col("_first") + 1).cast("int").alias("position"),
                    "label", "value", "section_no")
            .orderBy("section_no", "position").drop("section_no"))


TABLE_LABELS = [("Users:", "users"), ("Patients:", "patients"), ("Menu Items:", "menu_items"),
                ("Orders:", "meal_orders"), ("Tiffin Orders:", "tiffin_orders"),
                ("Audit Logs:", "audit_logs")]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(Table_Name, Record_Count): distinct ids per table, in display order.
    A table that is not given counts 0."""
    parts = []
    for i, (label, name) in enumerate(TABLE_LABELS):
        df = tables.get(name)
        if df is None:
            spark = next(iter(tables.values())).sparkSession
            part = spark.range(1).select(F.lit(0).cast("long").alias("Record_Count"))
        else:
            part = df.select("id").agg(F.count_distinct("id").alias("Record_Count"))
        parts.append(part.select(F.lit(i).alias("_i"), F.lit(label).alias("Table_Name"),
                                 "Record_Count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return sort_small(out, "_i").drop("_i")


# SQL statements of the same reports over tables registered under their own
# names (meal_orders, patients, menu_items ...), used to cross-check the
# DataFrame plans.  Timestamps are bucketed in UTC.
DAILY_MEAL_COUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS count
FROM (SELECT DISTINCT id, created_at FROM meal_orders)
WHERE created_at >= TIMESTAMPTZ '2024-12-26 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

WEEKLY_MEAL_COUNTS_SQL = """
SELECT strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%W') AS week, COUNT(*) AS count
FROM (SELECT DISTINCT id, created_at FROM meal_orders)
WHERE created_at >= TIMESTAMPTZ '2024-11-14 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

WEEKLY_MEAL_COUNTS_SUNDAY_SQL = """
WITH d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT DISTINCT id, created_at FROM meal_orders)
  WHERE created_at >= TIMESTAMPTZ '2024-11-14 00:00:00+00'),
s AS (SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS sunday FROM d)
SELECT CAST(year(sunday) * 100 + (dayofyear(sunday) - 1) // 7 + 1 AS INTEGER) AS week,
       COUNT(*) AS count
FROM s GROUP BY 1 ORDER BY 1
"""

TOP_DISHES_SQL = """
WITH c AS (SELECT item_id, COUNT(*) AS count
           FROM (SELECT DISTINCT id, item_id FROM meal_orders) GROUP BY item_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.count DESC, m.name, c.item_id) AS INTEGER) AS rank,
       c.item_id, m.name AS item_name, c.count
FROM c JOIN menu_items m ON m.id = c.item_id
ORDER BY rank LIMIT 10
"""

ORDERS_BY_DIET_SQL = """
WITH l AS (
  SELECT CASE WHEN trim(p.dietary_restrictions, ' ') = '' THEN 'None'
              ELSE p.dietary_restrictions END AS restriction
  FROM (SELECT DISTINCT id, patient_id FROM meal_orders) o
  JOIN patients p ON p.id = o.patient_id),
g AS (SELECT restriction, COUNT(*) AS count FROM l GROUP BY restriction)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, restriction ASC NULLS FIRST) AS INTEGER) AS rank,
       restriction, count
FROM g ORDER BY rank
"""

WASTE_BY_WARD_DAILY_SQL = """
SELECT CAST(o.consumption_recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, p.ward,
       AVG(o.waste_percent) AS waste_percent
FROM (SELECT DISTINCT id, patient_id, waste_percent, consumption_recorded_at FROM meal_orders) o
JOIN patients p ON p.id = o.patient_id
WHERE o.consumption_recorded_at >= TIMESTAMPTZ '2024-12-26 00:00:00+00'
GROUP BY 1, 2 ORDER BY 1, 2
"""

WASTE_MATRIX_SQL = """
WITH cells AS (""" + WASTE_BY_WARD_DAILY_SQL.replace("ORDER BY 1, 2", "") + """)
SELECT d.day, w.ward, CASE WHEN c.day IS NULL THEN 0.0 ELSE c.waste_percent END AS waste_percent
FROM (SELECT DISTINCT day FROM cells) d
CROSS JOIN (SELECT DISTINCT ward FROM cells) w
LEFT JOIN cells c ON c.day = d.day AND c.ward = w.ward
ORDER BY 1, 2
"""

TABLE_ROW_COUNTS_SQL = """
SELECT Table_Name, Record_Count FROM (
  SELECT 1 AS i, 'Users:' AS Table_Name, COUNT(DISTINCT id) AS Record_Count FROM users
  UNION ALL SELECT 2, 'Patients:', COUNT(DISTINCT id) FROM patients
  UNION ALL SELECT 3, 'Menu Items:', COUNT(DISTINCT id) FROM menu_items
  UNION ALL SELECT 4, 'Orders:', COUNT(DISTINCT id) FROM meal_orders
  UNION ALL SELECT 5, 'Tiffin Orders:', COUNT(DISTINCT id) FROM tiffin_orders
  UNION ALL SELECT 6, 'Audit Logs:', 0) ORDER BY i
"""


def _report_ctes(day_cut: str, week_cut: str, top: int) -> str:
    daily = DAILY_MEAL_COUNTS_SQL.replace("2024-12-26", day_cut)
    weekly = WEEKLY_MEAL_COUNTS_SQL.replace("2024-11-14", week_cut)
    dishes = TOP_DISHES_SQL.replace("LIMIT 10", f"LIMIT {top}")
    return f"""
WITH daily AS ({daily}), weekly AS ({weekly}), dishes AS ({dishes}), diets AS ({ORDERS_BY_DIET_SQL}),
waste AS (
  SELECT CAST(o.consumption_recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, p.ward,
         sum(o.waste_percent) AS s, count(o.waste_percent) AS n
  FROM (SELECT DISTINCT id, patient_id, waste_percent, consumption_recorded_at FROM meal_orders) o
  JOIN patients p ON p.id = o.patient_id
  WHERE o.consumption_recorded_at >= TIMESTAMPTZ '{day_cut} 00:00:00+00'
  GROUP BY 1, 2)"""


def _report_rows_sql(day_cut: str, week_cut: str, top: int) -> str:
    return _report_ctes(day_cut, week_cut, top) + """,
tenths AS (SELECT day, ward, n, CASE WHEN n > 0 THEN (20 * s + n) // (2 * n) END AS t FROM waste),
rows AS (
  SELECT 1 AS sec, 0 AS kn, strftime(day, '%Y-%m-%d') AS k1, '' AS k2, 'Daily' AS Section,
         strftime(day, '%Y-%m-%d') AS Label, CAST(count AS VARCHAR) AS Count FROM daily
  UNION ALL SELECT 2, 0, week, '', 'Weekly', week, CAST(count AS VARCHAR) FROM weekly
  UNION ALL SELECT 3, rank, '', '', 'TopDish', item_name, CAST(count AS VARCHAR) FROM dishes
  UNION ALL SELECT 4, rank, '', '', 'Dietary', coalesce(restriction, 'null'), CAST(count AS VARCHAR) FROM diets
  UNION ALL SELECT 5, 0, strftime(day, '%Y-%m-%d'), ward, 'Waste', strftime(day, '%Y-%m-%d') || ' | ' || ward,
         CASE WHEN n > 0 THEN CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%'
              ELSE '0.0%' END FROM tenths)
SELECT ROW_NUMBER() OVER (ORDER BY sec, kn, k1, k2) AS line, Section, Label, Count FROM rows
"""


def _report_bundle_sql(day_cut: str, week_cut: str, top: int) -> str:
    return _report_ctes(day_cut, week_cut, top) + """,
rows AS (
  SELECT 'daily' AS section, 1 AS sec, 0 AS kn, strftime(day, '%Y-%m-%d') AS k1, '' AS k2,
         strftime(day, '%Y-%m-%d') AS label, CAST(count AS DOUBLE) AS value FROM daily
  UNION ALL SELECT 'weekly', 2, 0, week, '', week, count FROM weekly
  UNION ALL SELECT 'top_dish', 3, rank, '', '', item_name, count FROM dishes
  UNION ALL SELECT 'dietary', 4, rank, '', '', restriction, count FROM diets
  UNION ALL SELECT 'waste', 5, 0, strftime(day, '%Y-%m-%d'), ward, strftime(day, '%Y-%m-%d') || ' | ' || ward,
         CASE WHEN n > 0 THEN s / n END FROM waste)
SELECT section, CAST(ROW_NUMBER() OVER (PARTITION BY sec ORDER BY kn, k1, k2) AS INTEGER) AS position,
       label, value
FROM rows
"""


# The stacked report rows with the page preset (14 days, 8 weeks, top 10) and
# the workbook/CSV preset (30 days, 12 weeks, top 25), as SQL.
REPORT_ROWS_SQL = _report_rows_sql("2024-12-26", "2024-11-14", 10)
EXPORT_REPORT_CSV_SQL = _report_rows_sql("2024-12-10", "2024-10-17", 25)
REPORT_BUNDLE_SQL = _report_bundle_sql("2024-12-26", "2024-11-14", 10)


WASTE_SHEET_SQL = """
SELECT strftime(o.consumption_recorded_at, '%Y-%m-%d') AS day, p.ward,
       format('{:.1f}', coalesce((20 * sum(o.waste_percent) + count(o.waste_percent))
                                 // (2 * nullif(count(o.waste_percent), 0)), 0) / 10.0) AS waste_percent
FROM (SELECT DISTINCT id, patient_id, waste_percent, consumption_recorded_at FROM meal_orders) o
JOIN patients p ON p.id = o.patient_id
WHERE o.consumption_recorded_at >= TIMESTAMPTZ '2024-12-10 00:00:00+00'
GROUP BY 1, 2
"""
