"""The menu as shown: listing, category groups, dietary tags, dish keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.keywords import DIET_MENTIONS, dietary_tags, dish_keyword
from trayline.operators.ranking import number_rows


def menu_dietary_tags(menu: DataFrame) -> DataFrame:
    """One row per (id, position) dietary tag with diet-mention flags.
    Flags are substrings of the lower-cased tag, so 'Non-Vegetarian' mentions
    vegetarian; they describe text, not dietary safety."""
    tags = menu.select("id", F.posexplode(dietary_tags(F.col("dietary"))).alias("pos", "tag"))
    lowered = F.lower(F.col("tag"))
    return tags.select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "tag",
        *[lowered.contains(d).alias(f"mentions_{d}") for d in DIET_MENTIONS])


def classify_dishes(menu: DataFrame) -> DataFrame:
    """(id, name, keyword): the first food keyword the dish name contains."""
    return menu.select("id", "name", dish_keyword(F.col("name")).alias("keyword"))


def menu_page(menu: DataFrame) -> DataFrame:
    """Items numbered by category, name and id, with tags and keyword."""
    rows = menu.select("id", "category", "name",
                       dietary_tags(F.col("dietary")).alias("tags"),
                       dish_keyword(F.col("name")).alias("keyword"))
    numbered = number_rows(rows, ["category", "name", "id"], "position")
    return numbered.select("id", F.col("position").cast("int"), "category", "name", "tags", "keyword")


def list_menu(menu: DataFrame) -> DataFrame:
    """All items by category, then name, then id."""
    return menu.orderBy("category", "name", "id")


def menu_by_category(menu: DataFrame) -> DataFrame:
    """One row per category text, alphabetical, holding its items as
    (name, id, dietary) sorted by name then id.  The partial aggregate
    collects items inside each task before the shuffle."""
    items = F.sort_array(F.collect_list(F.struct("name", "id", "dietary")))
    return menu.groupBy("category").agg(items.alias("items")).orderBy("category")


# SQL statements of the same menu views, used to cross-check the plans.
CLASSIFY_DISHES_SQL = """
SELECT id, name, CASE
  WHEN contains(lower(name), 'oatmeal') THEN 'Oatmeal' WHEN contains(lower(name), 'rice') THEN 'Rice'
  WHEN contains(lower(name), 'wheat') THEN 'Wheat' WHEN contains(lower(name), 'chicken') THEN 'Chicken'
  WHEN contains(lower(name), 'fish') THEN 'Fish' WHEN contains(lower(name), 'dal') THEN 'Dal'
  WHEN contains(lower(name), 'vegetables') THEN 'Vegetables'
  WHEN contains(lower(name), 'fruits') THEN 'Fruits' WHEN contains(lower(name), 'salad') THEN 'Salad'
  WHEN contains(lower(name), 'soup') THEN 'Soup' WHEN contains(lower(name), 'smoothie') THEN 'Smoothie'
  WHEN contains(lower(name), 'juice') THEN 'Juice' WHEN contains(lower(name), 'tea') THEN 'Tea'
  WHEN contains(lower(name), 'milk') THEN 'Milk' WHEN contains(lower(name), 'yogurt') THEN 'Yogurt'
  END AS keyword
FROM menu_items
"""

MENU_BY_CATEGORY_SQL = """
SELECT category, list({'name': name, 'id': id, 'dietary': dietary} ORDER BY name, id) AS items
FROM menu_items GROUP BY category ORDER BY category
"""

# White space trimmed from dietary tags, for SQL's trim().
_WS_CHARS = "\t\n\x0b\x0c\r                  　﻿"

_TAGS_SQL = ("list_filter(list_transform(string_split(coalesce(dietary, ''), ','), "
             "lambda x: trim(x, '" + _WS_CHARS + "')), lambda x: x <> '')")

MENU_DIETARY_TAGS_SQL = """
WITH t AS (SELECT id, """ + _TAGS_SQL + """ AS tags FROM menu_items),
u AS (SELECT id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS position FROM t)
SELECT id, CAST(position AS INTEGER) AS position, tag,
       contains(lower(tag), 'vegan') AS mentions_vegan, contains(lower(tag), 'vegetarian') AS mentions_vegetarian,
       contains(lower(tag), 'diabetic') AS mentions_diabetic, contains(lower(tag), 'sodium') AS mentions_sodium,
       contains(lower(tag), 'gluten') AS mentions_gluten
FROM u
"""

MENU_PAGE_SQL = """
SELECT m.id, CAST(ROW_NUMBER() OVER (ORDER BY m.category, m.name, m.id) AS INTEGER) AS position,
       m.category, m.name, """ + _TAGS_SQL.replace("dietary", "m.dietary") + """ AS tags, k.keyword
FROM menu_items m JOIN (""" + CLASSIFY_DISHES_SQL + """) k ON k.id = m.id
"""
