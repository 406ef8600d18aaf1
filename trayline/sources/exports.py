"""File sinks: report sections, the CSV export and JSON Lines extracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The report's sections, then the workbook's sheets.
SECTION_ORDER = ["daily", "weekly", "top_dish", "dietary", "waste",
                 "Daily", "Weekly", "Top Dishes", "Dietary", "Waste"]

REPORT_CSV_SCHEMA = T.StructType([
    T.StructField("Section", T.StringType()),
    T.StructField("Label", T.StringType()),
    T.StructField("Count", T.StringType()),
])

# RFC 4180 writing: quote fields that hold the delimiter, quotes or line
# breaks, double embedded quotes, and keep white space as it is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "",
}


def write_sections(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write (section, position, label, value) as one table per section
    (``out_dir/sections/section=<name>``) in one pass, and read them back."""
    path = os.path.join(out_dir, "sections")
    rows.write.mode("errorifexists").partitionBy("section").parquet(path)
    back = rows.sparkSession.read.parquet(path)
    order = F.array_position(F.array(*[F.lit(s) for s in SECTION_ORDER]), F.col("section"))
    return (back.select("section", "position", "label", "value")
            .orderBy(order, "position"))


def write_report_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write (line, Section, Label, Count) as one CSV file in line order and
    return its data lines as read back from the file."""
    spark = rows.sparkSession
    # A single file has a single writer; the report is small (a bounded
    # number of days, weeks, dishes and wards plus the diet labels).
    (rows.repartition(1).sortWithinPartitions("line")
     .select("Section", "Label", "Count")
     .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))
    back = (spark.read.schema(REPORT_CSV_SCHEMA)
            .options(header="true", multiLine="true", quote='"', escape='"',
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))
    # An empty field is an empty text, never a missing one.
    return (back.na.fill("").withColumn("line", F.monotonically_increasing_id() + 1)
            .select("line", "Section", "Label", "Count"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


EXPORT_JSON_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY full_name, id) AS line, * FROM patients
"""
