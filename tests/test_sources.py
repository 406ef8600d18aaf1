import datetime as dt
import os

from trayline.sources.tables import read_table


def test_csv_extract_with_both_time_encodings(spark, tmp_path):
    # A made-up two-row extract: one time in ISO text with milliseconds and a
    # zone, one in whole seconds; an instruction holding a comma and a quote.
    text = ("id,patient_id,item_id,special_instructions,status,created_at,updated_at,created_by,"
            "consumption_status,waste_percent,consumption_recorded_at\n"
            '1,1,1,"no salt, ""soft""",placed,2024-12-26T09:05:00.250Z,2024-12-26 09:05:01,3,unknown,0,\n'
            "2,1,2,,delivered,2024-12-26 10:00:00,2024-12-26T11:00:00Z,3,eaten,0,2024-12-26 11:00:00\n")
    folder = tmp_path / "meal_orders.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(text)
    df = read_table(spark, str(tmp_path), "meal_orders", fmt="csv")
    rows = sorted(df.collect())
    assert [f.dataType.simpleString() for f in df.schema.fields][:3] == ["bigint", "bigint", "bigint"]
    assert rows[0].special_instructions == 'no salt, "soft"'
    assert rows[0].created_at == dt.datetime(2024, 12, 26, 9, 5, 0, 250000)
    assert rows[1].updated_at == dt.datetime(2024, 12, 26, 11, 0, 0)
    assert rows[0].consumption_recorded_at is None and rows[1].waste_percent == 0


def test_parquet_with_missing_column_reads_as_null(spark, tmp_path):
    spark.createDataFrame([(1, "Oatmeal", "Breakfast")], "id long, name string, category string") \
        .write.parquet(os.path.join(str(tmp_path), "menu_items.parquet"))
    r = read_table(spark, str(tmp_path), "menu_items").collect()[0]
    assert (r.id, r.name, r.category, r.dietary) == (1, "Oatmeal", "Breakfast", None)
