import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trayline.operators.ranking import number_rows


def test_number_rows_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    order = [F.desc("v"), F.asc_nulls_first("k"), "id"]
    want = sorted((r.id, r.n) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect())
    for parts in (1, 7, 23):
        got = number_rows(df.repartition(parts), order, "n")
        assert sorted((r.id, r.n) for r in got.collect()) == want


def test_number_rows_on_empty_and_bounded(spark):
    empty = spark.createDataFrame([], "id long")
    assert number_rows(empty, ["id"], "n").count() == 0
    small = spark.createDataFrame([(3,), (1,), (2,)], "id long")
    assert [r.n for r in number_rows(small, ["id"], "n", bounded=True).orderBy("id").collect()] == [1, 2, 3]
