import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from trayline.operators.sequences import next_in_order, split_on_gaps


def _skewed(spark, n=6000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((i, k, rnd.randint(0, 200000)))
    # Repeated times inside one key exercise the tie-breaker.
    rows += [(n + j, "hot", 5000) for j in range(20)]
    return spark.createDataFrame(rows, "e long, k string, t long").withColumn("ts", F.timestamp_seconds("t"))


def test_split_on_gaps_equals_per_key_window(spark):
    df = _skewed(spark).repartition(7)
    w = Window.partitionBy("k").orderBy("ts", "e")
    for inclusive in (False, True):
        got = split_on_gaps(df, "k", "ts", "e", 500, inclusive, "rs")
        gap = F.col("t") - F.lag("t").over(w)
        far = (gap >= 500) if inclusive else (gap > 500)
        ref = (df.withColumn("s", F.when(F.lag("t").over(w).isNull() | far, F.col("t") * 1_000_000))
               .withColumn("rs", F.last("s", True).over(w.rowsBetween(Window.unboundedPreceding, 0))))
        assert sorted((r.e, r.rs) for r in got.collect()) == sorted((r.e, r.rs) for r in ref.collect())


def test_next_in_order_equals_lead(spark):
    df = _skewed(spark).repartition(5)
    w = Window.partitionBy("k").orderBy("ts", "e")
    got = next_in_order(df, "k", "ts", "e", ["t", "e"])
    ref = df.withColumn("next_t", F.lead("t").over(w)).withColumn("next_e", F.lead("e").over(w))
    assert (sorted((r.e, r.next_t, r.next_e) for r in got.collect()) ==
            sorted((r.e, r.next_t, r.next_e) for r in ref.collect()))
