import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sondeo.operators.numbering import number_in_order


def test_numbering_matches_a_window_rank_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 7}"
        key = rng.choice([None, "a", "b", "Á", "z"]) if i % 5 else None
        rows.append((group, key, rng.randint(0, 50)))
    df = spark.createDataFrame(rows, "g string, k string, v int").distinct()
    got = number_in_order(df, "g", ["k", "v"], "n", partitions=7)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_last("k"), F.asc_nulls_last("v"))
    want = df.withColumn("n", F.row_number().over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count()
