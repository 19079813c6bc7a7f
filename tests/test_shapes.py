from pyspark.sql import functions as F

from paperlane.plans.shapes import global_positions, latest_per_key


def test_global_positions_match_sorting(spark):
    rows = [(i % 7, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(13)
    got = global_positions(df, [F.col("v").desc(), F.col("k").asc()], "pos").collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.pos, r.v, r.k) for r in got) == [(i + 1, v, k) for i, (v, k) in enumerate(expect)]


def test_latest_per_key_with_a_hot_key(spark):
    rows = [("hot", i, i % 3) for i in range(3000)] + [("cold", 1, 1), ("cold", 1, 1)]
    df = spark.createDataFrame(rows, "key string, t int, x int").repartition(8)
    got = {r.key: (r.t, r.x) for r in latest_per_key(df, ["key"], ["t", "x"]).collect()}
    assert got == {"hot": (2999, 2), "cold": (1, 1)}
