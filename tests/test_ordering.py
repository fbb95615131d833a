"""The distributed rank and running offsets equal their plain definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyrank.operators.ordering import rank_desc, running_offsets


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_rank_equals_window_rank(spark, buckets):
    rng = random.Random(buckets)
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "b"])
        s = None if rng.random() < 0.05 else (rng.choice([1.5, 2.25, 7.0]) if rng.random() < 0.3 else rng.uniform(-5, 50))
        rows.append((i, g, s))
    df = spark.createDataFrame(rows, "id long, g string, s double")
    plain = df.withColumn("p", F.rank().over(Window.orderBy(F.col("s").desc_nulls_last())))
    got = rank_desc(df, "s", "p", buckets=buckets)
    assert sorted(got.select("id", "p").collect()) == sorted(plain.select("id", "p").collect())
    plain_g = df.withColumn("p", F.rank().over(Window.partitionBy("g").orderBy(F.col("s").desc_nulls_last())))
    got_g = rank_desc(df, "s", "p", by=["g"], buckets=buckets)
    assert sorted(got_g.select("id", "p").collect()) == sorted(plain_g.select("id", "p").collect())


def test_rank_of_all_nulls_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, s double")
    assert sorted(tuple(r) for r in rank_desc(df, "s", "p").select("id", "p").collect()) == [(1, 1), (2, 1)]
    assert rank_desc(df.limit(0), "s", "p").count() == 0


def test_running_offsets_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, o, rng.randint(0, 9)) for g in ("x", "y") for o in rng.sample(range(5000), 300)]
    df = spark.createDataFrame(rows, "g string, o int, w long")
    got = {(r.g, r.o): r.offset for r in running_offsets(df, ["g"], "o", "w", block=64).collect()}
    for g, o, _ in rows:
        assert got[(g, o)] == sum(w for gg, oo, w in rows if gg == g and oo < o)
