"""Cases that only show with large values, large groups or an interrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tallyrank.functions.numeric import round_ratio
from tallyrank.operators import ranking, snapshots
from tallyrank.schemas import CURATED_SCHEMA


def test_ratio_of_huge_counters(spark):
    rows = [(999_999_999_999_999_999, 1), (999_999_999_999_999_999, 7), (-5, 1000), (1, 0), (None, 3), (1005, 1000)]
    found = [r[0] for r in spark.createDataFrame(rows, "n long, d long").select(round_ratio("n", "d")).collect()]
    assert found == [999_999_999_999_999_999.0, 142857142857142857.0, -0.01, None, None, 1.01]


def test_estimates_for_small_and_large_months(spark):
    players = spark.range(30_000).select(F.concat(F.lit("p"), "id").alias("nickname"), F.when(F.col("id") < 49, 20250101).otherwise(20250201).alias("fecha_proceso"))
    found = dict(snapshots.approx_monthly_active_players(players).collect())
    small, large = (found[k] for k in sorted(found))
    assert small == 49 and abs(large - 29_951) < 0.02 * 29_951


@pytest.mark.parametrize("job", [ranking.history_long, ranking.recency_slots])
def test_a_shared_name_is_reduced_before_it_moves(spark, job):
    """Every shuffle of the history slots takes in aggregated rows, never all rows of a nickname."""
    # Made-up rows: 6 hours played; only name and date matter.
    rows = [(1, "Player", 1, 0, 1, 0, 0, None, 0, 0, 0, 0.0, None, 0, None, 0, 6, 0, date) for date in (20250110, 20250301, 20250302, 20250410)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    found = job(spark.createDataFrame(rows, CURATED_SCHEMA), "2025-04-21")
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = plan.split("Exchange ")[1:]
    assert shuffles and all("Aggregate" in below for below in shuffles)
    assert sorted((row.slot, row.fecha_proceso) for row in found.collect()) == [(1, 20250302), (2, 20250110)]


def test_newest_rows_of_a_shared_name(spark):
    rows = [("a", 1, 5), ("a", 2, 6), ("a", 2, 7), ("b", 1, 8)]
    df = spark.createDataFrame(rows, "nickname string, fecha_proceso int, position int")
    assert sorted(snapshots.latest_rows(df).select("position").collect()) == [(6,), (7,), (8,)]
