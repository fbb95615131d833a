"""Plan shape at scale: no Python outside the page tokenizer, no cartesian
product, no window over all players in one partition, filters pushed into
the scans."""

from __future__ import annotations

import pytest

from tallyrank.plans import board, raw, states


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [board.current_ranking, board.serving_table, board.ranking_replay, board.score_rank_all,
     raw.first_seen_states, raw.catch_up_curation, raw.curate_newest_batch, states.state_increments],
)
def test_no_python_no_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_ranking_reads_only_the_current_month(spark, sf0001):
    from tallyrank.operators.snapshots import current_month_players
    from tallyrank.sources.tables import player_states

    df = current_month_players(player_states(spark, sf0001), "2025-04-21")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(fecha_proceso,20250401)" in formatted


def test_player_windows_are_partitioned(spark, sf0001):
    for job in (board.hours_increments, states.state_increments, states.counter_resets, board.recency_slots):
        text = plan_text(job(spark, sf0001))
        assert "SinglePartition" not in text, job.__name__
