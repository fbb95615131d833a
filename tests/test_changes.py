"""Change detection: which snapshot rows carry a new counter state."""

from __future__ import annotations

from tallyrank.operators import changes
from tallyrank.schemas import CURATED_SCHEMA


def row(nick, points, fecha, dmg=0, kills=1):
    # Made-up counters; only the state columns and the date matter here.
    return (1, nick, points, 0, kills, 0, 0, None, 0, 0, 0, 0.0, None, dmg, None, 0, 0, 0, fecha)


def test_return_to_old_state_and_damage_only_change(spark):
    typed = spark.createDataFrame(
        [row("a", 1, 1), row("a", 2, 2), row("a", 1, 3), row("a", 2, 4, dmg=50), row("b", 5, 1), row("b", 5, 1),
         row(None, 1, 1), row(None, 1, 2)],
        CURATED_SCHEMA,
    )
    got = sorted((r.nickname or "", r.points, r.fecha_proceso) for r in changes.first_seen_states(typed).collect())
    assert got == [("", 1, 1), ("", 1, 2), ("a", 1, 1), ("a", 2, 2), ("b", 5, 1), ("b", 5, 1)]


def test_one_pass_equals_daily_runs(spark):
    rows = [row(f"p{i % 7}", (i * 13) % 5, 1 + i % 6, kills=i % 3) for i in range(200)]
    typed = spark.createDataFrame(rows, CURATED_SCHEMA)
    history = spark.createDataFrame([], CURATED_SCHEMA)
    for day in range(1, 7):
        batch = typed.where(f"fecha_proceso = {day}")
        history = history.unionByName(changes.new_states(batch, history))
    assert sorted(history.collect()) == sorted(changes.first_seen_states(typed).collect())


def test_catch_up_ignores_states_already_curated(spark):
    curated = spark.createDataFrame([row("a", 1, 1)], CURATED_SCHEMA)
    typed = spark.createDataFrame([row("a", 1, 5), row("a", 2, 5), row("a", 2, 6)], CURATED_SCHEMA)
    got = sorted((r.points, r.fecha_proceso) for r in changes.catch_up_states(typed, curated).collect())
    assert got == [(2, 5)]


def test_newest_batch_only(spark):
    from tallyrank.schemas import RAW_SCHEMA

    raw = spark.createDataFrame(
        [tuple(["1"] * 13 + ["20250429"]), tuple(["1"] * 13 + ["20250420"])], RAW_SCHEMA
    )
    assert [r.fecha_proceso for r in changes.latest_batch(raw).collect()] == ["20250429"]
