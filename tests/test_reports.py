"""Reports checked against rows worked out by hand or in plain Python."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyrank.functions.numeric import skill_score, total_minutes
from tallyrank.operators import coverage, standings
from tallyrank.operators.ordering import number_in_order
from tallyrank.operators.snapshots import current_month_players
from tallyrank.plans import reports
from tallyrank.schemas import PAGES_SCHEMA, RAW_SCHEMA
from tallyrank.sources.tables import player_states

RANKED = "nombre_jugador string, position long, calificacion double, " + ", ".join(f"{name} double" for name in standings.METRICS)


def ranked(name, position, score=1.0, values=(None,) * 6):
    return (name, position, score, *values)


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("a"), F.hash("id").alias("b"))
    found = number_in_order(rows, ["a", "b"], "place").orderBy("place").collect()
    assert [row.place for row in found] == list(range(5000))
    assert [(row.a, row.b) for row in found] == sorted((row.a, row.b) for row in found)


def test_teams_pick_in_turn_and_back(spark):
    rows = [ranked(f"p{i:02}", i) for i in range(1, 11)] + [ranked("a", 11), ranked("b", 11), ranked("none", 13, None)]
    found = {row.nombre_jugador: (row.team, row.draft_round) for row in standings.tournament_teams(spark.createDataFrame(rows, RANKED)).collect()}
    teams = [1, 2, 2, 1, 1, 2, 2, 1, 1, 2]
    want = {f"p{i + 1:02}": (team, i // 2 + 1) for i, team in enumerate(teams)}
    assert found == want | {"a": (None, None), "b": (None, None)}


def test_too_few_players_for_a_team(spark):
    rows = spark.createDataFrame([ranked("a", 1), ranked("b", 2)], RANKED)
    assert {(row.team, row.draft_round) for row in standings.tournament_teams(rows).collect()} == {(None, None)}
    assert standings.tournament_teams(rows.limit(0)).collect() == []


def test_skill_profile(spark):
    rows = [
        ranked("a", 1, values=(1.0, 5.0, None, 2.0, 0.0, 3.0)),
        ranked("b", 2, values=(2.0, 5.0, 1.0, 1.0, 0.0, 3.0)),
        ranked("c", 3, values=(2.0, 5.0, 4.0, 0.0, 0.0, 3.0)),
        ranked("d", 4, values=(3.0, 6.0, None, None, 0.0, 2.0)),
        ranked("e", 5, None),
    ]
    found = {row[0]: tuple(row[1:]) for row in standings.skill_profile(spark.createDataFrame(rows, RANKED)).collect()}
    third = 100 * 2 / 3
    assert found["a"] == (0.0, 0.0, None, pytest.approx(third), 0.0, 25.0, "dps", "efectividad_disparos")
    assert found["b"] == (25.0, 0.0, 0.0, pytest.approx(third / 2), 0.0, 25.0, "dps", "efectividad_headshots")
    assert found["c"] == (25.0, 0.0, 50.0, 0.0, 0.0, 25.0, "kda", "efectividad_headshots")
    assert found["d"] == (75.0, 75.0, None, None, 0.0, 0.0, "efectividad_disparos", "puntos_por_minuto")
    assert found["e"] == (None,) * 8


def test_playtime_bias(spark, sf001):
    curated = player_states(spark, sf001)
    dates = ["2025-03-01", "2025-04-21", "2031-01-01"]
    found = {str(row.run_date): row for row in standings.playtime_bias(curated, dates).collect()}
    for date in dates[:2]:
        players = current_month_players(curated, date).select("points", total_minutes().alias("minutes"), skill_score().alias("score"))
        ranks = pd.DataFrame(players.where("score is not null").collect(), columns=players.columns).astype(float).rank()
        assert found[date].players == len(ranks) > 10
        assert found[date].points_vs_time == pytest.approx(ranks["points"].corr(ranks["minutes"]))
        assert found[date].score_vs_time == pytest.approx(ranks["score"].corr(ranks["minutes"]))
    assert tuple(found["2031-01-01"])[1:] == (0, None, None)


def line(date, nick, counters, position="1"):
    return {"fecha_proceso": date, "cs_nick": nick, "position": position} | dict.fromkeys(coverage.COUNTERS, counters)


def test_renamed_players(spark):
    rows = [
        line("20250401", "old", "7"), line("20250401", "old", "7"), line("20250403", "new", "7"),
        # Two vanished names share their counters; one name stays.
        line("20250401", "x", "0"), line("20250401", "y", "0"), line("20250403", "z", "0"),
        line("20250401", "same", "5"), line("20250403", "same", "5"),
        # Counters start again in May.
        line("20250501", "other", "5"),
    ]
    found = coverage.renamed_players(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [tuple(row) for row in found.collect()] == [("20250403", "old", "new")]


def test_daily_board_volume(spark):
    raw = spark.createDataFrame([line("20250401", "a", "1"), line("20250401", "a", "1"), line("20250401", "", "1", "2")], RAW_SCHEMA)
    failed = {"fecha_proceso": "20250402", "page_no": 1, "status": 503, "fetch_id": 1, "url": "u", "html": ""}
    kinds = {field.name: field.dataType.typeName() for field in PAGES_SCHEMA.fields}
    page = {name: str(failed[name]) if kinds[name] == "string" else failed[name] for name in failed if name in kinds}
    pages = spark.createDataFrame([page], PAGES_SCHEMA)
    found = coverage.daily_board_volume(coverage.with_landed(raw, pages), pages)
    assert sorted(tuple(row) for row in found.collect()) == [("20250401", 2, 2, None, None), ("20250402", 0, 0, None, 0)]
