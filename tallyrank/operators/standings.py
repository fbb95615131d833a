"""Reports on how ranked players compare with each other.

Each works on one row per ranked player. Places are found with the
distributed rank, so no report sorts the whole board in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.calendar import as_date
from tallyrank.functions.numeric import skill_score, total_minutes
from tallyrank.operators.ordering import number_in_order, pin, rank_desc
from tallyrank.operators.snapshots import current_month_players

#: The metrics of the skill score, as the ranking names them.
METRICS = ["efectividad_disparos", "efectividad_headshots", "kda", "dps", "puntos_por_minuto", "kills_por_minuto"]


def skill_profile(ranking: DataFrame) -> DataFrame:
    """Per player and metric, the percentage of ranked players with a lower
    value, and the player's strongest and weakest metric.

    Players without a value for a metric get NULL and don't count for it.
    Among equal percentages the first metric of `METRICS` is named.
    """
    # The rank counts greater values; negated, it counts lower ones.
    values = [F.struct(F.lit(i).alias("metric"), (-F.col(name)).alias("value")) for i, name in enumerate(METRICS)]
    each = pin(ranking.select("nombre_jugador", F.inline(F.array(*values))))
    counted = each.groupBy("metric").agg(F.count("value").alias("players"))
    percent = F.when(F.col("value").isNotNull(), F.lit(100.0) * (F.col("place") - 1) / F.col("players"))
    # One row for each metric.
    placed = rank_desc(each, "value", "place", by=["metric"]).join(F.broadcast(counted), "metric").withColumn("percent", percent)
    known = F.col("percent").isNotNull()
    names = F.array(*[F.lit(name) for name in METRICS])
    return (
        placed.groupBy("nombre_jugador")
        .agg(
            *[F.max(F.when(F.col("metric") == i, F.col("percent"))).alias(f"{name}_pct") for i, name in enumerate(METRICS)],
            F.max(F.when(known, F.struct("percent", (-F.col("metric")).alias("before")))).alias("best"),
            F.min(F.when(known, F.struct("percent", "metric"))).alias("worst"),
        )
        .select(
            "nombre_jugador",
            *[f"{name}_pct" for name in METRICS],
            F.get(names, -F.col("best.before")).alias("strongest"),
            F.get(names, F.col("worst.metric")).alias("weakest"),
        )
    )


def tournament_teams(ranking: DataFrame, team_size: int = 5) -> DataFrame:
    """Draft players with a score into teams of `team_size`, best first.

    Teams pick in turn, and the order of turns is reversed after every round,
    so that each team gets one player of every level. The players left over
    are reserves, without a team.
    """
    scored = ranking.where(F.col("calificacion").isNotNull()).select("nombre_jugador", "position")
    placed = number_in_order(scored, ["position", "nombre_jugador"], "place")
    teams = placed.count() // team_size
    drafted = F.col("place") < teams * team_size
    turns = F.lit(max(teams, 1))
    draft_round = F.floor(F.col("place") / turns) + 1
    turn = F.col("place") % turns
    team = F.when(draft_round % 2 == 1, turn + 1).otherwise(turns - turn)
    return placed.select(
        "nombre_jugador",
        "position",
        F.when(drafted, team).cast("long").alias("team"),
        F.when(drafted, draft_round).cast("int").alias("draft_round"),
    )


def _correlation(x: str, y: str) -> Column:
    """Linear correlation; NULL if either column has one value only."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def playtime_bias(curated: DataFrame, run_dates: Sequence) -> DataFrame:
    """Per run date, the rank correlation with play time of the site's points
    and of the skill score, over the players ranked for that date.

    Equal values share the mean of the ranks that they span.
    """
    boards = None
    for run_date in run_dates:
        players = current_month_players(curated, run_date).withColumn("score", skill_score()).where(F.col("score").isNotNull())
        measures = {"minutes": total_minutes(), "points": F.col("points"), "score": F.col("score")}
        values = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()]
        board = players.select(F.lit(as_date(run_date)).alias("run_date"), "nickname", F.inline(F.array(*values)))
        boards = board if boards is None else boards.unionByName(board)
    boards = pin(boards)
    group = ["run_date", "measure"]
    tied = boards.groupBy(*group, "value").agg(F.count("*").alias("tied"))
    ranks = rank_desc(boards, "value", "place", by=group).join(tied, [*group, "value"])
    rank = F.col("place") + (F.col("tied") - 1) / 2
    per_player = ranks.groupBy("run_date", "nickname").agg(
        *[F.max(F.when(F.col("measure") == name, rank)).alias(name) for name in ("minutes", "points", "score")]
    )
    found = per_player.groupBy("run_date").agg(
        F.count("*").alias("players"),
        _correlation("points", "minutes").alias("points_vs_time"),
        _correlation("score", "minutes").alias("score_vs_time"),
    )
    dates = curated.sparkSession.range(1).select(F.explode(F.array(*[F.lit(as_date(d)) for d in run_dates])).alias("run_date"))
    return dates.join(found, "run_date", "left").select(
        "run_date", F.coalesce("players", F.lit(0)).cast("long").alias("players"), "points_vs_time", "score_vs_time"
    )
