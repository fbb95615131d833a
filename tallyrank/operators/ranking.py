"""The monthly board: ranking, hours measure, month-end history, serving
table, and the reports built on them.

A player (nickname, compared exactly) is ranked in a month when any of
their rows that month up to the snapshot has at least five whole hours. The
ranking reads each ranked player's newest row; history reads their
month-end rows of the three calendar months before; the hours measure reads
their one-row-per-day history of the current month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.calendar import as_date, day_int, month_start, period, previous_months, yyyymm
from tallyrank.functions.numeric import round_half_up, round_ratio, skill_score, total_minutes, whole_hours
from tallyrank.operators.metrics import hours_rounded, rate_columns
from tallyrank.operators.ordering import pin, rank_desc
from tallyrank.operators.snapshots import (
    current_month_players,
    dedupe_player_day,
    eligible_players,
    filter_current_month,
    month_end_rows,
    period_ends,
    pick_rows,
)
from tallyrank.schemas import HISTORY_COLUMNS, RANKING_COLUMNS, SERVING_COLUMNS

# (published column, metric, slot) of the history pivot, in published order.
HISTORY_SLOTS = [
    (name, metric, k)
    for metric, prefix in [
        ("kda", "kda_mes_"),
        ("dps", "dps_mes_"),
        ("efectividad_disparos", "efectividad_disparos_mes_"),
        ("efectividad_headshots", "efectividad_headshots_mes"),
    ]
    for k in (1, 2, 3)
    for name in [f"{prefix}{k}"]
]
assert [n for n, _, _ in HISTORY_SLOTS] == HISTORY_COLUMNS


def score_rows(rows: DataFrame, key: str = "nickname", extra: tuple[str | Column, ...] = ()) -> DataFrame:
    """Rates, kda, unrounded score `_s` and display columns of curated rows."""
    return rows.select(
        *extra,
        F.col(key).alias("nombre_jugador"),
        *rate_columns()[:3],
        F.col("kda"),
        *rate_columns()[3:],
        skill_score().alias("_s"),
        F.col("fecha_proceso"),
    )


def rank_board(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Position by the unrounded score (ties share, NULL last), the 3-place
    score, and `fecha_actualizacion` = newest date among the board's rows.

    The scored rows (one per player) are pinned first, so the rank's several
    passes over them read them once.
    """
    scored = pin(scored)
    ranked = rank_desc(scored, "_s", "position", by=by)
    if by:
        fresh = scored.groupBy(*by).agg(F.max("fecha_proceso").alias("fecha_actualizacion"))
        ranked = ranked.join(fresh, list(by))
    else:
        ranked = ranked.withColumn(
            "fecha_actualizacion", scored.select(F.max("fecha_proceso")).scalar()
        )
    return ranked.withColumn("calificacion", round_half_up("_s", 3)).withColumn(
        "fecha_actualizacion", F.col("fecha_actualizacion").cast("int")
    )


def current_ranking(curated: DataFrame, run_date, min_hours: int = 5) -> DataFrame:
    """This month's eligible players ranked by the weighted skill score of
    their newest row (11 columns)."""
    players = current_month_players(curated, run_date, min_hours)
    return rank_board(score_rows(players)).select(*RANKING_COLUMNS)


def top_ranked(curated: DataFrame, run_date, places: int = 100) -> DataFrame:
    """The best `places` positions of the current ranking, ties at the
    boundary included, ordered by position then player."""
    return (
        current_ranking(curated, run_date)
        .where(F.col("position") <= places)
        .orderBy("position", "nombre_jugador")
    )


def average_hours(curated: DataFrame, run_date, min_hours: int = 5) -> DataFrame:
    """Mean hours gained per recorded day this month for each eligible player.

    Each day's gain is (whole hours, plus one past minute 30) minus the
    previous day's whole hours, 0 before the first. The gains telescope, so
    the mean is (newest whole hours + days past minute 30) / days, computed
    exactly from one aggregate per player.
    """
    players = current_month_players(curated, run_date, min_hours, with_days=True)
    return players.select(
        F.col("nickname").alias("nombre_jugador"),
        round_ratio(whole_hours() + F.col("n_round_up"), F.col("n_days")).alias("avg_horas_jugadas_ult_mes"),
    )


def hours_increments(curated: DataFrame, run_date, min_hours: int = 5) -> DataFrame:
    """Per eligible player and date this month: hours rounded past minute
    30, the previous date's whole hours (0 first) and the increment."""
    eligible = eligible_players(curated, run_date, min_hours)
    daily = dedupe_player_day(filter_current_month(curated, run_date)).join(
        eligible, F.col("nickname") == eligible["nombre_jugador"], "left_semi"
    )
    w = Window.partitionBy("nickname").orderBy("fecha_proceso")
    prev = F.coalesce(F.lag(whole_hours()).over(w), F.lit(0)).cast("long")
    return daily.select(
        F.col("nickname").alias("nombre_jugador"),
        "fecha_proceso",
        hours_rounded().alias("hours_rounded"),
        prev.alias("previous_hours"),
    ).withColumn("increment", (F.col("hours_rounded") - F.col("previous_hours")).cast("long"))


def recency_slots(curated: DataFrame, run_date, min_hours: int = 5, months: int = 3) -> DataFrame:
    """Each eligible player's recorded history months numbered newest first.

    Slots count months with rows, not calendar months. A player with no such
    month gets one row with slot 0.
    """
    ends = period_ends(_past_rows(curated, run_date, months))
    return _slots(eligible_players(curated, run_date, min_hours), ends).select("nombre_jugador", "periodo", "fecha_proceso", "slot")


def _past_rows(curated: DataFrame, run_date, months: int) -> DataFrame:
    past = previous_months(run_date, months)
    return curated.where(F.col("fecha_proceso").between(F.lit(past[-1] * 100 + 1), F.lit(past[0] * 100 + 31)))


def _slots(eligible: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Each eligible player's rows of `month_ends`, one per month, numbered newest first.

    Months are reduced to their ends before players are matched, so a nickname
    that very many rows share brings a few rows to its task, not all of them.
    """
    newest_first = Window.partitionBy("nombre_jugador").orderBy(F.col("periodo").desc())
    slot = F.when(F.col("periodo").isNull(), 0).otherwise(F.row_number().over(newest_first))
    found = eligible.join(month_ends, eligible["nombre_jugador"] == month_ends["nickname"], "left")
    return found.withColumn("slot", slot.cast("int"))


def history_long(curated: DataFrame, run_date, min_hours: int = 5, months: int = 3) -> DataFrame:
    """Month-end metrics behind each filled history slot; NULLs stay NULL."""
    ends = month_end_rows(_past_rows(curated, run_date, months))
    return (
        _slots(eligible_players(curated, run_date, min_hours), ends)
        .where(F.col("slot") >= 1)
        .select(
            "nombre_jugador",
            "slot",
            "periodo",
            "fecha_proceso",
            "kda",
            round_ratio("dmg_done", total_minutes() * 60).alias("dps"),
            F.col("shot_acc_ratio").alias("efectividad_disparos"),
            F.col("headshot_acc_ratio").alias("efectividad_headshots"),
        )
    )


def _history_columns(months: int = 3) -> list[Column]:
    """The 12 slot columns of players with `month_ends`; a NULL value or an
    empty slot is 0.0."""
    values = {
        "kda": lambda row: row["kda"],
        "dps": lambda row: round_ratio(row["dmg_done"], total_minutes(row["days_played"], row["hours_played"], row["minutes_played"]) * 60),
        "efectividad_disparos": lambda row: row["shot_acc_ratio"],
        "efectividad_headshots": lambda row: row["headshot_acc_ratio"],
    }
    return [F.coalesce(values[metric](F.get("month_ends", k - 1)), F.lit(0.0)).alias(name) for name, metric, k in HISTORY_SLOTS]


def monthly_history(curated: DataFrame, run_date, min_hours: int = 5, months: int = 3) -> DataFrame:
    """Month-end metrics of each eligible player's earlier recorded months as
    12 slot columns, newest month first."""
    players = current_month_players(curated, run_date, min_hours, months=months)
    return players.select(F.col("nickname").alias("nombre_jugador"), *_history_columns())


def serving_table(curated: DataFrame, run_date, min_hours: int = 5, months: int = 3) -> DataFrame:
    """The published 24-column board: ranking, hours measure, then the 12
    history slots, ordered by position (NULL last) then player.

    All of it comes from one aggregate of the change log."""
    players = current_month_players(curated, run_date, min_hours, with_days=True, months=months)
    hours = round_ratio(whole_hours() + F.col("n_round_up"), F.col("n_days")).alias("avg_horas_jugadas_ult_mes")
    board = rank_board(score_rows(players, extra=(hours, *_history_columns())))
    return board.select(*SERVING_COLUMNS).orderBy(F.col("position").asc_nulls_last(), "nombre_jugador")


def score_rank_all(curated: DataFrame) -> DataFrame:
    """Every nickname ranked by the unrounded score of its newest row, with
    no eligibility or month filter."""
    newest = pick_rows(curated, ["nickname"], [-F.col("fecha_proceso"), F.col("position")])
    scored = newest.select("nickname", "fecha_proceso", skill_score().alias("score"))
    return rank_desc(scored, "score", "position").select("position", "nickname", "fecha_proceso", "score")


def rank_movement(curated: DataFrame, run_date_now, run_date_before) -> DataFrame:
    """Position change of each player between two runs of the ranking;
    positive when the player climbed."""
    now = current_ranking(curated, run_date_now).select("nombre_jugador", F.col("position").alias("position_now"))
    before = current_ranking(curated, run_date_before).select(
        "nombre_jugador", F.col("position").alias("position_before")
    )
    return now.join(before, "nombre_jugador", "full_outer").select(
        "nombre_jugador",
        "position_now",
        "position_before",
        (F.col("position_before") - F.col("position_now")).cast("long").alias("change"),
    )


def score_quantiles(
    curated: DataFrame,
    run_date,
    quantiles=(0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of the current ranking's unrounded score; each
    is a score of the population within 1/accuracy of the target rank."""
    players = current_month_players(curated, run_date)
    scores = players.select(skill_score().alias("s")).where(F.col("s").isNotNull())
    qs = [float(q) for q in quantiles]
    agg = scores.agg(
        F.percentile_approx("s", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("count_scored")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))),
        "count_scored",
    ).select(
        F.col("col.q").alias("q"), F.col("col.v").alias("score"), F.col("count_scored").cast("long")
    )


def board_changes(new_board: DataFrame, old_board: DataFrame) -> DataFrame:
    """Who entered, left or moved between the published board and a freshly
    computed one. A name held by several old rows counts at its smallest
    position."""
    old = old_board.groupBy("nombre_jugador").agg(F.min("position").alias("old_position"))
    new = new_board.select("nombre_jugador", F.col("position").alias("new_position"))
    joined = old.withColumn("_o", F.lit(True)).join(
        new.withColumn("_n", F.lit(True)), "nombre_jugador", "full_outer"
    )
    status = (
        F.when(F.col("_n").isNull(), F.lit("left"))
        .when(F.col("_o").isNull(), F.lit("entered"))
        .when(~F.col("old_position").eqNullSafe(F.col("new_position")), F.lit("moved"))
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("nombre_jugador", "status", F.col("old_position").cast("long"), F.col("new_position").cast("long"))
    )


def ranking_replay(curated: DataFrame, first_run_date, last_run_date, min_hours: int = 5) -> DataFrame:
    """The monthly ranking as it stood on every run date in a range.

    Each one-row-per-day row of a player is valid for the snapshot days from
    its own date (or the day the player became eligible that month, if
    later) up to the day before their next row that month, or the month's
    end. Expanding rows over those days gives exactly one row per run date
    and eligible player, which are then ranked per run date.
    """
    first_snap = as_date(first_run_date) - dt.timedelta(days=1)
    last_snap = as_date(last_run_date) - dt.timedelta(days=1)
    rows = curated.where(
        F.col("fecha_proceso").between(F.lit(month_start(day_int(first_snap))), F.lit(day_int(last_snap)))
    )
    daily = dedupe_player_day(rows).withColumn("periodo", period("fecha_proceso"))
    day = F.to_date(F.col("fecha_proceso").cast("string"), "yyyyMMdd")
    w = Window.partitionBy("nickname", "periodo").orderBy("fecha_proceso")
    whole = Window.partitionBy("nickname", "periodo")
    eligible_from = F.min(F.when(whole_hours() >= min_hours, day)).over(whole)
    nxt = F.lead(day).over(w)
    month_last = F.last_day(day)
    spans = daily.select(
        "*",
        day.alias("_day"),
        eligible_from.alias("_elig"),
        F.coalesce(F.date_sub(nxt, 1), month_last).alias("_until"),
    )
    start = F.greatest(F.col("_day"), F.col("_elig"), F.lit(first_snap))
    end = F.least(F.col("_until"), F.lit(last_snap))
    valid = spans.where(F.col("_elig").isNotNull() & (start <= end)).withColumn(
        "_snap", F.explode(F.sequence(start, end))
    )
    scored = score_rows(valid.withColumn("run_date", F.date_add(F.col("_snap"), 1)), extra=("run_date",))
    return rank_board(scored, by=("run_date",)).select("run_date", *RANKING_COLUMNS)


def history_month_range(curated: DataFrame, run_dates, compat: bool = False) -> DataFrame:
    """Per run date: the history month range and how many curated rows fall
    in it. Default: the three calendar months before the snapshot's month.
    Compat: the first job version's overflowing month subtraction, anchored
    on the run date."""
    from tallyrank.functions.calendar import history_range, history_range_compat

    spark = curated.sparkSession
    dates = spark.createDataFrame([(as_date(d),) for d in run_dates], "run_date date")
    first, last = (history_range_compat if compat else history_range)(F.col("run_date"))
    ranges = dates.select("run_date", first.alias("first_month"), last.alias("last_month"))
    months = ranges.select(
        "run_date",
        F.explode(
            F.sequence(
                F.to_date(F.concat(F.col("first_month").cast("string"), F.lit("01")), "yyyyMMdd"),
                F.to_date(F.concat(F.col("last_month").cast("string"), F.lit("01")), "yyyyMMdd"),
                F.expr("interval 1 month"),
            )
        ).alias("_m"),
    ).select("run_date", yyyymm(F.col("_m")).alias("periodo"))
    per_month = curated.groupBy(period("fecha_proceso").alias("periodo")).agg(F.count(F.lit(1)).alias("_n"))
    counts = months.join(per_month, "periodo", "left").groupBy("run_date").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count")
    )
    return ranges.join(counts, "run_date", "left").select(
        "run_date", "first_month", "last_month", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


__all__ = [
    "average_hours",
    "board_changes",
    "current_ranking",
    "history_long",
    "history_month_range",
    "hours_increments",
    "monthly_history",
    "rank_movement",
    "ranking_replay",
    "recency_slots",
    "score_quantiles",
    "score_rank_all",
    "serving_table",
    "top_ranked",
]
