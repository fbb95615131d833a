"""Board jobs over the curated change log: each reads the tables in
`tables_dir` and returns a lazy DataFrame.

`run_date` defaults to the day after the newest curated snapshot, so a job
ranks the board as of the latest data unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.calendar import as_date
from tallyrank.operators import ranking as rk
from tallyrank.sources.tables import player_board, player_states


def newest_run_date(curated: DataFrame) -> dt.date:
    """The run date whose snapshot is the newest curated date."""
    newest = curated.agg(F.max("fecha_proceso")).first()[0]
    if newest is None:
        raise ValueError("the curated table is empty")
    d = dt.datetime.strptime(str(newest), "%Y%m%d").date()
    return d + dt.timedelta(days=1)


def _run_date(curated: DataFrame, run_date) -> dt.date:
    return newest_run_date(curated) if run_date is None else as_date(run_date)


def current_ranking(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Rank this month's active players by the weighted skill score of their
    newest curated row."""
    ps = player_states(spark, tables_dir)
    return rk.current_ranking(ps, _run_date(ps, run_date))


def monthly_history(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Month-end kda, dps, accuracy and headshot ratio of each active player
    in up to three earlier recorded months."""
    ps = player_states(spark, tables_dir)
    return rk.monthly_history(ps, _run_date(ps, run_date))


def average_hours(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Mean hours gained per recorded day this month for each active player."""
    ps = player_states(spark, tables_dir)
    return rk.average_hours(ps, _run_date(ps, run_date))


def serving_table(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The published 24-column board, ordered by position."""
    ps = player_states(spark, tables_dir)
    return rk.serving_table(ps, _run_date(ps, run_date))


def recency_slots(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Each active player's recorded history months numbered newest first."""
    ps = player_states(spark, tables_dir)
    return rk.recency_slots(ps, _run_date(ps, run_date))


def history_long(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Month-end metrics behind the history slots, before pivoting."""
    ps = player_states(spark, tables_dir)
    return rk.history_long(ps, _run_date(ps, run_date))


def hours_increments(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Per active player and day this month: rounded hours, previous whole
    hours and the increment."""
    ps = player_states(spark, tables_dir)
    return rk.hours_increments(ps, _run_date(ps, run_date))


def top_ranked(spark: SparkSession, tables_dir: str, run_date=None, places: int = 100) -> DataFrame:
    """The best 100 places of the current ranking, ties included."""
    ps = player_states(spark, tables_dir)
    return rk.top_ranked(ps, _run_date(ps, run_date), places)


def rank_movement(spark: SparkSession, tables_dir: str, run_date=None, days_back: int = 7) -> DataFrame:
    """Position change of each player over the last `days_back` days."""
    ps = player_states(spark, tables_dir)
    now = _run_date(ps, run_date)
    return rk.rank_movement(ps, now, now - dt.timedelta(days=days_back))


def ranking_replay(spark: SparkSession, tables_dir: str, first_run_date=None, last_run_date=None) -> DataFrame:
    """The monthly ranking as it stood on every run date, from the day after
    the first snapshot to the latest run date."""
    ps = player_states(spark, tables_dir)
    last = _run_date(ps, last_run_date)
    if first_run_date is None:
        oldest = ps.agg(F.min("fecha_proceso")).first()[0]
        first = dt.datetime.strptime(str(oldest), "%Y%m%d").date() + dt.timedelta(days=1)
    else:
        first = as_date(first_run_date)
    return rk.ranking_replay(ps, first, last)


def score_quantiles(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Approximate percentiles of the current ranking's unrounded score."""
    ps = player_states(spark, tables_dir)
    return rk.score_quantiles(ps, _run_date(ps, run_date))


def score_rank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player ever recorded ranked by the score of their newest row."""
    return rk.score_rank_all(player_states(spark, tables_dir))


def board_changes(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Who entered, left or moved between the published board and the one
    computed now."""
    ps = player_states(spark, tables_dir)
    new = rk.serving_table(ps, _run_date(ps, run_date))
    return rk.board_changes(new, player_board(spark, tables_dir))


def _month_probes(run_date: dt.date) -> list[dt.date]:
    """The run date and the month boundaries around it: the first of its
    month, the day before, and the last day of the month before that."""
    first = run_date.replace(day=1)
    prev_last = first - dt.timedelta(days=1)
    return [run_date, first, prev_last, prev_last.replace(day=1) - dt.timedelta(days=1)]


def history_month_range(spark: SparkSession, tables_dir: str, run_dates=None) -> DataFrame:
    """The history month range for several run dates, with row counts."""
    ps = player_states(spark, tables_dir)
    dates = run_dates or _month_probes(newest_run_date(ps))
    return rk.history_month_range(ps, dates)


def history_month_range_compat(spark: SparkSession, tables_dir: str, run_dates=None) -> DataFrame:
    """The first job version's overflowing history month range."""
    ps = player_states(spark, tables_dir)
    dates = run_dates or _month_probes(newest_run_date(ps))
    return rk.history_month_range(ps, dates, compat=True)


def register_views(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Register the ranking, history and hours results as SQL views named
    current_month, history and hjum; return each view's row count."""
    ps = player_states(spark, tables_dir)
    rd = _run_date(ps, run_date)
    return register_board_views(spark, ps, rd)


def register_board_views(spark: SparkSession, curated: DataFrame, run_date) -> DataFrame:
    rk.current_ranking(curated, run_date).createOrReplaceTempView("current_month")
    rk.monthly_history(curated, run_date).createOrReplaceTempView("history")
    rk.average_hours(curated, run_date).createOrReplaceTempView("hjum")
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}")
        for name in ("current_month", "history", "hjum")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
