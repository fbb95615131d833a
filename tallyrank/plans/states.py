"""Jobs over the curated change log as a whole: scans, per-row metrics,
per-player histories and monthly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators import metrics, snapshots
from tallyrank.plans.board import _run_date
from tallyrank.sources.tables import board_snapshots, player_states


def scan_player_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated change log under its declared 19-column schema."""
    return player_states(spark, tables_dir)


def dedupe_player_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player and date, as the ranking jobs see it."""
    return snapshots.dedupe_player_day(player_states(spark, tables_dir))


def latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's full row(s) at their newest date."""
    return snapshots.latest_rows(player_states(spark, tables_dir))


def period_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last recorded date of each player in each month."""
    return snapshots.period_ends(player_states(spark, tables_dir))


def filter_current_month(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The rows of the snapshot's month, up to the snapshot date."""
    ps = player_states(spark, tables_dir)
    return snapshots.filter_current_month(ps, _run_date(ps, run_date))


def eligible_players(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Players active enough this month to be ranked."""
    ps = player_states(spark, tables_dir)
    return snapshots.eligible_players(ps, _run_date(ps, run_date))


def keep_eligible_rows(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Every row up to the snapshot of the eligible players."""
    ps = player_states(spark, tables_dir)
    return snapshots.keep_eligible_rows(ps, _run_date(ps, run_date))


def add_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play time of each row as hours, minutes and seconds."""
    return metrics.add_elapsed(player_states(spark, tables_dir))


def add_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-normalised rates of each row."""
    return metrics.add_rates(player_states(spark, tables_dir))


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear skill score of each row."""
    return metrics.weighted_score(player_states(spark, tables_dir))


def state_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and date, each counter's growth since the previous date
    that month."""
    return snapshots.state_increments(player_states(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a player's cumulative counters went down."""
    return snapshots.counter_resets(player_states(spark, tables_dir))


def month_end_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end metrics of every player in every month."""
    return snapshots.month_end_metrics(player_states(spark, tables_dir))


def monthly_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct players, rows and snapshot days per month."""
    return snapshots.monthly_active_players(player_states(spark, tables_dir))


def approx_monthly_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per month, exact for small months."""
    return snapshots.approx_monthly_active_players(player_states(spark, tables_dir))


def player_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last snapshot date of every nickname in the curated and raw tables."""
    raw = board_snapshots(spark, tables_dir).select(F.col("cs_nick").alias("nickname"), F.col("fecha_proceso").try_cast("int"))
    seen = player_states(spark, tables_dir).select("nickname", "fecha_proceso").unionByName(raw)
    return seen.groupBy("nickname").agg(F.min("fecha_proceso").alias("first_fecha"), F.max("fecha_proceso").alias("last_fecha"))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a player's consecutive recorded dates, and how many of them have no row of any player."""
    dates = player_states(spark, tables_dir).select("nickname", "fecha_proceso").distinct()
    day = F.to_date(F.col("fecha_proceso").cast("string"), "yyyyMMdd")
    recorded = dates.select("fecha_proceso").distinct()
    numbered = recorded.withColumn("recorded_days", F.row_number().over(Window.orderBy("fecha_proceso")))
    own = Window.partitionBy("nickname").orderBy("fecha_proceso")
    gaps = (
        dates.join(numbered, "fecha_proceso")
        .withColumn("previous_fecha", F.lag("fecha_proceso").over(own))
        .withColumn("between", F.col("recorded_days") - F.lag("recorded_days").over(own) - 1)
        .withColumn("gap_days", F.datediff(day, F.to_date(F.col("previous_fecha").cast("string"), "yyyyMMdd")).cast("long"))
    )
    return gaps.where("previous_fecha is not null").select(
        "nickname", "fecha_proceso", "previous_fecha", "gap_days", (F.col("gap_days") - 1 - F.col("between")).cast("long").alias("unrecorded_days")
    )
