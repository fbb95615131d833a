"""Reports over the curated change log, the raw snapshots and the landed pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators import coverage, standings
from tallyrank.operators.ordering import pin
from tallyrank.operators.pages import latest_pages
from tallyrank.plans.board import current_ranking
from tallyrank.plans.landing import all_pages
from tallyrank.sources.tables import board_snapshots, player_states


def skill_profile(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Where each ranked player stands on every metric of the skill score."""
    return standings.skill_profile(current_ranking(spark, tables_dir, run_date))


def tournament_teams(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The ranked players in teams of five with evenly spread skill."""
    return standings.tournament_teams(current_ranking(spark, tables_dir, run_date))


def playtime_bias(spark: SparkSession, tables_dir: str, run_dates: Sequence) -> DataFrame:
    """How strongly points and the skill score follow play time, per run date."""
    return standings.playtime_bias(player_states(spark, tables_dir), run_dates)


def daily_board_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board lines, nicknames and pages of every snapshot date."""
    # Pinned, so that loading and auditing share one parse.
    pages = pin(latest_pages(all_pages(spark, tables_dir)))
    return coverage.daily_board_volume(coverage.with_landed(board_snapshots(spark, tables_dir), pages), pages)


def renamed_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new nickname of players who renamed themselves."""
    return coverage.renamed_players(coverage.with_landed(board_snapshots(spark, tables_dir), all_pages(spark, tables_dir)))
