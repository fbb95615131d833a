"""Jobs over raw snapshots: scans, parsing, curation and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators import changes, cleaning, quality
from tallyrank.sources import storage
from tallyrank.sources.tables import board_snapshots, player_states


def scan_raw_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw snapshot table under its declared 14 text columns."""
    return board_snapshots(spark, tables_dir)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest snapshot batch of the raw table."""
    return changes.latest_batch(board_snapshots(spark, tables_dir))


def parse_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locale-formatted integer counters of raw lines as numbers."""
    return cleaning.parse_counters(board_snapshots(spark, tables_dir))


def parse_counters_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters read as the first job version did (wins keep separators)."""
    return cleaning.parse_counters(board_snapshots(spark, tables_dir), compat=True)


def parse_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal-comma accuracy percentages as numbers."""
    return cleaning.parse_percent(board_snapshots(spark, tables_dir))


def parse_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish play-time texts split into days, hours and minutes."""
    return cleaning.parse_duration(board_snapshots(spark, tables_dir))


def parse_duration_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-time texts split at the first job version's fixed offsets."""
    return cleaning.parse_duration(board_snapshots(spark, tables_dir), compat=True)


def add_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kda, headshot ratio and damage per hit of raw lines."""
    return cleaning.add_ratios(board_snapshots(spark, tables_dir))


def typed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line as the 19 typed curated columns."""
    return cleaning.typed_snapshots(board_snapshots(spark, tables_dir))


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that break the site's formats, one row per failed check."""
    return cleaning.validate_snapshots(board_snapshots(spark, tables_dir))


def rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines loaded more than once."""
    return quality.rerun_duplicates(board_snapshots(spark, tables_dir))


def nickname_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nicknames worn by several board lines on one date."""
    return quality.nickname_collisions(board_snapshots(spark, tables_dir))


def curate_newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily curation step: the newest raw batch's rows whose counter
    state is not yet in the curated history."""
    batch = cleaning.typed_snapshots(changes.latest_batch(board_snapshots(spark, tables_dir)))
    return changes.new_states(batch, player_states(spark, tables_dir))


def first_seen_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log rebuilt from raw snapshots alone, in one pass."""
    return changes.first_seen_states(cleaning.typed_snapshots(board_snapshots(spark, tables_dir)))


def catch_up_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw date curated in date order against the existing history."""
    typed = cleaning.typed_snapshots(board_snapshots(spark, tables_dir))
    return changes.catch_up_states(typed, player_states(spark, tables_dir))


def archive_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw snapshots as '|'-separated CSV, one file per date,
    into a fresh folder under the shared folder, and read the archive back."""
    path = storage.new_run_dir(spark, "archive")
    storage.archive_csv(board_snapshots(spark, tables_dir), path)
    return storage.read_archive(spark, path)
