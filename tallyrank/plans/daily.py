"""Landed pages to a freshly published board: the daily job, catch-up after an
outage, and the continuous run.

All take the same steps, for one snapshot or for all that landed:

1. parse the pages once and report what keeps a snapshot from loading; a later
   good run clears the report;
2. replace each loaded date in the raw table and in the CSV archive;
3. curate from the earliest of these dates on, in the change log that all share;
4. publish the serving table as one complete new version.

Every write replaces whole dates or adds a complete version. So a job that runs
twice, or again after a stop anywhere, leaves the tables as after one run, and
each job carries on from what another left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.calendar import snapshot_day
from tallyrank.operators import pages as pg
from tallyrank.operators import ranking
from tallyrank.operators.ordering import pin
from tallyrank.schemas import RAW_SCHEMA, SERVING_SCHEMA
from tallyrank.sources import storage
from tallyrank.sources.change_log import ChangeLog


@dataclass(frozen=True)
class BoardTables:
    """Where the jobs' tables live (folders on a shared file system)."""

    raw: str
    curated: str
    serving: str
    archive: str
    reports: str


def land_snapshots(pages: DataFrame, tables: BoardTables, withdraw: bool = False) -> list[str]:
    """Bring every snapshot of `pages` that loads into the raw table and the
    archive, report the faults of the others, and return the dates that changed.

    With `withdraw`, a snapshot that had loaded before and fails now leaves the
    raw table; its archive file stays, as the record of what had loaded.
    """
    spark = pages.sparkSession
    latest = pin(pg.latest_pages(pages))
    touched = [row[0] for row in latest.select("fecha_proceso").distinct().collect()]
    if not touched:
        return []
    storage.replace_dates(pin(pg.page_problems(latest)), tables.reports, touched)
    lines = pin(pg.ingest_pages(latest))
    loaded = [row[0] for row in lines.select("fecha_proceso").distinct().collect()]
    failed = [date for date in set(touched) - set(loaded) if withdraw and storage.is_archived(spark, tables.archive, date)]
    if loaded or failed:
        storage.replace_dates(lines, tables.raw, loaded + failed)
    if loaded:
        storage.archive_csv(lines, tables.archive)
    return loaded + failed


def uncurated_dates(spark: SparkSession, tables: BoardTables, log: ChangeLog) -> list[str]:
    """Dates of the raw table that never went through the change log."""
    known = {str(date) for date in log.dates()}
    stored = [name.partition("=")[2] for name in storage.list_dirs(spark, tables.raw) if name.startswith("fecha_proceso=")]
    return sorted(set(stored) - known)


def curate_and_publish(spark: SparkSession, tables: BoardTables, dates: list[str], run_date, publisher: storage.Publisher) -> DataFrame:
    """Curate the raw table from the earliest of `dates` on, and return the board published then."""
    log = ChangeLog(spark, tables.curated)
    if dates:
        log.curate(storage.read_partitioned(spark, tables.raw, RAW_SCHEMA), int(min(dates)))
    publisher.publish(ranking.serving_table(log.rows(), run_date))
    return storage.read_published(spark, tables.serving, SERVING_SCHEMA)


def run_daily(spark: SparkSession, pages: DataFrame, tables: BoardTables, run_date) -> DataFrame:
    """Run the daily job for `run_date` and return the published board.

    If the snapshot of the day before doesn't load, nothing but the report is
    written, and the answer is the board over the history so far.
    """
    snapshot = str(snapshot_day(run_date))
    loaded = land_snapshots(pages.where(F.col("fecha_proceso") == snapshot), tables)
    if not loaded:
        return ranking.serving_table(ChangeLog(spark, tables.curated).rows(), run_date)
    return curate_and_publish(spark, tables, loaded, run_date, storage.Publisher(tables.serving))


def run_catch_up(spark: SparkSession, pages: DataFrame, tables: BoardTables, run_date) -> DataFrame:
    """Bring all of `pages` through every table and return the published board.

    Raw dates that were never curated are made up for. A date that fails is
    withheld and reported, and holds up no other.
    """
    loaded = land_snapshots(pages, tables)
    waiting = uncurated_dates(spark, tables, ChangeLog(spark, tables.curated))
    return curate_and_publish(spark, tables, loaded + waiting, run_date, storage.Publisher(tables.serving))
