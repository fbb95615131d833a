"""Jobs over landed leaderboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators import pages as pg
from tallyrank.operators.ordering import pin
from tallyrank.sources.tables import board_pages, scan_pages, table_path


def all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page, those of `board_pages` and those of `landed_pages`."""
    return board_pages(spark, tables_dir).unionByName(scan_pages(spark, table_path(tables_dir, "landed_pages")))


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected page URLs of each landed snapshot."""
    return pg.page_manifest(board_pages(spark, tables_dir))


def audit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per expected page and whether its snapshot may load."""
    return pg.audit_pages(board_pages(spark, tables_dir))


def extract_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ranking-table row of the good pages as cell texts."""
    return pg.extract_table_rows(board_pages(spark, tables_dir))


def cells_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ranking rows mapped to named text columns."""
    return pg.cells_to_columns(pg.extract_table_rows(board_pages(spark, tables_dir)))


def restore_protected_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nicknames with masked e-mail addresses repaired."""
    return pg.restore_protected_names(pg.extract_table_rows(board_pages(spark, tables_dir)))


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running board positions of each loaded snapshot's rows."""
    latest = pin(pg.latest_pages(board_pages(spark, tables_dir)))
    loaded = pg.extract_table_rows(latest).join(pg.page_problems(latest), "fecha_proceso", "left_anti")
    return pg.number_rows(loaded).select("fecha_proceso", "page_no", "row_no", "position")


def ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages to raw snapshot rows for every snapshot that passes the
    audit."""
    return pg.ingest_pages(board_pages(spark, tables_dir))


def failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page that keeps its snapshot from loading, failed first
    pages included, so that no day disappears silently."""
    return pg.page_problems(all_pages(spark, tables_dir))
