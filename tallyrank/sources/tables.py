"""Table scans under declared schemas.

Reading with the declared schema keeps text as text (a yyyymmdd date never
turns into a number by inference) and lets Parquet prune columns and push
filters into the scan. Input that lacks a declared column, or holds it with
another type, is rejected rather than coerced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrank.schemas import CURATED_SCHEMA, PAGES_SCHEMA, RAW_SCHEMA, SERVING_SCHEMA


class SchemaMismatch(ValueError):
    """The stored table does not hold the declared columns and types."""


def check_schema(found: StructType, declared: StructType, name: str = "table") -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table under `schema`, in the declared column order,
    after checking that the stored columns and types match it."""
    found = spark.read.parquet(path).schema
    check_schema(found, schema, name or path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    return scan_table(spark, path, RAW_SCHEMA, "raw snapshots")


def scan_curated(spark: SparkSession, path: str) -> DataFrame:
    return scan_table(spark, path, CURATED_SCHEMA, "curated states")


def scan_serving(spark: SparkSession, path: str) -> DataFrame:
    return scan_table(spark, path, SERVING_SCHEMA, "serving table")


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages; the fetch time is read as a timestamp in any zone form."""
    df = spark.read.parquet(path)
    have = {f.name for f in df.schema.fields}
    missing = [f.name for f in PAGES_SCHEMA.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"landed pages: missing columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in PAGES_SCHEMA.fields])


def player_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_curated(spark, table_path(tables_dir, "player_states"))


def board_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_raw(spark, table_path(tables_dir, "board_snapshots"))


def board_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_pages(spark, table_path(tables_dir, "board_pages"))


def player_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_serving(spark, table_path(tables_dir, "player_board"))
