"""Data-quality reports over raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.schemas import RAW_COLUMNS


def rerun_duplicates(raw: DataFrame) -> DataFrame:
    """Raw lines equal in all 14 columns that occur more than once, with the
    number of copies (left by reruns and interrupted runs)."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*RAW_COLUMNS, F.col("copies").cast("long"))
    )


def nickname_collisions(raw: DataFrame) -> DataFrame:
    """Nicknames worn by several board lines (distinct positions) on one
    snapshot date; exact repeats of one line count once."""
    lines = raw.select("fecha_proceso", "cs_nick", "position").distinct()
    return (
        lines.groupBy("fecha_proceso", "cs_nick")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
        .select("fecha_proceso", "cs_nick", F.col("lines").cast("long"))
    )
