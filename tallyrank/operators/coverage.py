"""Reports on the raw table together with the pages landed since: how complete
each snapshot is, and which players changed their name between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators import pages as pg
from tallyrank.operators.ordering import pin
from tallyrank.schemas import RAW_COLUMNS

#: What a board line says about its player, apart from the name.
COUNTERS = [name for name in RAW_COLUMNS if name not in ("position", "cs_nick", "fecha_proceso")]


def with_landed(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """The raw table once every snapshot that loads from `pages` has replaced its date."""
    lines, dates = pg.load_snapshots(pages)
    return raw.join(dates, "fecha_proceso", "left_anti").unionByName(lines)


def daily_board_volume(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Per date of either table: distinct positions and nicknames in the raw
    table, and how many pages were expected and good.

    `pages_expected` is NULL if no fetch tells the number of pages, `pages_ok`
    if no page of the date was ever fetched.
    """
    lines = raw.groupBy("fecha_proceso").agg(F.count_distinct("position").alias("lines"), F.count_distinct("cs_nick").alias("nicknames"))
    audited = pg.audit_pages(pages).groupBy("fecha_proceso").agg(
        F.count("*").alias("pages_expected"), F.count_if(F.col("verdict") == "ok").alias("pages_ok")
    )
    fetched = pages.select("fecha_proceso").distinct().join(audited, "fecha_proceso", "left")
    fetched = fetched.withColumn("pages_ok", F.coalesce("pages_ok", F.lit(0).cast("long")))
    return lines.join(fetched, "fecha_proceso", "full").select(
        "fecha_proceso",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("lines", "nicknames")],
        "pages_expected",
        "pages_ok",
    )


def renamed_players(raw: DataFrame) -> DataFrame:
    """Old and new nickname of players whose line kept all its counters from
    one snapshot to the next of the same month.

    Counters that several vanished or several new nicknames share link nobody.
    """
    lines = pin(raw.select("fecha_proceso", "cs_nick", *COUNTERS).distinct())
    names = lines.select("fecha_proceso", "cs_nick").distinct()
    month = Window.partitionBy(F.substring("fecha_proceso", 1, 6)).orderBy("fecha_proceso")
    dates = lines.select("fecha_proceso").distinct()
    dates = dates.withColumn("later", F.lead("fecha_proceso").over(month)).withColumn("earlier", F.lag("fecha_proceso").over(month))

    def missing_on(other: str) -> DataFrame:
        """Lines whose nickname is not on the board of the date `other`."""
        there = names.select(F.col("fecha_proceso").alias(other), "cs_nick")
        return lines.join(dates, "fecha_proceso").where(F.col(other).isNotNull()).join(there, [other, "cs_nick"], "left_anti")

    gone = missing_on("later").select(F.col("later").alias("date"), *COUNTERS, F.col("cs_nick").alias("old_nick"), F.lit(None).cast("string").alias("new_nick"))
    new = missing_on("earlier").select(F.col("fecha_proceso").alias("date"), *COUNTERS, F.lit(None).cast("string").alias("old_nick"), F.col("cs_nick").alias("new_nick"))
    same = gone.unionByName(new).groupBy("date", *COUNTERS).agg(
        F.count("old_nick").alias("old"), F.count("new_nick").alias("new"), F.max("old_nick").alias("old_nick"), F.max("new_nick").alias("new_nick")
    )
    return same.where("old = 1 and new = 1").select(F.col("date").alias("fecha_proceso"), "old_nick", "new_nick").distinct()
