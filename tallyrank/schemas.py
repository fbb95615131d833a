"""Declared schemas of the leaderboard tables.

The column names are the pipeline's data contract: raw snapshots keep the
site's columns as text, the curated change log holds typed counters, and the
serving table is the published 24-column board.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw snapshot columns, in the order the site prints them, then the date.
# "accuaracy" is the historical spelling of the accuracy column.
RAW_COLUMNS = [
    "position", "cs_nick", "points", "games_won", "kills", "assists", "deaths",
    "hs", "hits", "shots", "accuaracy", "damage", "time_played", "fecha_proceso",
]
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Integer counters of a raw snapshot line.
RAW_COUNTERS = [
    "position", "points", "games_won", "kills", "assists", "deaths",
    "hs", "hits", "shots", "damage",
]

CURATED_SCHEMA = StructType([
    StructField("position", LongType(), True),
    StructField("nickname", StringType(), True),
    StructField("points", LongType(), True),
    StructField("games_won", LongType(), True),
    StructField("kills", LongType(), True),
    StructField("assists", LongType(), True),
    StructField("deaths", LongType(), True),
    StructField("kda", DoubleType(), True),
    StructField("headshots", LongType(), True),
    StructField("hits", LongType(), True),
    StructField("shots", LongType(), True),
    StructField("shot_acc_ratio", DoubleType(), True),
    StructField("headshot_acc_ratio", DoubleType(), True),
    StructField("dmg_done", LongType(), True),
    StructField("dmg_per_hit", DoubleType(), True),
    StructField("days_played", LongType(), True),
    StructField("hours_played", LongType(), True),
    StructField("minutes_played", LongType(), True),
    StructField("fecha_proceso", IntegerType(), True),
])
CURATED_COLUMNS = CURATED_SCHEMA.fieldNames()

# The counter state that decides whether a snapshot row is new.
STATE_KEYS = ["nickname", "points", "kills", "assists", "deaths"]

RANKING_SCHEMA = StructType([
    StructField("position", LongType(), True),
    StructField("nombre_jugador", StringType(), True),
    StructField("partidas_ganadas_por_hora", DoubleType(), True),
    StructField("puntos_por_minuto", DoubleType(), True),
    StructField("kills_por_minuto", DoubleType(), True),
    StructField("kda", DoubleType(), True),
    StructField("dps", DoubleType(), True),
    StructField("efectividad_disparos", DoubleType(), True),
    StructField("efectividad_headshots", DoubleType(), True),
    StructField("calificacion", DoubleType(), True),
    StructField("fecha_actualizacion", IntegerType(), True),
])
RANKING_COLUMNS = RANKING_SCHEMA.fieldNames()

# Month-end history slots, newest first; the headshot slots carry no
# underscore before the digit in the published layout.
HISTORY_COLUMNS = [
    "kda_mes_1", "kda_mes_2", "kda_mes_3",
    "dps_mes_1", "dps_mes_2", "dps_mes_3",
    "efectividad_disparos_mes_1", "efectividad_disparos_mes_2", "efectividad_disparos_mes_3",
    "efectividad_headshots_mes1", "efectividad_headshots_mes2", "efectividad_headshots_mes3",
]

SERVING_SCHEMA = StructType(
    RANKING_SCHEMA.fields
    + [StructField("avg_horas_jugadas_ult_mes", DoubleType(), True)]
    + [StructField(c, DoubleType(), True) for c in HISTORY_COLUMNS]
)
SERVING_COLUMNS = SERVING_SCHEMA.fieldNames()

PAGES_SCHEMA = StructType([
    StructField("fetch_id", LongType(), True),
    StructField("fecha_proceso", StringType(), True),
    StructField("page_no", IntegerType(), True),
    StructField("url", StringType(), True),
    StructField("status", IntegerType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("html", StringType(), True),
])

# What parsing puts in place of a page's HTML.
BOARD_PAGE_FIELDS = [
    StructField("n_pages", IntegerType(), True),
    StructField("has_table", BooleanType(), True),
    StructField("table_rows", ArrayType(StructType([
        StructField("cells", ArrayType(StringType(), True), True),
        StructField("protected_hex", StringType(), True),
    ]), True), True),
]

# The ranking table's class attribute, compared exactly.
RANKING_TABLE_CLASS = "ipsTable ipsTable_responsive ipsTable_zebra"
