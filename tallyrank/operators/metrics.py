"""Time-normalised metrics and the weighted skill score of curated rows.

With d, h, m the stored play time: H = 24d + h (whole hours) and
M = 1440d + 60h + m (total minutes). Rates divide a counter by M; a zero
divisor gives NULL. Displayed rates are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.numeric import round_half_up, round_ratio, skill_score, total_minutes, whole_hours


def elapsed_columns() -> list[Column]:
    h = whole_hours()
    return [
        h.cast("long").alias("whole_hours"),
        (h.cast("double") + F.col("minutes_played").cast("double") / F.lit(60.0)).alias("hours_fraction"),
        total_minutes().cast("long").alias("total_minutes"),
        (total_minutes() * 60).cast("long").alias("total_seconds"),
        hours_rounded().alias("hours_rounded"),
    ]


def hours_rounded() -> Column:
    """Whole hours plus one when the minutes pass 30 (exactly 30 does not)."""
    return (whole_hours() + (F.col("minutes_played") > 30).cast("long")).cast("long")


def add_elapsed(curated: DataFrame) -> DataFrame:
    """Play time as whole hours, fractional hours, minutes, seconds and hours
    rounded past minute 30."""
    return curated.select("position", "nickname", "fecha_proceso", *elapsed_columns())


def rate_columns() -> list[Column]:
    """Displayed rates of a curated row, each rounded to 2 places."""
    m = total_minutes()
    return [
        round_ratio(F.col("games_won") * 60, m).alias("partidas_ganadas_por_hora"),
        round_ratio("points", m).alias("puntos_por_minuto"),
        round_ratio("kills", m).alias("kills_por_minuto"),
        round_ratio("dmg_done", m * 60).alias("dps"),
        round_half_up("shot_acc_ratio", 2).alias("efectividad_disparos"),
        round_half_up("headshot_acc_ratio", 2).alias("efectividad_headshots"),
    ]


def add_rates(curated: DataFrame) -> DataFrame:
    """Wins per hour, points and kills per minute, damage per second and the
    two rounded accuracies of each row."""
    return curated.select("position", "nickname", "fecha_proceso", *rate_columns())


def score_column() -> Column:
    return skill_score()


def weighted_score(curated: DataFrame) -> DataFrame:
    """The unrounded linear skill score of each row and its 3-place display."""
    return curated.select(
        "position",
        "nickname",
        "fecha_proceso",
        score_column().alias("score"),
    ).withColumn("calificacion", round_half_up("score", 3))
