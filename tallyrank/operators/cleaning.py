"""Raw snapshot text to typed counters.

Raw snapshots keep the site's text: `.` thousands separators, decimal-comma
percentages and Spanish durations. Parsing never fails a job: a text that
does not start with a number reads as 0, and NULL stays NULL.
`validate_snapshots` reports the lines that break the site's formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.functions.numeric import round_ratio
from tallyrank.schemas import CURATED_COLUMNS, RAW_COUNTERS


def parse_counters(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Integer counters of raw lines. With `compat`, wins keep their
    separators before the leading integer is read ('1.234' -> 1), as the
    first job version stored them."""
    cols = []
    for c in RAW_COUNTERS:
        if compat and c == "games_won":
            cols.append(text.parse_counter_compat(c).alias(c))
        else:
            cols.append(text.parse_counter(c).alias(c))
    counters = dict(zip(RAW_COUNTERS, cols))
    return raw.select(
        counters["position"],
        "cs_nick",
        *[counters[c] for c in RAW_COUNTERS if c != "position"],
        "fecha_proceso",
    )


def parse_percent(raw: DataFrame) -> DataFrame:
    """Decimal-comma accuracy on the 0-100 scale: '23,45%' -> 23.45."""
    return raw.select("cs_nick", "fecha_proceso", "accuaracy", text.parse_percent("accuaracy").alias("shot_acc_ratio"))


def parse_duration(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Days, hours and minutes of each distinct play-time text. Default:
    read by unit word. Compat: the first job version's fixed offsets."""
    distinct = raw.select("time_played").distinct()
    d, h, m = (text.parse_duration_compat if compat else text.parse_duration)("time_played")
    return distinct.select(
        "time_played", d.alias("days_played"), h.alias("hours_played"), m.alias("minutes_played")
    )


def ratio_columns(kills: Column, assists: Column, deaths: Column, hs: Column, shots: Column,
                  dmg: Column, hits: Column) -> list[Column]:
    return [
        round_ratio(kills + assists, deaths).alias("kda"),
        round_ratio(hs * 100, shots).alias("headshot_acc_ratio"),
        round_ratio(dmg, hits).alias("dmg_per_hit"),
    ]


def add_ratios(raw: DataFrame) -> DataFrame:
    """kda, headshots per shot (%) and damage per hit of raw lines."""
    p = {c: text.parse_counter(c) for c in ["kills", "assists", "deaths", "hs", "shots", "damage", "hits"]}
    return raw.select(
        "cs_nick",
        "fecha_proceso",
        *ratio_columns(p["kills"], p["assists"], p["deaths"], p["hs"], p["shots"], p["damage"], p["hits"]),
    )


def typed_snapshots(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Every raw line as the 19 typed curated columns, without change
    detection. With `compat`, wins and play time are read the way the first
    job version read them."""
    parsed = raw.select(
        F.col("cs_nick").alias("nickname"),
        *[
            (text.parse_counter_compat(c) if compat and c == "games_won" else text.parse_counter(c)).alias(c)
            for c in RAW_COUNTERS
        ],
        text.parse_percent("accuaracy").alias("shot_acc_ratio"),
        *[
            x.alias(n)
            for x, n in zip(
                (text.parse_duration_compat if compat else text.parse_duration)("time_played"),
                ["days_played", "hours_played", "minutes_played"],
            )
        ],
        F.col("fecha_proceso").try_cast("int").alias("fecha_proceso"),
    )
    return parsed.select(
        "position",
        "nickname",
        "points",
        "games_won",
        "kills",
        "assists",
        "deaths",
        F.col("hs").alias("headshots"),
        "hits",
        "shots",
        "shot_acc_ratio",
        F.col("damage").alias("dmg_done"),
        "days_played",
        "hours_played",
        "minutes_played",
        "fecha_proceso",
        *ratio_columns(
            F.col("kills"), F.col("assists"), F.col("deaths"), F.col("hs"), F.col("shots"),
            F.col("damage"), F.col("hits"),
        ),
    ).select(*CURATED_COLUMNS)


# Site formats of raw lines.
_POSITION = r"^\d+\z"
_COUNTER = r"^-?\d{1,3}(\.\d{3})*\z"
_PERCENT = r"^\d+,\d{2}%\z"


def _duration_pattern() -> str:
    def part(singular: str, plural: str) -> str:
        # Singular exactly when the amount is 1.
        return rf"(?:0*1 {singular}|(?!0*1 )\d+ {plural})"

    d, h, m = part("día", "días"), part("hora", "horas"), part("minuto", "minutos")
    forms = [d, h, m, f"{d} y {h}", f"{d} y {m}", f"{h} y {m}", f"{d}, {h} y {m}"]
    return r"^(?:\z|" + "|".join(f"(?:{f})" for f in forms) + r")\z"


_DURATION = _duration_pattern()
_COUNTER_COLUMNS = ["points", "games_won", "kills", "assists", "deaths", "hs", "hits", "shots", "damage"]


def validate_snapshots(raw: DataFrame) -> DataFrame:
    """One row per raw line and failed format check; lines passing every
    check give nothing. NULL fails every check of its column."""

    def fails(c: str, pattern: str) -> Column:
        return F.col(c).isNull() | ~F.col(c).rlike(pattern)

    checks = [(fails("position", _POSITION), "bad_position", "position")]
    checks += [(fails(c, _COUNTER), "bad_counter", c) for c in _COUNTER_COLUMNS]
    checks += [(fails("accuaracy", _PERCENT), "bad_percent", "accuaracy")]
    checks += [(fails("time_played", _DURATION), "bad_duration", "time_played")]
    bad_date = (
        F.col("fecha_proceso").isNull()
        | ~F.col("fecha_proceso").rlike(r"^\d{8}$")
        | F.call_function("try_to_date", F.col("fecha_proceso"), F.lit("yyyyMMdd")).isNull()
    )
    checks += [(bad_date, "bad_date", "fecha_proceso")]
    failed = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(name).alias("check"), F.lit(col).alias("column_name")))
                for cond, name, col in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select("*", F.explode(failed).alias("_f"))
        .select(*raw.columns, F.col("_f.check").alias("check"), F.col("_f.column_name").alias("column_name"))
    )
