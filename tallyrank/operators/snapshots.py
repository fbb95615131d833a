"""Operators over the curated change log (one row per player and day on
which a new counter state appeared).

The log is keyed by the nickname alone, compared exactly. One nickname can
carry several rows on one date (accounts sharing a name, or reloads); the
ranking jobs see one row per nickname and date: the one with the smallest
board position.

Selection of "the row with the greatest date / smallest position" is written
as `groupBy(...).agg(min(struct(...)))`: the partial aggregate collapses a hot
nickname map-side, so a name held by a large share of all rows never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.calendar import month_start, period, previous_months, snapshot_day
from tallyrank.functions.numeric import round_ratio, total_minutes, whole_hours
from tallyrank.schemas import CURATED_COLUMNS


def pick_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row whose `order` tuple is smallest.

    Ties on `order` are broken by the carried columns (in their order, NULL
    first), so the choice is deterministic. Returns `keys` + `carry`.
    """
    carry = [c for c in (carry or df.columns) if c not in keys]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def dedupe_player_day(
    curated: DataFrame, key: str = "nickname", date: str = "fecha_proceso", order: str = "position"
) -> DataFrame:
    """One row per (nickname, date): the one with the smallest position.

    Exact repeats collapse to one; other rows of that name and date (another
    account with the same name) are dropped.
    """
    cols = curated.columns
    return pick_rows(curated, [key, date], [F.col(order)]).select(*cols)


def latest_rows(curated: DataFrame, key: str = "nickname", date: str = "fecha_proceso") -> DataFrame:
    """Every row at each nickname's greatest date; rows sharing that date all
    survive. The dates come from an aggregate, so a very common nickname is
    reduced before the shuffle and its history never meets in one task."""
    newest = curated.groupBy(key).agg(F.max(date).alias(date))
    return curated.join(newest, [key, date], "left_semi").select(*curated.columns)


def period_ends(curated: DataFrame, key: str = "nickname", date: str = "fecha_proceso") -> DataFrame:
    """Last recorded date of each nickname in each month (yyyymm)."""
    return (
        curated.groupBy(F.col(key), period(date).alias("periodo"))
        .agg(F.max(date).alias(date))
        .select(key, "periodo", date)
    )


def upto_snapshot(curated: DataFrame, run_date, date: str = "fecha_proceso") -> DataFrame:
    """Rows up to the snapshot a run on `run_date` sees, so that past runs
    can be replayed."""
    return curated.where(F.col(date) <= F.lit(snapshot_day(run_date)))


def filter_current_month(curated: DataFrame, run_date, date: str = "fecha_proceso") -> DataFrame:
    """Rows from the first day of the snapshot's month to the snapshot date."""
    snap = snapshot_day(run_date)
    return curated.where(F.col(date).between(F.lit(month_start(snap)), F.lit(snap)))


def eligible_players(
    curated: DataFrame, run_date, min_hours: int = 5, key: str = "nickname"
) -> DataFrame:
    """Nicknames with any current-month row of at least `min_hours` whole
    hours (24 * days + hours; minutes do not count)."""
    return (
        filter_current_month(curated, run_date)
        .where(whole_hours() >= F.lit(min_hours))
        .select(F.col(key).alias("nombre_jugador"))
        .distinct()
    )


def keep_eligible_rows(curated: DataFrame, run_date, min_hours: int = 5, key: str = "nickname") -> DataFrame:
    """Every row up to the snapshot of the eligible players, whatever their
    own hours or month."""
    eligible = eligible_players(curated, run_date, min_hours, key)
    return upto_snapshot(curated, run_date).join(
        eligible, F.col(key) == eligible["nombre_jugador"], "left_semi"
    )


def current_month_players(
    curated: DataFrame, run_date, min_hours: int = 5, key: str = "nickname", with_days: bool = False, months: int = 0
) -> DataFrame:
    """One row per eligible player: their newest row (greatest date, then
    smallest position) of the snapshot's month.

    A player counts with one row per day, the one with the smallest position,
    and is eligible if one of these reached `min_hours`. With `with_days`, also
    the number of days with rows (`n_days`) and of those whose row passed minute
    30 (`n_round_up`). With `months`, also `month_ends`: the player's last row
    in each of that many calendar months before, newest first, months without
    rows left out.

    The rows are read once. Those of a past month collapse to its last one
    before they are shuffled, those of this month to one per day.
    """
    snap = snapshot_day(run_date)
    past = previous_months(run_date, months)
    carry = [c for c in curated.columns if c not in (key, "fecha_proceso")]
    rows = curated.where(F.col("fecha_proceso").between(F.lit(min([*past, snap // 100]) * 100 + 1), F.lit(snap)))
    current = F.col("fecha_proceso") >= month_start(snap)
    newest_first = F.struct((-F.col("fecha_proceso")).alias("_o0"), *[F.col(c) for c in [*carry, "fecha_proceso"]])
    kept = rows.groupBy(key, F.when(current, F.col("fecha_proceso")).otherwise(period("fecha_proceso")).alias("_span"))
    kept = kept.agg(F.min(newest_first).alias("_row")).select(key, "_span", "_row.*")

    reached = F.max(F.when(current, (whole_hours() >= F.lit(min_hours)).cast("int"))).alias("_eligible")
    aggs = {"_row": F.min(F.when(current, newest_first))}
    extra = []
    if with_days:
        aggs["n_days"] = F.count_if(current)
        aggs["n_round_up"] = F.count_if(current & (F.col("minutes_played") > 30))
        extra = ["n_days", "n_round_up"]
    if months:
        ends = [F.min(F.when(F.col("_span") == month, newest_first)) for month in past]
        aggs["month_ends"] = F.array_compact(F.array(*ends))
        extra.append("month_ends")
    players = kept.groupBy(key).agg(reached, *[agg.alias(name) for name, agg in aggs.items()])
    return players.where(F.col("_eligible") == 1).select(key, *[F.col(f"_row.{c}").alias(c) for c in [*carry, "fecha_proceso"]], *extra)


def month_end_rows(curated: DataFrame, key: str = "nickname", date: str = "fecha_proceso") -> DataFrame:
    """Per nickname and month, the row on its last date that month (smallest
    position among that date's rows), with `periodo`."""
    with_period = curated.withColumn("periodo", period(date))
    picked = pick_rows(
        with_period,
        [key, "periodo"],
        [-F.col(date), F.col("position")],
        carry=[c for c in curated.columns if c != key],
    )
    return picked


def month_end_metrics(curated: DataFrame) -> DataFrame:
    """Month-end kda, damage per second, accuracy and headshot ratio of every
    nickname in every month; NULLs stay NULL."""
    m = month_end_rows(curated)
    return m.select(
        "nickname",
        "periodo",
        "fecha_proceso",
        "kda",
        round_ratio("dmg_done", total_minutes() * 60).alias("dps"),
        "shot_acc_ratio",
        "headshot_acc_ratio",
    )


STATE_COUNTERS = ["points", "games_won", "kills", "assists", "deaths", "headshots", "hits", "shots", "dmg_done"]


def state_increments(curated: DataFrame) -> DataFrame:
    """How much each counter and the play time grew since the nickname's
    previous recorded date in the same calendar month; on the first date of
    a month the increment is the value itself."""
    daily = dedupe_player_day(curated).withColumn("minutes", total_minutes()).withColumn(
        "periodo", period("fecha_proceso")
    )
    w = Window.partitionBy("nickname", "periodo").orderBy("fecha_proceso")
    out = [F.col("nickname"), F.col("fecha_proceso")]
    for c in STATE_COUNTERS + ["minutes"]:
        prev = F.lag(c).over(w)
        out.append((F.col(c) - F.coalesce(prev, F.lit(0))).cast("long").alias(f"d_{c}"))
    return daily.select(*out)


def counter_resets(curated: DataFrame) -> DataFrame:
    """Dates on which a nickname's kills, assists, deaths, shots or total
    minutes fell below their value on its previous recorded date.

    `same_month` is false for a monthly reset and true for an anomaly such as
    two accounts sharing a name. Points are not used; they may fall.
    """
    daily = dedupe_player_day(curated).withColumn("minutes", total_minutes())
    w = Window.partitionBy("nickname").orderBy("fecha_proceso")
    watched = ["kills", "assists", "deaths", "shots", "minutes"]
    lagged = daily.select(
        "nickname",
        "fecha_proceso",
        F.lag("fecha_proceso").over(w).alias("previous_fecha"),
        *[F.col(c) for c in watched],
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in watched],
    )
    fell = None
    for c in watched:
        cond = F.col(c) < F.col(f"_p_{c}")
        fell = cond if fell is None else (fell | cond)
    return lagged.where(F.col("previous_fecha").isNotNull() & fell).select(
        "nickname",
        "fecha_proceso",
        "previous_fecha",
        (period("fecha_proceso") == period("previous_fecha")).alias("same_month"),
    )


def monthly_active_players(curated: DataFrame) -> DataFrame:
    """Distinct nicknames, rows (repeats included) and snapshot days per month.

    Written as two aggregation levels so that the distinct counts are exact
    and each level combines map-side."""
    per_name = curated.groupBy(period("fecha_proceso").alias("periodo"), "nickname").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    players = per_name.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("players"), F.sum("_rows").alias("state_rows")
    )
    days = (
        curated.select(period("fecha_proceso").alias("periodo"), "fecha_proceso")
        .distinct()
        .groupBy("periodo")
        .agg(F.count(F.lit(1)).alias("snapshot_days"))
    )
    return players.join(days, "periodo").select(
        "periodo",
        F.col("players").cast("long"),
        F.col("state_rows").cast("long"),
        F.col("snapshot_days").cast("long"),
    )


def approx_monthly_active_players(curated: DataFrame, precision: int = 17) -> DataFrame:
    """Estimated distinct nicknames per month, from one sketch of 2^precision
    registers for each month; at 17 the error stays well below 2%."""
    months = curated.select(period("fecha_proceso").alias("periodo"), "nickname")
    return months.groupBy("periodo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nickname", F.lit(precision))).alias("approx_players")
    )
