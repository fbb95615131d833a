"""Numeric column expressions: exact rounding of ratios, play time, rates.

Every metric of the board is a ratio of two integer counters. Rounding the
double quotient can land on the wrong side of an exact half, so ratios are
rounded in integer arithmetic: half away from zero, then scaled back once.
A zero divisor gives NULL, as does a NULL operand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places`, computed exactly for
    integer operands; NULL when den is 0 or either side is NULL."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10 ** places
    an, ad = F.abs(n), F.abs(d)
    # Whole part and remainder apart, in decimals wide enough for any counter:
    # (2 * scale * rest + |d|) div (2 * |d|) is the fraction rounded half up.
    wide = ad.cast("decimal(19,0)")
    divisor = F.when(d != 0, ad)
    rest = (an % divisor).cast("decimal(19,0)")
    fraction = F.call_function("div", rest * (2 * scale) + wide, F.when(d != 0, wide * 2))
    exact = F.call_function("div", an, divisor).cast("decimal(19,0)") * scale + fraction
    signed = F.when((n < 0) != (d < 0), -exact).otherwise(exact)
    return F.when((d == 0) | n.isNull() | d.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double half away from zero (Spark's ROUND, never banker's)."""
    return F.round(_col(c), places)


def whole_hours(days: str | Column = "days_played", hours: str | Column = "hours_played") -> Column:
    """H = 24 * days + hours; minutes do not count."""
    return _col(days) * 24 + _col(hours)


def total_minutes(
    days: str | Column = "days_played",
    hours: str | Column = "hours_played",
    minutes: str | Column = "minutes_played",
) -> Column:
    """M = 1440 * days + 60 * hours + minutes."""
    return _col(days) * 1440 + _col(hours) * 60 + _col(minutes)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Unrounded double quotient; NULL for a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def skill_score(
    shot_acc: str | Column = "shot_acc_ratio",
    headshot_acc: str | Column = "headshot_acc_ratio",
    kda: str | Column = "kda",
    dmg: str | Column = "dmg_done",
    points: str | Column = "points",
    kills: str | Column = "kills",
    minutes: Column | None = None,
    weights: tuple[float, float, float, float, float, float] = (0.5, 3.0, 10.0, 1.0, 0.5, 0.5),
    divisor: float = 10.0,
) -> Column:
    """Linear skill score, summed left to right in a fixed order:

    (0.5*accuracy + 3*headshot ratio + 10*kda + damage/(60M)
     + 0.5*points/M + 0.5*kills/M) / 10

    kda and the headshot ratio enter as stored (already rounded); the three
    time rates enter unrounded. NULL when any term is NULL or M is 0.
    """
    m = total_minutes() if minutes is None else minutes
    w_acc, w_hs, w_kda, w_dps, w_pts, w_kills = weights
    terms = [
        F.lit(w_acc) * _col(shot_acc),
        F.lit(w_hs) * _col(headshot_acc),
        F.lit(w_kda) * _col(kda),
        F.lit(w_dps) * ratio(_col(dmg), m * 60),
        F.try_divide(F.lit(w_pts) * _col(points).cast("double"), m.cast("double")),
        F.try_divide(F.lit(w_kills) * _col(kills).cast("double"), m.cast("double")),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / F.lit(divisor)
