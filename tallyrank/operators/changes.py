"""Change detection: keep only snapshot rows whose counter state is new.

A state is (nickname, points, kills, assists, deaths). A row is new when no
row of the history has the same state; changes in time, damage, wins or hits
alone do not count, and a return to an older state is not new. Plain
equality is used, so a row with a NULL in its state never matches and is
always kept.

Comparisons are anti-joins on the whole state, so a nickname that many rows share
spreads over all tasks. A history that is bucketed by state stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.schemas import STATE_KEYS


def latest_batch(raw: DataFrame, date: str = "fecha_proceso") -> DataFrame:
    """Rows of the greatest snapshot date in the whole table; older dates
    appended later are excluded."""
    newest = raw.select(F.max(date)).scalar()
    return raw.where(F.col(date) == newest)


def new_states(batch: DataFrame, history: DataFrame, keys=STATE_KEYS) -> DataFrame:
    """Batch rows whose state appears nowhere in `history`. Rows of the batch
    never exclude each other: a row repeated n times gives n rows."""
    return batch.join(history.select(*keys), list(keys), "left_anti").select(*batch.columns)


def first_seen_states(typed: DataFrame, keys=STATE_KEYS, date: str = "fecha_proceso") -> DataFrame:
    """Rows on the first date their state appears; all rows of that date are
    kept, repeats included. Equals running `new_states` once per date in date
    order from an empty history."""
    firsts = typed.groupBy(*keys).agg(F.min(date).alias("_first"))
    seen_earlier = [typed[k] == firsts[k] for k in keys] + [typed[date] > firsts["_first"]]
    return typed.join(firsts, seen_earlier, "left_anti")


def catch_up_states(typed: DataFrame, history: DataFrame, keys=STATE_KEYS, date: str = "fecha_proceso") -> DataFrame:
    """Curate many snapshot dates at once against an existing history.

    A row is kept unless its state occurs in `history` or on an earlier date
    of `typed`; rows of one date never exclude each other. Equals curating
    each date in order, appending as it goes.
    """
    return new_states(first_seen_states(typed, keys, date), history, keys)
