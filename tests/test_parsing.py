"""Edge tables of the text parsers, in both modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.operators import cleaning
from tallyrank.schemas import RAW_COLUMNS, RAW_SCHEMA

DURATIONS = [
    # text, default, compat
    ("2 días, 3 horas y 15 minutos", (2, 3, 15), (2, 3, 15)),
    ("1 día y 1 hora", (1, 1, 0), (1, 1, 0)),
    ("12 días y 5 minutos", (12, 0, 5), (12, 0, 5)),
    ("11 horas y 1 minuto", (0, 11, 1), (0, 11, 1)),
    ("3 días", (3, 0, 0), (3, 0, 0)),
    ("7 horas", (0, 7, 0), (0, 7, 0)),
    ("5 minutos", (0, 0, 5), (0, 0, 5)),
    ("", (0, 0, 0), (0, 0, 0)),
    ("123 días y 4 horas", (123, 4, 0), (12, 4, 0)),
    ("12 minutos y 30 segundos", (0, 0, 12), (0, 0, 30)),
    ("2 horas, 5 minutos y 10 segundos", (0, 2, 5), (0, 5, 10)),
    (None, (None, None, None), (None, None, None)),
]


@pytest.mark.parametrize("compat", [False, True])
def test_durations(spark, compat):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    parts = (text.parse_duration_compat if compat else text.parse_duration)("t")
    got = {r[0]: tuple(r[1:]) for r in df.select("t", *parts).collect()}
    for t, default, old in DURATIONS:
        assert got[t] == (old if compat else default), t


COUNTERS = [
    ("1.234.567", 1234567), ("-12", -12), ("abc", 0), ("", 0), (None, None), ("  42", 42), ("7 m", 7),
]


def test_counters(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTERS], "t string")
    got = dict(df.select("t", text.parse_counter("t")).collect())
    assert got == dict(COUNTERS)


def test_wins_keep_separator_in_compat(spark):
    df = spark.createDataFrame([("1.234",), ("87",)], "t string")
    assert [r[0] for r in df.select(text.parse_counter_compat("t")).collect()] == [1, 87]
    assert [r[0] for r in df.select(text.parse_counter("t")).collect()] == [1234, 87]


def test_percent(spark):
    df = spark.createDataFrame([("23,45%",), ("0,00%",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(text.parse_percent("t")).collect()] == [23.45, 0.0, 0.0, None]


def test_masked_names(spark):
    df = spark.createDataFrame(
        [("422302206c21",), ("10d3a15068",), ("42",), (None,)], "h string"
    )
    got = [r[0] for r in df.select(text.decode_protected("h")).collect()]
    assert got == ["a@b.c", "Ã±@x", "", None]


def test_restored_name_puts_payload_first(spark):
    df = spark.createDataFrame(
        [(" x_[email\u00a0protected]_pro ", "422302206c21"), ("\tPlain Name\u00a0", None)], "c string, h string"
    )
    got = [r[0] for r in df.select(text.restore_nickname("c", "h")).collect()]
    assert got == ["a@b.cx__pro", "Plain Name"]


def test_strip_matches_python_whitespace(spark):
    samples = [" a b\u3000", "\x1c x \x85", "\u200bkeep\u200b", "\u00a0 \u2007", "\u202fmid dle\u2028"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(text.strip_outer_ws("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_validate_flags_each_bad_text(spark):
    good = ["1", "ana", "12.345", "3", "1.000", "0", "5", "2", "30", "100", "23,45%", "1.234", "1 día, 2 horas y 1 minuto", "20250421"]
    bad = ["x1", "ana", "12345", "3", "1.000", "0", "5", "2", "30", "100", "23.45%", "1.234", "2 hora", "20250230"]
    df = spark.createDataFrame([tuple(good), tuple(bad)], RAW_SCHEMA)
    got = sorted((r.check, r.column_name) for r in cleaning.validate_snapshots(df).collect())
    assert got == sorted([
        ("bad_position", "position"), ("bad_counter", "points"), ("bad_percent", "accuaracy"),
        ("bad_duration", "time_played"), ("bad_date", "fecha_proceso"),
    ])


def test_typed_snapshots_keep_nulls(spark):
    row = tuple([None] * len(RAW_COLUMNS))
    typed = cleaning.typed_snapshots(spark.createDataFrame([row], RAW_SCHEMA)).first()
    assert all(v is None for v in typed)


def test_exact_half_rounding(spark):
    from tallyrank.functions.numeric import round_ratio

    df = spark.createDataFrame([(23, 40), (-23, 40), (1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [0.58, -0.58, 0.13, None, None]
    assert df.select(F.round(F.lit(0.125), 2)).first()[0] == 0.13
