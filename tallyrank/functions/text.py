"""Column expressions that read the site's locale-formatted texts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. They follow one leniency rule: a text that does not start
with a number reads as 0, and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around a cell: the ASCII blanks,
# every Unicode space separator (NBSP included), and the information
# separators U+001C..U+001F and NEL, as Python's str.strip() treats them.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"

_LEADING_INT = r"^\s*([+-]?\d+)"
_LEADING_DEC = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, NBSP included."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def leading_long(c: str | Column) -> Column:
    """Optional sign and digits after leading spaces as BIGINT, else 0."""
    c = _col(c)
    digits = F.regexp_extract(c, _LEADING_INT, 1)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))
    )


def leading_double(c: str | Column) -> Column:
    """Leading decimal number (with '.' as the point) as DOUBLE, else 0.0."""
    c = _col(c)
    num = F.regexp_extract(c, _LEADING_DEC, 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(num.try_cast("double"), F.lit(0.0))
    )


def parse_counter(c: str | Column) -> Column:
    """'1.234.567' -> 1234567: drop every '.' thousands separator, then read
    the leading integer."""
    return leading_long(F.replace(_col(c), F.lit("."), F.lit("")))


def parse_counter_compat(c: str | Column) -> Column:
    """Leading integer with the separators kept, so '1.234' reads as 1."""
    return leading_long(c)


def parse_percent(c: str | Column) -> Column:
    """'23,45%' -> 23.45 on the 0-100 scale."""
    return leading_double(F.translate(_col(c), ",%", "."))


def _unit_amount(c: Column, unit: str) -> Column:
    amount = F.regexp_extract(c, rf"(\d+)\s*{unit}", 1)
    return F.coalesce(amount.try_cast("long"), F.lit(0).cast("long"))


def parse_duration(c: str | Column) -> tuple[Column, Column, Column]:
    """Days, hours and minutes of a Spanish play-time text, read by unit word.

    '2 días, 3 horas y 15 minutos' -> (2, 3, 15); an absent unit is 0 and
    other units such as seconds are ignored.
    """
    c = _col(c)
    parts = (
        _unit_amount(c, "días?"),
        _unit_amount(c, "horas?"),
        _unit_amount(c, "minutos?"),
    )
    return tuple(F.when(c.isNull(), F.lit(None).cast("long")).otherwise(p) for p in parts)


def parse_duration_compat(c: str | Column) -> tuple[Column, Column, Column]:
    """Days, hours and minutes read at fixed character offsets.

    Reproduces the values the first version of the job stored: days from the
    first two characters, hours from the three characters after the first
    comma (or after the first 'y' when days are present, else the first
    two), minutes from the three characters after the first 'y' (or the
    first three).
    """
    c = _col(c)
    has_day = F.instr(c, "día") > 0
    has_hour = F.instr(c, "hora") > 0
    has_minute = F.instr(c, "minuto") > 0
    comma = F.instr(c, ",")
    y = F.instr(c, "y")
    zero = F.lit(0).cast("long")
    days = F.when(has_day, leading_long(F.substring(c, 1, 2))).otherwise(zero)
    hours = F.when(
        has_hour,
        F.when(comma > 0, leading_long(c.substr(comma + 1, F.lit(3))))
        .when(has_day, leading_long(c.substr(y + 1, F.lit(3))))
        .otherwise(leading_long(F.substring(c, 1, 2))),
    ).otherwise(zero)
    minutes = F.when(
        has_minute,
        F.when(y > 0, leading_long(c.substr(y + 1, F.lit(3))))
        .otherwise(leading_long(F.substring(c, 1, 3))),
    ).otherwise(zero)
    null = F.lit(None).cast("long")
    return tuple(F.when(c.isNull(), null).otherwise(p) for p in (days, hours, minutes))


# The placeholder text the site leaves where it masked an e-mail address
# (U+00A0 between the two words).
PROTECTED_PLACEHOLDER = "[email\u00a0protected]"


def decode_protected(hex_col: str | Column) -> Column:
    """Decode a masked e-mail payload: the first hex byte is a key XORed with
    each following byte, and every result byte becomes the character with
    that code point (0-255; UTF-8 is not decoded)."""
    h = _col(hex_col)
    key = F.conv(F.substring(h, 1, 2), 16, 10).cast("int")
    rest = h.substr(F.lit(3), F.length(h))
    byte_hex = F.regexp_extract_all(rest, F.lit("([0-9a-fA-F]{1,2})"), 1)
    chars = F.transform(
        byte_hex,
        lambda b: F.call_function("char", F.conv(b, 16, 10).cast("int").bitwiseXOR(key)),
    )
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(chars, ""))


def restore_nickname(cell: str | Column, hex_col: str | Column) -> Column:
    """Nickname as stored: the decoded payload first, then the cell text with
    every placeholder removed; the plain cell text when nothing was masked."""
    t = strip_outer_ws(cell)
    h = _col(hex_col)
    return F.when(h.isNull(), t).otherwise(
        F.concat(decode_protected(h), F.replace(t, F.lit(PROTECTED_PLACEHOLDER), F.lit("")))
    )
