"""Places of rows in a total order, by a distributed radix sort from the lowest digit up.

Each pass is a stable counting sort by one digit. Rows lie in chunks of bounded
size; the number of rows with each digit in each chunk gives, by prefix sums,
the place where a chunk's rows with that digit begin. So no task sees more than
a chunk, no key is sampled, and equal or unevenly spread keys change nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

DIGIT_BITS = 12
CHUNK_BITS = 16


def _move_rows(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """Rows of one chunk with their new places; `starts` says where its rows with each digit begin."""
    rows = rows.take(pa.array(np.argsort(rows["place"].to_numpy(), kind="stable")))
    digits = rows["digit"].to_numpy().astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    known, first, counts = np.unique(digits[order], return_index=True, return_counts=True)
    begin = np.zeros(1 << DIGIT_BITS, np.int64)
    begin[starts["digit"].to_numpy()] = starts["start"].to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) + np.repeat(begin[known] - first, counts)
    return rows.drop_columns(["chunk", "digit"]).set_column(rows.schema.get_field_index("place"), "place", pa.array(place))


def _sort_by_digit(rows: DataFrame, digit: F.Column) -> DataFrame:
    """`rows` with `place` changed to their place in the stable order of `digit`."""
    dealt = rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS)).withColumn("digit", digit.cast("int"))
    counts = stored(dealt.groupBy("chunk", "digit").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each value of a digit, 4096 at most.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(before, F.lit(0)).alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(F.broadcast(smaller), "digit")
    starts = starts.select("chunk", "digit", (F.col("smaller") + F.col("earlier")).alias("start"))
    return stored(dealt.groupBy("chunk").cogroup(starts.groupBy("chunk")).applyInArrow(_move_rows, rows.schema))


def place_in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` with `place`, counted from 0, in ascending order of the whole-number columns `keys`.

    Rows with equal keys have different places. Keys must not be null and must
    span less than 2^63; columns named place, chunk or digit would clash.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()))
    spans = rows.agg(*[f(key).alias(f"{name} {key}") for key in keys for name, f in (("low", F.min), ("high", F.max))]).first()
    if spans[0] is None:
        return rows
    digits = []
    for key in reversed(keys):
        low, high = spans[f"low {key}"], spans[f"high {key}"]
        digits += [F.shiftright(F.col(key) - F.lit(low), shift).bitwiseAND((1 << DIGIT_BITS) - 1) for shift in range(0, (high - low).bit_length(), DIGIT_BITS)]
    # Without digits all keys are equal, and one pass only closes the gaps between places.
    for digit in digits or [F.lit(0)]:
        rows = _sort_by_digit(rows, digit)
    return rows
