"""Distributed ordering primitives: a global rank and running offsets.

An unpartitioned window runs in one task, which does not survive a board of
many millions of players. These operators keep the work spread out:

* `rank_desc` collapses ties first (a hot score becomes one row), deals the
  distinct scores into ranges in order, ranks inside each range, and adds the
  number of rows in better ranges from a table whose size is bounded by the
  number of ranges.
* `running_offsets` numbers rows across ordered blocks (pages of a board)
  with a two-level prefix sum, so no group is sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pin(df: DataFrame) -> DataFrame:
    """Materialise `df` with a reliable checkpoint in the session's shared
    checkpoint folder, so that later passes read it once and lost executors
    recover from the files, not from a long lineage. Without such a folder the
    rows are cached."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def rank_desc(
    df: DataFrame,
    score: str,
    out: str = "position",
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add `out` = 1 + number of rows (within `by`) with a greater `score`.

    Equal scores share a position and leave a gap; NULL scores rank after
    all others and share one position. Equals
    `rank().over(Window.partitionBy(*by).orderBy(desc_nulls_last(score)))`
    without funnelling a group through one task.
    """
    by = list(by)
    scored = df.where(F.col(score).isNotNull())
    distinct = scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    order = [*by, F.desc(score)]
    ranges = distinct.repartitionByRange(buckets, *order) if buckets else distinct.repartitionByRange(*order)
    # Pinned, so that all passes see the same ranges.
    ranged = pin(ranges.withColumn("_b", F.spark_partition_id()))

    inside = Window.partitionBy(*by, "_b").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_in_range = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))

    totals = ranged.groupBy(*by, "_b").agg(F.sum("_n").alias("_tot"))
    across = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(across), F.lit(0))).select(
        *by, "_b", "_off"
    )
    if not by:
        # One row per range.
        offsets = F.broadcast(offsets)
    score_rank = ranked_in_range.join(offsets, [*by, "_b"]).select(
        *by, score, (F.col("_off") + F.col("_before") + 1).cast("long").alias(out)
    )
    ranked = scored.join(score_rank, [*by, score])

    unscored = df.where(F.col(score).isNull())
    if by:
        scored_count = totals.groupBy(*by).agg(F.sum("_tot").alias("_all"))
        unscored = unscored.join(scored_count, by, "left").withColumn(
            out, (F.coalesce(F.col("_all"), F.lit(0)) + 1).cast("long")
        ).drop("_all")
    else:
        scored_count = totals.select(F.coalesce(F.sum("_tot"), F.lit(0))).scalar()
        unscored = unscored.withColumn(out, (scored_count + 1).cast("long"))
    return ranked.select(*df.columns, out).unionByName(unscored.select(*df.columns, out))


def number_in_order(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Add `out` = place of each row in the order of `keys`, from 0.

    Rows are sorted in ranges of the keys, and each range is numbered on from
    those before it. The sorted rows are pinned, so all passes see one order.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The row number within a partition is in the lower 33 bits.
    placed = pin(ordered.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"))
    # One row for each range.
    offsets = F.broadcast(sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    inside = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "_range").select(*df.columns, (F.col("_before") + inside).cast("long").alias(out))


def running_offsets(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    weight: str,
    out: str = "offset",
    block: int = 1024,
) -> DataFrame:
    """Add `out` = sum of `weight` over rows of the same `group` with a
    smaller integer `order` (an exclusive running sum).

    Two levels: a running sum inside blocks of `block` consecutive order
    values, plus the running sum of block totals, so each window holds at
    most `block` rows (or one row per block).
    """
    group = list(group)
    with_block = df.withColumn("_blk", F.call_function("div", F.col(order), F.lit(block)))
    inside = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = with_block.groupBy(*group, "_blk").agg(F.sum(weight).alias("_tot"))
    across = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_off = totals.withColumn("_boff", F.coalesce(F.sum("_tot").over(across), F.lit(0))).drop("_tot")
    return (
        local.join(block_off, [*group, "_blk"])
        .withColumn(out, (F.col("_boff") + F.col("_in")).cast("long"))
        .drop("_blk", "_in", "_boff")
    )
