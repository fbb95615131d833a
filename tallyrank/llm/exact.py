"""Exact deduplication against a persistent index of text digests.

The index is a managed table, bucketed and sorted by digest, with one row for
every distinct text seen so far. A new batch is reduced to its distinct
digests, an anti-join with the index finds those never seen, and these are
appended. Since both sides of that join are one row per digest and the index
is already laid out by digest, only the batch moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

SPACES = r"[ \t-\r]+"
#: Ranges of doc_id in which a whole table passes a new index.
BATCHES = 3


def text_digest(text: str | F.Column = "text") -> F.Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


class DigestIndex:
    """Digests of all texts seen, in table `name`, `buckets` files per appended batch."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Rows of `groups` whose digest the index lacks."""
        if not self.spark.catalog.tableExists(self.name):
            return groups
        return groups.join(self.spark.table(self.name).select("digest").hint("merge"), "digest", "left_anti")

    def append(self, groups: DataFrame) -> None:
        """Add `groups` (digest, keep_id), which must hold no digest of the index."""
        writer = groups.select("digest", "keep_id").write.mode("append")
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name)


@contextmanager
def new_index(spark: SparkSession) -> Iterator[DigestIndex]:
    """An empty index for one run, dropped at its end."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    try:
        yield index
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {index.name}")


def id_ranges(rows: DataFrame, batches: int) -> list[F.Column]:
    """Conditions that cut `rows` into at most `batches` ascending ranges of doc_id, null ids last."""
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(rows.select(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    place = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in cuts), F.lit(0)))
    return [place == k for k in range(len(cuts) + 1)]


def deduplicate(docs: DataFrame, index: DigestIndex, batches: int = 1) -> DataFrame:
    """One row per document of `docs`; texts that are new are added to the index.

    The documents pass the index in `batches` ascending ranges of doc_id, each
    joined with all that came before it; the result is the same for any number.

    Columns: doc_id, keep_id (the row that stays: the one in the index if that
    had the text before, else the smallest doc_id of `docs`), group_size (equal
    texts in `docs`), kept, text_sha256. Of rows that share both doc_id
    and text, one is kept. A null doc_id stays only if no other row has its
    text. Without documents nothing changes.
    """
    rows = stored(docs.select("doc_id", text_digest().alias("digest")).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    found, added = [], []
    for own in id_ranges(rows, batches):
        groups = rows.where(own).groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))
        found.append(stored(groups.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "n")))
        added.append(stored(index.unseen(found[-1])))
        index.append(added[-1])
    sizes = reduce(DataFrame.unionByName, found).groupBy("digest").agg(F.sum("n").alias("group_size"))
    new = reduce(DataFrame.unionByName, added).select("digest", "keep_row")
    known = index.spark.table(index.name).select("digest", "keep_id")
    heads = stored(sizes.join(known.hint("merge"), "digest").join(new, "digest", "left"))
    return rows.join(heads, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex, batches: int = 1) -> DataFrame:
    """The rows of `docs` that `deduplicate` keeps, with their own columns."""
    key = F.concat_ws(" ", "doc_id", "text_sha256").alias("key")
    kept = stored(deduplicate(docs, index, batches).where("kept").select(key))
    packed = docs.select(F.struct("*").alias("doc"), F.concat_ws(" ", "doc_id", text_digest()).alias("key"))
    repeat = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return packed.join(kept, "key", "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("doc.*")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays, from a new index of the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    with new_index(spark) as index:
        return deduplicate(docs, index, BATCHES)
