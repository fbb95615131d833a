"""Resampling of documents towards the texts of a target table, by importance.

A feature is a run of consecutive words, hashed to one of a fixed number of
buckets. How much more frequent a bucket is in the target than in the documents
is its gain; a document's weight is the sum of its features' gains. Gumbel noise
added to the weights turns the highest scores into a draw without replacement in
proportion to importance. The scores are put in order by a distributed radix sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.ordering import place_in_order
from tallyrank.llm.storage import stored
from tallyrank.llm.text import LOWER, WORD, Block, find_words, text_blocks

BUCKETS = 10_000
#: Longer features are hashed one by one.
SHORT_BYTES = 64

#: How the checksum changes with each value of its lowest byte.
_STEPS = np.zeros(256, np.uint32)
for _byte in range(256):
    _STEPS[255 - _byte] = zlib.crc32(bytes([_byte])) ^ 0xFF000000


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of `data[start[i]:end[i]]` for all spans at once."""
    length = np.minimum(end - start, SHORT_BYTES + 1).astype(np.uint8)
    order = np.argsort(SHORT_BYTES + 1 - length, kind="stable")
    begin, crc = start[order], np.full(len(start), 0xFFFFFFFF, np.uint32)
    reach = np.cumsum(np.bincount(SHORT_BYTES + 1 - length, minlength=SHORT_BYTES + 2))
    n_long = int(reach[0])
    for at in range(SHORT_BYTES):
        live = slice(n_long, int(reach[SHORT_BYTES - at]))
        if live.start >= live.stop:
            break
        crc[live] = _STEPS[(crc[live] ^ data[begin[live] + at]) & 255] ^ (crc[live] >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for row in range(n_long):
        crc[row] = zlib.crc32(data[begin[row] : end[order[row]]])
    found = np.empty_like(crc)
    found[order] = crc
    return found


class Features(NamedTuple):
    """Buckets of all features, text by text; `bounds[i]` to `bounds[i + 1]` are those of text i."""

    buckets: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray


def find_features(block: Block, longest: int, buckets: int) -> Features:
    """Runs of 1 to `longest` consecutive words, joined by one space."""
    words, data = find_words(block), LOWER[block.data]
    n_words = np.diff(words.bounds)
    if longest == 1:
        return Features(checksums(data, words.start, words.end) % np.uint32(buckets), words.bounds, n_words)
    # Of the bytes between two words only the first stays, as a space.
    inside = WORD[data]
    kept = inside.copy()
    kept[words.end[words.end < len(data)]] = True
    place = np.append(0, np.cumsum(kept))
    data = np.where(inside, data, 32)[kept].astype(np.uint8)
    start, end = place[words.start], place[words.end]
    text, found, owner = np.repeat(np.arange(len(n_words)), n_words), [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])
        found.append(checksums(data, start[first], end[first + size - 1]) % np.uint32(buckets))
        owner.append(text[first])
    order = np.argsort(np.concatenate(owner), kind="stable")
    return Features(np.concatenate(found)[order], np.searchsorted(np.concatenate(owner)[order], np.arange(len(n_words) + 1)), n_words)


def count_features(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all `texts` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                totals += np.bincount(find_features(block, longest, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets, np.int64)
    totals[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return totals


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target and in the documents, each bucket counted once more."""
    ratio = (target + 1.0) * (docs.sum() + len(docs)) / ((docs + 1.0) * (target.sum() + len(docs)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.zeros((3, 0), np.int64)]
            for block in text_blocks(batch.column(1)):
                features = find_features(block, longest, len(gains))
                total = np.append(0, np.cumsum(gains[features.buckets]))
                columns.append(np.stack([features.n_words, np.diff(features.bounds), np.diff(total[features.bounds])]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.concatenate(columns, axis=1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw `percent` % of the documents with at least `least_words` words: doc_id, n_features, weight, score, rank.

    Every document has a row; `rank` (1, 2, 3, ... by falling score, then by
    doc_id) is null where it was not drawn. A null or wordless text has no
    features and weight 0. A document without an id has no score and is never
    drawn. Repeated rows are drawn each for itself. The same seed and tables give
    the same draw, however the rows are split.
    """
    gains = bucket_gains(count_features(docs, longest), count_features(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    scored = stored(weigh_documents(docs, gains, longest).withColumn("score", F.col("weight") + noise))
    able = F.coalesce(F.col("n_words") >= least_words, F.lit(False)) & F.col("doc_id").isNotNull()
    placed = place_in_order(scored.where(able).withColumn("falling", -F.col("score")), "falling", "doc_id")
    drawn = placed.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.select(*columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of `documents`, drawn to resemble `benchmark`."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
