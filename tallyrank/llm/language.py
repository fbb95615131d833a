"""Language-model scores of documents by a hashed maximum-entropy model.

The next token is predicted in three factors. First its class and then its
group within the class, each by a softmax that starts at their shares of the
corpus and adds weights of the words before it: the last one, the one before
that (a skip), and both together, all hashed into tables of fixed size. The last
factor is the token's share of its group, from counts over the whole training
corpus. Frequent tokens are groups of their own; the others are grouped by
their ending.

All the model needs to know of the corpus is how often each group follows each
pair of groups, so this is counted once. Training then goes over these counts
in rounds: all tasks start from the same weights, add up what the model expects
of their share, and one step moves the weights towards what was observed. Sums
are of whole numbers, so scores don't depend on how files are split. Counts of
frequent tokens travel with the model; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored
from tallyrank.llm.text import LOWER, NOT_SPACE, Block, find_words, hash_spans, mix, text_blocks

WIDTH = 32
OWN_GROUPS, ENDING_GROUPS = 24 * WIDTH, 8 * WIDTH
#: Rows of the two weight tables, for classes and for groups within them.
CLASS_ROWS, GROUP_ROWS = 1 << 13, 1 << 15
#: Groups of one word before a token, 0 where there is none.
BEFORE = OWN_GROUPS + ENDING_GROUPS + 1
#: Most tokens whose counts travel with the model.
COMMON_TOKENS = 1 << 18
ENDING_BYTES = 3
BATCH_TOKENS = 1 << 12
ROUNDS = 3
#: Weight of the pull back to shares of the corpus, in tokens, and the share of each step that the next repeats.
PULL, MOMENTUM = 5.0, 0.3
CHUNKS = 64
END = np.uint64(0x0123456789ABCDEF)


class Tokens(NamedTuple):
    """Tokens of a block with an end token after each text; `ending` numbers the group by ending."""

    hashes: np.ndarray
    ending: np.ndarray
    bounds: np.ndarray


def tokens(block: Block) -> Tokens:
    words = find_words(block, NOT_SPACE)
    ending = hash_spans(LOWER[block.data], np.maximum(words.start, words.end - ENDING_BYTES), words.end) % np.uint64(ENDING_GROUPS)
    at = words.bounds[1:]
    return Tokens(np.insert(words.hashes, at, END), np.insert(ending.astype(np.int64), at, 0), words.bounds + np.arange(len(words.bounds)))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (token, ending, n), summed over blocks of several megabytes."""
    for batch in batches:
        for block in text_blocks(batch.column(0), 1 << 23):
            found = tokens(block)
            token, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(found.ending[first]), pa.array(n)], ["token", "ending", "n"])


class Vocabulary(NamedTuple):
    """Counts of common tokens by sorted hash, the group of each, and log10 of every group's mass."""

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    mass: np.ndarray
    total: int
    distinct: int

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 if it is not common) and group."""
        if not len(self.hashes):
            return np.full(len(found.hashes), -1), found.ending + OWN_GROUPS
        at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == found.hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.groups[at], found.ending + OWN_GROUPS)


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """The common part of `counts` (token, ending, n) and the totals of all of it."""
    level = F.floor(F.log2("n") * 8).alias("level")
    levels = counts.groupBy(level).agg(F.count("*"), F.sum("n")).orderBy(F.desc("level")).collect()
    distinct, total = (sum(row[k] for row in levels) for k in (1, 2))
    least, room = None, COMMON_TOKENS
    for row in levels:
        room -= row[1]
        if room < 0:
            break
        least = row[0]
    table = counts.where(F.lit(False) if least is None else level >= least).toArrow()
    token, ending, n = (table.column(c).to_numpy() for c in ("token", "ending", "n"))
    order = np.argsort(token.view(np.uint64))
    token, ending, n = token.view(np.uint64)[order], ending[order], n[order]
    groups = ending + OWN_GROUPS
    own = np.lexsort((token, -n))[:OWN_GROUPS]
    groups[own] = np.arange(len(own))
    mass = np.full(OWN_GROUPS + ENDING_GROUPS, 0.5)
    mass[: len(own)] = n[own] + 0.5
    for ending_group, words, tokens_seen in counts.groupBy("ending").agg(F.count("*"), F.sum("n")).collect():
        mass[OWN_GROUPS + ending_group] += 0.5 * words + tokens_seen
    np.subtract.at(mass, ending[own] + OWN_GROUPS, n[own] + 0.5)
    return Vocabulary(token, n, groups, np.log10(mass), total, distinct)


def contexts(found: Tokens, groups: np.ndarray) -> np.ndarray:
    """The groups of the two words before each token, in one number."""
    last, skipped = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
    last[1:], skipped[2:] = groups[:-1] + 1, groups[:-2] + 1
    begin = found.bounds[:-1]
    last[begin] = skipped[begin] = 0
    second = begin + 1
    skipped[second[second < found.bounds[1:]]] = 0
    return skipped * BEFORE + last


def count_followers(vocabulary: Broadcast):
    """(text) to (context, follower, n): how often each group follows each context, summed over blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), 1 << 23):
                found = tokens(block)
                groups = vocabulary.value.look_up(found)[1]
                both, n = np.unique(contexts(found, groups) * BEFORE + groups, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((both // BEFORE).astype(np.int32)), pa.array((both % BEFORE).astype(np.int16)), pa.array(n)], ["context", "follower", "n"])

    return count


class Shares(NamedTuple):
    """Natural logarithms of the mass of classes, and of groups by class: what the softmaxes start from."""

    classes: np.ndarray
    groups: np.ndarray


def shares(vocabulary: Vocabulary) -> Shares:
    mass = 10 ** vocabulary.mass.reshape(-1, WIDTH)
    return Shares(np.log(mass.sum(axis=1)).astype(np.float32), np.log(mass).astype(np.float32))


def _rows(context: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Rows of the three features of each context: in the class table, or with `label` in the group table."""
    skipped, last = np.divmod(context.astype(np.uint64), np.uint64(BEFORE))
    features = mix(np.stack([last + np.uint64(1 << 40), skipped + np.uint64(2 << 40), context.astype(np.uint64) + np.uint64(3 << 40)], axis=1))
    if label is None:
        return (features % np.uint64(CLASS_ROWS)).astype(np.int64)
    return (mix(features + label.astype(np.uint64)[:, None]) % np.uint64(GROUP_ROWS)).astype(np.int64) + CLASS_ROWS


def _softmax(start: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = start + weights[rows[:, 0]]
    for column in range(1, rows.shape[1]):
        logits += weights[rows[:, column]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def log_chances(weights: np.ndarray, start: Shares, context: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """log10 of the probability of each token's group after its context."""
    both, place = np.unique(context * BEFORE + groups, return_inverse=True)
    found = np.zeros(len(both))
    for first in range(0, len(both), BATCH_TOKENS):
        before, group = np.divmod(both[first : first + BATCH_TOKENS], BEFORE)
        label, member = np.divmod(group, WIDTH)
        at = np.arange(len(label))
        by_class = _softmax(start.classes, weights, _rows(before))[at, label]
        by_group = _softmax(start.groups[label], weights, _rows(before, label))[at, member]
        found[first : first + BATCH_TOKENS] = np.log10(by_class) + np.log10(by_group)
    return found[place]


def _followers(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """(context, label, n of each member) of a batch of counts: first by class, where label is None, then within classes."""
    lists = batch.column(1)
    entries = lists.flatten()
    follower, n = (entries.field(k).to_numpy() for k in (0, 1))
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    context = batch.column(0).to_numpy().astype(np.int64)
    label, member = np.divmod(follower.astype(np.int64), WIDTH)
    yield context, None, np.bincount(row * WIDTH + label, n, len(context) * WIDTH).reshape(-1, WIDTH)
    both, place = np.unique(row * WIDTH + label, return_inverse=True)
    yield context[both // WIDTH], both % WIDTH, np.bincount(place * WIDTH + member, n, len(both) * WIDTH).reshape(-1, WIDTH)


def sum_cells(followers: DataFrame, start: Shares, scale: float, weights: Broadcast | None) -> np.ndarray:
    """What `weights` expect in each of their cells, or without them what was observed.

    Terms are whole numbers of 1 / `scale`, and all of a sum is below 2 ** 53,
    so the result is the same in any order.
    """
    size = (CLASS_ROWS + GROUP_ROWS) * WIDTH

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for context, label, n in _followers(batch):
                for first in range(0, len(context), BATCH_TOKENS):
                    part = slice(first, first + BATCH_TOKENS)
                    own = None if label is None else label[part]
                    rows, values = _rows(context[part], own), n[part]
                    if weights is None:
                        row, member = np.nonzero(values)
                        rows, values = rows[row], values[row, member]
                    else:
                        member = np.arange(WIDTH)
                        chances = _softmax(start.classes if own is None else start.groups[own], weights.value, rows)
                        values = (chances * values.sum(axis=1, keepdims=True)).reshape(-1)
                    values = np.floor(values * scale)
                    for feature in rows.T:
                        cells = feature * WIDTH + member if weights is None else (feature[:, None] * WIDTH + member).reshape(-1)
                        np.add.at(total, cells, values)
        parts = [x.tobytes() for x in np.array_split(total, CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(*(column.to_pylist() for column in batch.columns)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["chunk", "cells"])

    schema = "chunk int, cells binary"
    parts = followers.mapInArrow(learn, schema).repartition("chunk").mapInArrow(add, schema).collect()
    cells = np.frombuffer(b"".join(row[1] for row in sorted(parts))) if parts else np.zeros(size)
    return cells.reshape(-1, WIDTH) / scale


def train(docs: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Weights after `ROUNDS` shared steps over the texts of `docs`.

    A step divides the gap between observed and expected counts by the counts
    themselves, since frequent features need no more steps than rare ones.
    """
    context = docs.sparkSession.sparkContext
    counts = docs.select("text").mapInArrow(count_followers(vocabulary), "context int, follower short, n long")
    counts = counts.groupBy("context", "follower").agg(F.sum("n").alias("n"))
    followers = stored(counts.groupBy("context").agg(F.collect_list(F.struct("follower", "n")).alias("followers")))
    start = shares(vocabulary.value)
    # Every token counts once for each of three features, which may share a row.
    scale = 2.0 ** (50 - int(vocabulary.value.total).bit_length())
    observed = sum_cells(followers, start, scale, None)
    weights, step = np.zeros_like(observed), np.zeros_like(observed)
    for _ in range(ROUNDS):
        shared = context.broadcast(weights.astype(np.float32))
        expected = sum_cells(followers, start, scale, shared)
        shared.destroy()
        step = MOMENTUM * step + (observed - expected - PULL * weights) / (np.maximum(3 * expected, observed) + PULL)
        weights = weights + step
    return weights.astype(np.float32)


def score_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score, learning from `training`.

    Both scores are log10 probabilities of the whole text and its end:
    `base_score` by smoothed token counts, `score` by the model. A null text
    counts as empty and has one token, its end. Without training documents all
    tokens are unknown and equally likely.
    """
    spark = docs.sparkSession
    counts = training.select("text").mapInArrow(count_tokens, "token long, ending long, n long")
    counts = stored(counts.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))
    vocabulary = spark.sparkContext.broadcast(fit_vocabulary(counts))
    weights = spark.sparkContext.broadcast(train(training, vocabulary))
    start, total = shares(vocabulary.value), vocabulary.value.total
    each = float(np.log10(total + 0.5 * (vocabulary.value.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_tokens = vocabulary.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = tokens(block)
                n, groups = known_tokens.look_up(found)
                known, begin = n > 0, found.bounds[:-1]
                counted = np.where(known, np.log10(np.maximum(n, 0) + 0.5), 0)
                model = log_chances(weights.value, start, contexts(found, groups), groups) - known_tokens.mass[groups]
                sums = [np.add.reduceat(x, begin) for x in (known.astype(np.int64), counted, counted + model)]
                rare = np.flatnonzero(~known)
                offsets = pa.array(np.searchsorted(rare, found.bounds).astype(np.int32))
                arrays = [batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(found.bounds)), *map(pa.array, sums)]
                arrays.append(pa.ListArray.from_arrays(offsets, pa.array(found.hashes[rare].view(np.int64))))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "n_known", "counted", "modelled", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, counted double, modelled double, rare array<long>"
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"))
    more = F.coalesce("rare_counted", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        (F.col("modelled") + more).alias("score"),
    )


def held_out() -> F.Column:
    """Whether a document is kept from learning: a fixed fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of `documents` scored by a model of four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = score_language(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
