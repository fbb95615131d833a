"""Toxicity by two word-pair language models, one for toxic and one for ordinary text.

Both models are interpolated Kneser-Ney, from word pairs to words to stems (the
first bytes of a word). A class that has hardly seen a word falls back on how
many different words of its stem it knows, and both classes share the count of
words that a stem has. So an unseen form of a toxic word still counts, and a
word with an unknown stem counts neither for nor against.
A text is scored by the log-likelihood ratio per word, over the whole text and
in its most suspicious stretches; a logistic function fitted on labelled texts
that the models have not seen turns these into a probability.

The models are fitted on at most `max_documents` labelled documents, which
bounds what the driver and the tasks hold. Every document is scored whole.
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
from tallyrank.llm.text import LOWER, Block, Words, find_words, hash_spans, mix, text_blocks

MAX_DOCUMENTS = 4000
DISCOUNT = 0.75
#: Occurrences that a context needs before its own pairs weigh as much as single words.
CONTEXT_PRIOR = 100_000
#: Words in the stretches whose highest mean ratio counts besides that of the whole text.
STRETCHES = (1, 3, 12)
TOXIC_FROM = 0.3
STEM_BYTES = 6
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def word_pairs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word (0 at the start of a text), and a hash of the two."""
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return before, mix(before * _PAIR + hashes)


def stems(block: Block, words: Words) -> np.ndarray:
    """Hash of the first bytes of each word."""
    return hash_spans(LOWER[block.data], words.start, np.minimum(words.end, words.start + STEM_BYTES))


class PairModels(NamedTuple):
    """Tables by sorted hash. In each row: toxic, then ordinary.

    The last row of each table stands for what it lacks.
    """

    words: np.ndarray
    backoff: np.ndarray
    stems: np.ndarray
    stem_backoff: np.ndarray
    context_total: np.ndarray
    context_types: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray

    def ratios(self, hashes: np.ndarray, stem: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log of the toxic over the ordinary probability of each word after the one before it."""
        before, pair = word_pairs(hashes, bounds)
        word = _find(self.words, hashes)
        context = np.empty_like(word)
        context[1:] = word[:-1]
        context[before == 0] = _find(self.words, np.zeros(1, np.uint64))[0]
        total = self.context_total[context]
        share = (DISCOUNT * self.context_types[context] + CONTEXT_PRIOR) / (total + CONTEXT_PRIOR)
        backoff = self.backoff[word]
        unseen = np.flatnonzero(word == len(self.words))
        backoff[unseen] = self.stem_backoff[_find(self.stems, stem[unseen])]
        chance = self.discounted[_find(self.pairs, pair)] / (total + CONTEXT_PRIOR) + share * backoff
        return np.log(chance[:, 0]) - np.log(chance[:, 1])


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted hash in sorted `keys`, or their number where it is missing."""
    at = np.searchsorted(keys, wanted)
    if not len(keys):
        return at
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys))


def fit_pair_models(before: np.ndarray, word: np.ndarray, stem: np.ndarray, counts: np.ndarray) -> PairModels:
    """Models from distinct word pairs; `counts` has a column for toxic and one for ordinary text."""

    def add(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(at, x, size + 1) for x in values.T.astype(float)], axis=1)

    words, first = np.unique(np.concatenate([word, before]), return_index=True)
    known_stems, stem_of = np.unique(np.append(stem, np.zeros(1, np.uint64))[np.minimum(first, len(word))], return_inverse=True)
    seen = counts > 0
    context, follower = np.searchsorted(words, before), np.searchsorted(words, word)
    preceding = add(follower, seen, len(words))
    # Stems: how many different words each class has with it, then an even share for any stem.
    forms = add(stem_of, preceding[:-1] > 0, len(known_stems))
    n_forms = np.maximum(forms.sum(axis=0), 1)
    kept = np.maximum(forms - DISCOUNT, 0) / n_forms
    by_stem = (kept + (1 - kept.sum(axis=0)) / (len(known_stems) + 1)) / (np.bincount(stem_of, minlength=len(known_stems) + 1) + 1)[:, None]
    # Words: how many different words precede each in a class, then its stem.
    kept = np.maximum(preceding - DISCOUNT, 0) / np.maximum(seen.sum(axis=0), 1)
    left = 1 - kept.sum(axis=0)
    backoff = kept + left * by_stem[np.append(stem_of, len(known_stems))]
    pair = mix(before * _PAIR + word)
    order = np.argsort(pair)
    discounted = np.vstack([np.maximum(counts - DISCOUNT, 0)[order], np.zeros((1, 2))])
    return PairModels(words, backoff, known_stems, left * by_stem, add(context, counts, len(words)), add(context, seen, len(words)), pair[order], discounted)


def features(models: PairModels, block: Block) -> np.ndarray:
    """Per text: 1, mean log ratio, and the highest mean over stretches of each length; 0 without words."""
    words = find_words(block)
    hashes, bounds = words.hashes, words.bounds
    found = np.zeros((len(bounds) - 1, 2 + len(STRETCHES)))
    found[:, 0] = 1
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    if not len(full):
        return found
    ratios = models.ratios(hashes, stems(block, words), bounds)
    total = np.concatenate([[0], np.cumsum(ratios)])
    found[:, 1] = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(counts, 1)
    end = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    for column, size in enumerate(STRETCHES, 2):
        means = (total[np.minimum(at + size, end)] - total[at]) / size
        found[full, column] = np.maximum.reduceat(means, bounds[:-1][full])
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights by Newton steps, with a small ridge so that separable data stay finite."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    ridge[0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), slope)
    return weights


class ToxicityModel(NamedTuple):
    models: PairModels
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = [np.zeros(0)]
        for block in text_blocks(column):
            found.append(features(self.models, block) @ self.weights)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30)))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of (toxic, text) rows with their counts in this block."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for block in text_blocks(batch.column(1)):
            words = find_words(block)
            before, pair = word_pairs(words.hashes, words.bounds)
            label = np.repeat(toxic[block.first : block.last], np.diff(words.bounds))
            _, first, group = np.unique(pair, return_index=True, return_inverse=True)
            n = np.bincount(group, minlength=len(first))
            n_toxic = np.bincount(group, label, len(first)).astype(np.int64)
            keys = [x[first].view(np.int64) for x in (before, words.hashes, stems(block, words))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, n_toxic, n - n_toxic)], ["before", "word", "stem", "toxic", "ordinary"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> Broadcast:
    """A broadcast `ToxicityModel` from `labels` (doc_id, toxic), up to half of `max_documents` for each label.

    Rows with a null id or label are left out; of repeated ids the highest
    label counts. Without documents of both labels every score is the share of
    toxic labels, or 0.5 without any.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = {row[0]: row[1] for row in labels.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == x).orderBy(order, "doc_id").limit(max_documents // 2) for x in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).withColumn("judge", F.pmod(F.xxhash64("doc_id", F.lit("judge")), F.lit(4)) == 0)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text", "judge"))
    pairs = sample.where("not judge").select("toxic", "text").mapInArrow(_pair_counts, "before long, word long, stem long, toxic long, ordinary long")
    table = pairs.groupBy("before", "word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    before, word, stem = (table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("before", "word", "stem"))
    counts = np.stack([table.column(c).to_numpy() for c in ("toxic", "ordinary")], axis=1)
    models = fit_pair_models(before, word, stem, counts)
    prior = np.log((share.get(1, 0) + 0.5) / (share.get(0, 0) + 0.5))
    weights = np.zeros(2 + len(STRETCHES))
    judged = sample.where("judge").select("toxic", "text").toArrow()
    toxic = judged.column("toxic").to_numpy()
    if 0 < toxic.sum() < len(toxic) and counts.sum(axis=0).all():
        found = [np.zeros((0, len(weights)))]
        for block in text_blocks(judged.column("text")):
            found.append(features(models, block))
        weights = fit_logistic(np.concatenate(found), toxic)
        prior -= np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    weights[0] += prior
    return spark.sparkContext.broadcast(ToxicityModel(models, weights))


def score_toxicity(docs: DataFrame, model: Broadcast) -> DataFrame:
    """doc_id and the probability that its text is toxic, one row per row of `docs`; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.scores(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Broadcast, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of `docs` that score below `toxic_from`, with their own columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.scores(batch.column(at)) < toxic_from))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> F.Column:
    """Whether a document is kept from learning: a fixed quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of `documents` scored by models of the `labels` table; a quarter of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
