"""Ranked lexical search that reads impact-sorted lists from the top, without random access.

Every task indexes its texts shard by shard: for each query term, the documents
that hold it, by falling impact. A query reads its lists in step. What was read
of a document gives a lower bound of its score; the next unread impact of every
list in which it has not appeared gives an upper bound. Documents that can no
longer reach the k best are forgotten, and reading ends once all others have
equal bounds, so members, ties and scores are final.

A task hands the score of a query's k-th best document on to its next shard,
where most documents then drop out at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored
from tallyrank.llm.text import Words, find_words, text_blocks

#: Characters of query text that one pass over the documents answers.
QUERY_CHARS = 1_000_000
SHARD_BYTES = 1 << 23
#: Entries read from each list in the first step; every further step reads twice as many.
FIRST_READ = 128
#: A document of average length has this much of its length norm from its own length.
LENGTH_SHARE = 25


class Queries(NamedTuple):
    """Terms in order of their hash; for each query its terms' numbers, and how often it holds each."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def parse_queries(texts: list[str | None]) -> Queries:
    """Terms of each text; null has none."""
    hashes: list[np.ndarray] = []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = find_words(block)
        hashes += np.split(words.hashes, words.bounds[1:-1])
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    counted = [np.unique(np.searchsorted(vocabulary, x), return_counts=True) for x in hashes]
    return Queries(vocabulary, [x for x, _ in counted], [n for _, n in counted])


def _occurrences(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, times) for every text that holds a term of the vocabulary, by term."""
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    known = vocabulary[term] == words.hashes
    pairs, times = np.unique(term[known] * len(words.bounds) + text[known], return_counts=True)
    return pairs // len(words.bounds), pairs % len(words.bounds), times


class Statistics(NamedTuple):
    """Documents with a term, all their terms, and for each query term the documents that hold it."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        """What one unit of impact of each term counts: more for rarer terms."""
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holders + 1))).astype(np.int64)


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> Statistics:
    """Statistics over all of `docs` (text); as many numbers as the vocabulary has terms reach the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for shard in text_blocks(batch.column(0), SHARD_BYTES):
                words = find_words(shard)
                totals[:size] += np.bincount(_occurrences(words, shared.value)[0], minlength=size)
                totals[size:] += np.count_nonzero(np.diff(words.bounds)), len(words.hashes)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[sums["term"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    shared.destroy()
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


class ImpactLists:
    """For each term the texts of one shard that hold it, by falling impact."""

    def __init__(self, words: Words, queries: Queries, corpus: Statistics):
        self.texts = len(words.bounds) - 1
        term, text, times = _occurrences(words, queries.vocabulary)
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * np.diff(words.bounds) * corpus.documents // max(corpus.length, 1)
        impact = 1_000_000_000 * times // (1000 * times + 12 * norm[text])
        order = np.lexsort((-impact, term))
        self.text, self.impact = text[order], np.append(impact[order], 0)
        self.bounds = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, score) of all texts that score at least `least` and as much as the k-th best one."""
        at, end = self.bounds[terms], self.bounds[terms + 1]
        used = (weights > 0) & (at < end)
        at, end, weights = at[used], end[used], weights[used]
        texts = np.arange(self.texts)
        column = texts.copy()
        score = np.zeros(self.texts, np.int64)
        missing = np.ones((len(at), self.texts), bool)
        step = FIRST_READ
        while True:
            upto = np.minimum(at + step, end)
            which = np.repeat(np.arange(len(at)), upto - at)
            entry = np.arange(len(which)) + np.repeat(at - np.cumsum(upto - at) + (upto - at), upto - at)
            place = column[self.text[entry]]
            live = place >= 0
            which, entry, place = which[live], entry[live], place[live]
            np.add.at(score, place, weights[which] * self.impact[entry])
            missing[which, place] = False
            at, step = upto, 2 * step
            unread = np.where(at < end, weights * self.impact[at], 0)
            open_lists = np.flatnonzero(unread)
            highest = score + unread[open_lists] @ missing[open_lists]
            bar = max(least, 1, int(np.partition(score, -k)[-k]) if len(score) > k else 0)
            able = highest >= bar
            if (highest[able] == score[able]).all():
                return texts[able], score[able]
            texts, score, missing = texts[able], score[able], missing[:, able]
            column[:] = -1
            column[texts] = np.arange(len(texts))


def _search(docs: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """The k best documents of every task for each query: item, doc_id, score. `shared` holds item numbers, queries and statistics."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, questions, statistics = shared.value
        weights = statistics.weights()
        weights = [weights[terms] * repeats for terms, repeats in zip(questions.terms, questions.repeats)]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weights)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for shard in text_blocks(batch.column(1), SHARD_BYTES):
                lists = ImpactLists(find_words(shard), questions, statistics)
                for query, (known, scores) in enumerate(found):
                    text, score = lists.best(questions.terms[query], weights[query], k, int(scores[-1]) if len(scores) == k else 0)
                    if len(text):
                        known, scores = np.append(known, ids[shard.first + text]), np.append(scores, score)
                        order = np.lexsort((known, -scores))[:k]
                        found[query] = known[order], scores[order]
        item = np.repeat(items, [len(known) for known, _ in found])
        known, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([y for y, _ in found], [y for _, y in found]))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(known), pa.array(scores)], ["item", "doc_id", "score"])

    return docs.mapInArrow(search, "item long, doc_id long, score long")


def _keep_best(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` documents that score highest for each of `items` (item_id, text): item_id, rank, doc_id, score.

    Equal scores go by ascending doc_id. Only scores above 0 count, so an item
    has fewer rows if fewer documents hold its telling terms, and none if it
    has no words. Each repeated item gets its own rows; each repeated document
    counts and ranks. Documents without a doc_id take no part.

    Items are answered in blocks of bounded size, each in one pass that counts
    terms and one that searches.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"))

    def answer(block: list[tuple[int, str]]) -> DataFrame:
        queries = parse_queries([text for _, text in block])
        numbers = np.array([item for item, _ in block], np.int64)
        shared = spark.sparkContext.broadcast((numbers, queries, count_terms(docs, queries.vocabulary)))
        # Two steps, so that no task ever reads the results of all others.
        rows = _keep_best(_search(docs, shared, k).withColumn("part", F.spark_partition_id() % 64), k, "item", "part")
        rows = stored(_keep_best(rows.drop("rank"), k, "item"))
        shared.destroy()
        return rows

    answers, block, size = [], [], 0
    for item, text in items.where("text is not null").select("item", "text").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= QUERY_CHARS:
            answers.append(answer(block))
            block, size = [], 0
    if block or not answers:
        answers.append(answer(block))
    return reduce(DataFrame.unionByName, answers).join(items.drop("text"), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents of `documents` that fit each item of `benchmark` best."""
    return search_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
