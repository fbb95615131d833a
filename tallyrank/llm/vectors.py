"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree gives a vector a long hash string: each character names the one of 64
random directions that the vector follows most closely, and its sign. A task
hashes the vectors it reads, shard by shard, and sorts the strings of each tree.
A query first takes the entries that share its longest prefix in each tree, and
then shortens the prefix in all trees at once until it has enough candidates.
These are compared exactly.

For vectors of different lengths, a further component fills each one up to the
longest of its shard, which makes the largest inner product the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

TREES = 48
CHARACTERS = 2
DIRECTIONS = 64
CHARACTER_BITS = 7
#: Entries that prefixes must reach over all trees: this share of a shard, and at least so many.
ENOUGH_SHARE, ENOUGH = 0.35, 2500
SHARD_ROWS = 1 << 16
#: Queries that one pass over the vectors answers.
QUERIES = 1 << 16
#: Queries whose candidates a task marks at a time.
MARKED = 64


def usable(ids: pa.Array, column: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of components: (ids, matrix) of the vectors that are neither null nor zero and hold only finite numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ids, found = ids.to_numpy(zero_copy_only=False), {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = values.to_numpy(zero_copy_only=False).reshape(len(rows), length)
        good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        found[length] = ids[rows[good]], matrix[good]
    return found


def hash_strings(vectors: np.ndarray, tree: int) -> np.ndarray:
    """The hash string of each row in one tree, as a number whose highest bits come first."""
    directions = np.random.default_rng([tree, vectors.shape[1]]).standard_normal((vectors.shape[1], CHARACTERS * DIRECTIONS)).astype(np.float32)
    along = (vectors @ directions).reshape(-1, DIRECTIONS)
    nearest = np.abs(along).argmax(axis=1)
    character = 2 * nearest + (along[np.arange(len(along)), nearest] < 0)
    return character.reshape(-1, CHARACTERS) @ (1 << CHARACTER_BITS * np.arange(CHARACTERS - 1, -1, -1))


class Forest:
    """Distinct vectors of one shard in the order of their hash strings, tree by tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        fresh = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        first = np.flatnonzero(fresh)
        self.ids, self.vectors = ids, vectors[first]
        self.first, self.copies = first, np.minimum(np.diff(np.append(first, len(ids))), k + 1)
        self.rough = self.vectors.astype(np.float32)
        self.longest = np.sqrt((self.vectors**2).sum(axis=1).max())
        filler = np.sqrt(np.maximum(0, self.longest**2 - (self.vectors**2).sum(axis=1)))
        filled = np.column_stack([self.vectors, filler]).astype(np.float32) / np.float32(self.longest)
        self.trees = []
        for tree in range(TREES):
            strings = hash_strings(filled, tree)
            order = np.argsort(strings, kind="stable")
            self.trees.append((order, strings[order]))

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place in each tree that share the prefix at which a query has enough entries."""
        strings = [hash_strings(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), tree) for tree in range(TREES)]
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        left, enough = np.arange(len(queries)), max(ENOUGH, ENOUGH_SHARE * len(self.vectors))
        for dropped in range(CHARACTERS * CHARACTER_BITS + 1):
            for tree, (_, ordered) in enumerate(self.trees):
                prefix = strings[tree][left] >> dropped
                low[tree, left], high[tree, left] = np.searchsorted(ordered, prefix << dropped), np.searchsorted(ordered, (prefix + 1) << dropped)
            left = left[(high - low)[:, left].sum(axis=0) < enough]
        return low, high

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, vec_id, score) of candidates that reach `least` and may be among the k nearest."""
        rough = queries.astype(np.float32)
        slack = 1e-5 * self.longest * np.sqrt((queries**2).sum(axis=1))
        low, high = self.ranges(queries)
        for begin in range(0, len(queries), MARKED):
            some = np.arange(begin, min(begin + MARKED, len(queries)))
            marked = np.zeros((len(some), len(self.vectors)), bool)
            for tree, (order, _) in enumerate(self.trees):
                size = high[tree, some] - low[tree, some]
                entry = np.arange(size.sum()) + np.repeat(low[tree, some] - np.cumsum(size) + size, size)
                marked[np.repeat(some - begin, size), order[entry]] = True
            chosen = []
            for row, query in enumerate(some):
                at = np.flatnonzero(marked[row])
                score = self.rough[at] @ rough[query]
                bar = np.partition(score, -k - 1)[-k - 1] - slack[query] if len(at) > k + 1 else -np.inf
                chosen.append(at[score >= max(bar, least[query] - slack[query])])
            query, at = np.repeat(some, [len(x) for x in chosen]), np.concatenate(chosen)
            # Component by component, so that equal vectors have equal scores.
            score = np.zeros(len(at))
            for component in range(queries.shape[1]):
                score += self.vectors[at, component] * queries[query, component]
            copies = self.copies[at]
            entry = np.arange(copies.sum()) + np.repeat(self.first[at] - np.cumsum(copies) + copies, copies)
            query, score = np.repeat(query, copies), np.repeat(score, copies)
            use = (self.ids[entry] != query_ids[query]) & (score >= least[query])
            yield query[use], self.ids[entry[use]], score[use]


def _search(vectors: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """Near vectors of every shard for the queries in `shared`: query_id, vec_id, score."""

    def answer(shard: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for length, parts in shard.items():
            if length in shared.value and sum(len(ids) for ids, _ in parts):
                query_ids, queries, least = shared.value[length]
                forest = Forest(*(np.concatenate(x) for x in zip(*parts)), k)
                for query, vec_id, score in forest.nearest(query_ids, queries, least, k):
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = {}, 0
        for batch in batches:
            for begin in range(0, len(batch), SHARD_ROWS):
                part = batch.slice(begin, SHARD_ROWS)
                for length, found in usable(part.column(0), part.column(1)).items():
                    shard.setdefault(length, []).append(found)
                rows += len(part)
                if rows >= SHARD_ROWS:
                    yield from answer(shard)
                    shard, rows = {}, 0
        yield from answer(shard)

    found = vectors.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` vectors with the largest inner product found for each query: query_id, rank, vec_id, score.

    Both tables hold (vec_id, embedding). Equal scores go by ascending vec_id; a
    query never finds its own vec_id. Vectors that are null, zero or hold a null
    or non-finite component take no part, nor do rows without an id; vectors are
    compared with those of the same number of components only. Repeated rows are
    all found, but answered once.

    Queries are answered in blocks of about `QUERIES`. A first look at a
    twentieth of the vectors gives each query a score that its k-th nearest must
    reach, so that few results leave the tasks however many there are.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null") for x in (vectors, queries))
    queries = stored(queries.dropDuplicates(["vec_id"]))
    blocks = -(-queries.count() // QUERIES) or 1
    part = F.xxhash64("vec_id")
    answers = []
    for block in range(blocks):
        rows = queries.where(F.pmod(part, F.lit(blocks)) == block).toArrow().combine_chunks()
        asked = usable(rows.column(0).combine_chunks(), rows.column(1).combine_chunks()) if len(rows) else {}
        shared = spark.sparkContext.broadcast({length: (ids, matrix, np.full(len(ids), -np.inf)) for length, (ids, matrix) in asked.items()})
        sample = _search(vectors.where(F.pmod(part, F.lit(20)) == 7), shared, k).where(F.col("rank") == k).select("query_id", "score").toPandas()
        shared.destroy()
        least = dict(zip(sample["query_id"], sample["score"]))
        shared = spark.sparkContext.broadcast(
            {length: (ids, matrix, np.array([least.get(x, -np.inf) for x in ids.tolist()])) for length, (ids, matrix) in asked.items()}
        )
        answers.append(stored(_search(vectors, shared, k)))
        shared.destroy()
    return reduce(DataFrame.unionByName, answers).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector of `embeddings` whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
