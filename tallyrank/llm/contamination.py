"""Benchmark passages in training text, found through an FM-index of each text shard.

A task indexes its texts shard by shard: the suffix array of the shard's words
gives the Burrows-Wheeler transform, a wavelet matrix answers rank queries on
it, and all benchmark phrases are searched backwards at once. Suffix positions
are sampled, so an occurrence is located by a few steps back. Only words that
the benchmark uses can be part of an occurrence; stretches of other words are
cut out before indexing, which loses nothing.

The benchmark is searched in blocks of bounded size, one pass over a shard for
each, so neither the driver nor a task ever holds more than one block's phrases
plus the spans found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.text import find_words, text_blocks, word_windows

PHRASE_WORDS = 13
#: Characters of benchmark text that one search pass handles.
BLOCK_CHARS = 16_000_000
SHARD_BYTES = 1 << 22
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared prefix until all ranks differ."""
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[: len(rank) - width] = rank[width:] + 1
        order = np.argsort(rank * (len(rank) + 1) + following, kind="stable")
        pair = rank[order], following[order]
        rank[order] = np.concatenate([[0], np.cumsum((np.diff(pair[0]) != 0) | (np.diff(pair[1]) != 0))])
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Rank queries on a sequence of small integers, one bit vector for each binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each `symbol` stands before `position`."""
        begin = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            begin, position = (np.where(one, zeros + ones[x], x - ones[x]) for x in (begin, position))
        return position - begin


class FMIndex:
    """Counts and locates phrases in a sequence that ends with its only 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_array(symbols)
        self.transform = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.matrix = WaveletMatrix(self.transform, max(1, int(alphabet).bit_length()))
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases are rows, filled up on the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > column) & (low < high))
            symbol = phrases[live, column]
            low[live], high[live] = (self.before[symbol] + self.matrix.rank(symbol, x[live]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes given by their place in the order."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(live := np.flatnonzero(~self.sampled[rows])):
            symbol = self.transform[rows[live]]
            rows[live] = self.before[symbol] + self.matrix.rank(symbol, rows[live])
            steps[live] += 1
        return self.samples[self.sample_rank[rows]] + steps


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers from 2, with the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_phrases(rows: list[tuple[str, str]], size: int = PHRASE_WORDS) -> Phrases:
    """Every `size` consecutive words of each (item, text); a shorter text is one phrase."""
    found, items = {}, [item for item, _ in rows]
    vocabulary: list[np.ndarray] = [np.zeros(0, np.uint64)]
    for block in text_blocks(pa.array([text for _, text in rows], pa.string())):
        words = find_words(block)
        vocabulary.append(words.hashes)
        windows = word_windows(words.hashes, words.bounds, size)
        for text, first, length in zip(windows.text.tolist(), windows.first.tolist(), windows.length.tolist()):
            found.setdefault(words.hashes[first : first + length].tobytes(), set()).add(items[block.first + text])
    known = np.unique(np.concatenate(vocabulary))
    lengths = np.array([len(phrase) // 8 for phrase in found], np.int64)
    table = np.zeros((len(found), size), np.int64)
    for row, phrase in enumerate(found):
        table[row, : lengths[row]] = np.searchsorted(known, np.frombuffer(phrase, np.uint64)) + 2
    return Phrases(known, table, lengths, [sorted(x) for x in found.values()])


def _occurrences(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence in the texts whose words are given."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(hashes):
        return none
    symbol = np.searchsorted(phrases.vocabulary, hashes)
    known = phrases.vocabulary[np.minimum(symbol, len(phrases.vocabulary) - 1)] == hashes
    # Stretches of benchmark words within one text that are long enough for a phrase.
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = known[1:] != known[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(hashes)))
    use = known[begin] & (length >= phrases.lengths.min())
    begin, length = begin[use], length[use]
    if not len(begin):
        return none
    # One stretch after the other, each followed by the separator 1; 0 ends the whole.
    at = np.concatenate([[0], np.cumsum(length + 1)])
    source = np.arange(at[-1]) + np.repeat(begin - at[:-1], length + 1)
    symbols = np.append(symbol[np.minimum(source, len(hashes) - 1)] + 2, 0)
    symbols[at[1:] - 1] = 1
    index = FMIndex(symbols, len(phrases.vocabulary) + 2)
    low, high = index.search(phrases.words, phrases.lengths)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    return phrase, source[index.locate(rows)]


def _union(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (begin, end) rows as one row each."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[fresh, 0], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(spans) - 1)]], axis=1)


class Findings(NamedTuple):
    """For one text: its number of words, the words hit, the items found, and byte spans to remove."""

    n_words: int
    n_hit: int
    items: list[str]
    spans: list[tuple[int, int]]

    def contaminated(self) -> bool:
        """At least a twentieth of the words lie in benchmark phrases."""
        return self.n_hit > 0 and 20 * self.n_hit >= self.n_words


def search_texts(column: pa.Array, blocks: list[Phrases]) -> Iterator[Findings]:
    """Findings for each text of an Arrow column, in order."""
    for shard in text_blocks(column, SHARD_BYTES):
        words = find_words(shard)
        spans, items = [np.zeros((0, 2), np.int64)], {}
        for phrases in blocks:
            phrase, first = _occurrences(words.hashes, words.bounds, phrases)
            spans.append(np.stack([first, first + phrases.lengths[phrase]], axis=1) if len(phrase) else spans[0])
            text = np.searchsorted(words.bounds, first, "right") - 1
            for row, number in set(zip(text.tolist(), phrase.tolist())):
                items.setdefault(row, set()).update(phrases.items[number])
        found = np.concatenate(spans)
        text = np.searchsorted(words.bounds, found[:, 0], "right") - 1
        order = np.argsort(text, kind="stable")
        found, text = found[order], text[order]
        cut = np.searchsorted(text, np.arange(len(words.bounds)))
        for row, n_words in enumerate(np.diff(words.bounds).tolist()):
            if cut[row] == cut[row + 1]:
                yield Findings(n_words, 0, [], [])
                continue
            hit = _union(found[cut[row] : cut[row + 1]])
            begin, end = words.start[hit[:, 0]] - shard.offsets[row], words.end[hit[:, 1] - 1] - shard.offsets[row]
            yield Findings(n_words, int((hit[:, 1] - hit[:, 0]).sum()), sorted(items[row]), list(zip(begin.tolist(), end.tolist())))


def phrase_blocks(benchmark: DataFrame) -> list:
    """Broadcast phrase tables of the benchmark (item_id, text), each for at most about `BLOCK_CHARS` characters.

    Items without an id or without words are left out.
    """
    spark, blocks, rows, size = benchmark.sparkSession, [], [], 0
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    for item, text in items.toLocalIterator():
        rows.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            blocks.append(spark.sparkContext.broadcast(benchmark_phrases(rows)))
            rows, size = [], 0
    return [*blocks, spark.sparkContext.broadcast(benchmark_phrases(rows))]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items, spans and contaminated.

    A phrase is 13 consecutive words of an item, or the whole of a shorter
    item. `spans` are the merged byte ranges of the UTF-8 text that phrases
    cover. Null and wordless texts have no findings; repeated rows are each
    judged; an empty benchmark finds nothing.
    """
    blocks = phrase_blocks(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(search_texts(batch.column(1), [x.value for x in blocks]))
            arrays = [
                batch.column(0),
                pa.array([x.n_words for x in found], pa.int64()),
                pa.array([x.n_hit for x in found], pa.int64()),
                pa.array([x.items for x in found], pa.list_(pa.string())),
                pa.array([[{"first": a, "last": b} for a, b in x.spans] for x in found], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                pa.array([x.contaminated() for x in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_hit", "items", "spans", "contaminated"])

    schema = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<first: long, last: long>>, contaminated boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that are not contaminated, with their own columns."""
    blocks, at = phrase_blocks(benchmark), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not x.contaminated() for x in search_texts(batch.column(at), [x.value for x in blocks])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document of `documents` repeats items of `benchmark`."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")
