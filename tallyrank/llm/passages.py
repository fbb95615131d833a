"""Removal of passages that stand earlier in the corpus, by suffix arrays.

A passage is any string of 100 bytes. Every such window has an anchor, the
32 bytes in it with the smallest hash, so equal windows have equal anchors
wherever they are. Windows in a row with one anchor form a stretch of text. Only
stretches whose anchor occurs twice can hold a repeated window. Equal stretches
are told by their hashes and settled by their first occurrence; different ones with the same anchor are
sorted together by their suffixes, where equal windows become neighbours.
An anchor with very many different stretches is settled window by window
instead, by hash, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored
from tallyrank.llm.text import HASHED_BYTES, Block, hash_spans, hash_windows, text_blocks

WINDOW, ANCHOR = 100, 32
#: Different stretches of one anchor that are sorted together at most.
LARGEST_GROUP = 10_000
SORT_BYTES = 1 << 20
SPAN = "row_key long, first long, last long"
#: `place` holds the first byte of a stretch and, in its lowest bits, the length, which is below 2 * WINDOW.
STRETCH_NAMES = ["anchor", "content", "doc_id", "place", "row_key"]
STRETCH = ", ".join(f"{name} long" for name in STRETCH_NAMES)
LENGTH_BITS = 8
#: Stands for a null doc_id, after all others.
NO_ID = (1 << 63) - 1


def _ranks(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Places that sort `at` by the `depth` bytes from each position, eight at a time and only where still tied."""
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    word = np.lib.stride_tricks.sliding_window_view(padded, 8)
    order, tied, group = np.arange(len(at)), np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in range(0, depth, 8):
        value = np.ascontiguousarray(word[at[order[tied]] + offset]).view(">u8").ravel().astype(np.uint64)
        sort = np.lexsort((value, group[tied]))
        order[tied] = order[tied][sort]
        value, own = value[sort], group[tied]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    return order


def suffix_order(data: np.ndarray, wanted: np.ndarray | None = None, depth: int = WINDOW) -> np.ndarray:
    """Suffixes of `data`, sorted by their first `depth` bytes at least; the last byte must be 0.

    With `wanted`, a mask, these suffixes and those that give them their place; else all.

    Only suffixes that are smaller than their successor are compared. Reading
    the buckets of first bytes from small to large then puts every other suffix
    in place when its successor is passed.
    """
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    following = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    smaller = np.ones(n, bool)
    inner = following < n - 1
    smaller[inner] = data[following[inner]] < data[following[inner] + 1]
    direct = np.flatnonzero(smaller)
    if wanted is None:
        use = np.ones(n, bool)
    else:
        # Each wanted suffix needs those after it, as far as the next one that is sorted directly.
        until = direct[np.searchsorted(direct, np.arange(n))]
        use = np.maximum.accumulate(np.where(wanted, until, -1)) >= np.arange(n)
    direct = direct[use[direct]]
    direct = direct[_ranks(data, direct, depth)]
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        queue, ready = induced[byte], direct[cuts[byte] : cuts[byte + 1]]
        at = 0
        while at < len(queue) or ready is not None:
            if at < len(queue):
                part, at = queue[at], at + 1
            else:
                part, ready = ready, None
            order.append(part)
            before = part[part > 0] - 1
            before = before[use[before] & ~smaller[before]]
            if len(before):
                before = before[np.argsort(data[before], kind="stable")]
                values, first = np.unique(data[before], return_index=True)
                for value, piece in zip(values.tolist(), np.split(before, first[1:])):
                    induced[value].append(piece)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in `order`, counted up to `most`."""
    padded = np.concatenate([data, np.zeros(most, np.uint8)])
    shared, open_pairs = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for offset in range(most):
        open_pairs = open_pairs[padded[order[open_pairs] + offset] == padded[order[open_pairs - 1] + offset]]
        shared[open_pairs] += 1
    return shared


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor hash, first byte, byte after the last."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_windows(data, ANCHOR)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, size = WINDOW - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:n] == text[WINDOW - 1 :]
    fresh = np.ones(n, bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (text[1:n] != text[: n - 1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], n) + WINDOW - 1
    use = inside[first]
    return hashes[anchor[first[use]]], first[use], last[use]


def _stretch_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row_key, doc_id, text) to the hashes and the place of each stretch."""
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).fill_null(NO_ID).to_numpy()
        for block in text_blocks(batch.column(2), HASHED_BYTES):
            anchor, first, last = stretches(block.data, block.offsets)
            text = np.searchsorted(block.offsets, first, "right") - 1
            place = (first - block.offsets[text] << LENGTH_BITS) | (last - first)
            content = hash_spans(block.data, first, last)
            columns = [anchor.view(np.int64), content.view(np.int64), ids[block.first + text], place, keys[block.first + text]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], STRETCH_NAMES)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, those that repeat the first of equal ones, and the first ones that others share an anchor with.

    A repeated one has no anchor in the result. Stretches of the first and the
    last anchor of a task are all returned, since other tasks may hold more.
    """

    def batch_of(rows: np.ndarray, repeats: bool) -> pa.RecordBatch:
        columns = [pa.array(x) for x in rows]
        if repeats:
            columns[:2] = [pa.nulls(rows.shape[1], pa.int64())] * 2
        return pa.RecordBatch.from_arrays(columns, STRETCH_NAMES)

    held, shared, edge = np.zeros((5, 0), np.int64), False, None
    for batch in batches:
        if not len(batch):
            continue
        # The newest first stretch comes again, to compare what follows with it.
        rows = np.concatenate([held, np.stack([x.to_numpy() for x in batch.columns])], axis=1)
        edge = rows[0, 0] if edge is None else edge
        fresh = np.ones(rows.shape[1], bool)
        fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        head = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
        repeats = (rows[2:4] != rows[2:4, head]).any(axis=0)
        yield batch_of(rows[:, repeats], True)
        heads = rows[:, ~repeats]
        same = heads[0, 1:] == heads[0, :-1]
        use = np.append(same, False) | np.append(shared, same) | (heads[0] == edge)
        yield batch_of(heads[:, :-1][:, use[:-1]], False)
        held, shared = heads[:, -1:], use[-1]
    yield batch_of(held, False)


def _listed(column: pa.Array, block: Block, *names: str) -> tuple[np.ndarray, ...]:
    """A column with a list of structs for each text of a block: the text of each struct, then its fields."""
    column = column.slice(block.first, block.last - block.first)
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    fields = column.flatten()
    return np.repeat(np.arange(len(counts)), counts), *(fields.field(name).to_numpy() for name in names)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row_key, doc_id, text, wanted) to the texts of the wanted stretches."""
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).fill_null(NO_ID).to_numpy()
        for block in text_blocks(batch.column(2)):
            text, anchor, different, place = _listed(batch.column(3), block, "anchor", "different", "place")
            first, length = place >> LENGTH_BITS, place & (1 << LENGTH_BITS) - 1
            offsets = np.concatenate([[0], np.cumsum(length)])
            at = np.repeat(block.offsets[text] + first - offsets[:-1], length) + np.arange(offsets[-1])
            columns = [pa.array(x) for x in (anchor, different, ids[block.first + text], keys[block.first + text], first)]
            yield pa.RecordBatch.from_arrays([*columns, _binary(block.data[at], offsets)], ["anchor", "different", "doc_id", "row_key", "first", "text"])


def _later_windows(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """Spans of windows in (doc_id, row_key, first, text) rows that also start in an earlier one."""
    lengths = np.array([len(row[3]) + 1 for row in rows])
    begin = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(row[3] + b"\0" for row in rows), np.uint8)
    owner = np.repeat(np.arange(len(rows)), lengths)
    whole = np.arange(len(data)) + WINDOW < (begin + lengths)[owner]
    order = suffix_order(data, whole)
    order = order[whole[order]]
    group = np.cumsum(common_prefixes(data, order) < WINDOW)
    doc_id, first = (np.array([row[k] for row in rows], np.int64)[owner[order]] for k in (0, 2))
    start = first + order - begin[owner[order]]
    sort = np.lexsort((start, doc_id, group))
    later = np.zeros(len(order), bool)
    later[1:] = group[sort][1:] == group[sort][:-1]
    same = np.append(False, (doc_id[sort][1:] == doc_id[sort][:-1]) & (start[sort][1:] == start[sort][:-1]))
    at = np.sort(order[sort][later & ~same])
    if not len(at):
        return []
    runs = np.split(at, np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1)
    found = []
    for run in runs:
        row = rows[owner[run[0]]]
        shift = row[2] - begin[owner[run[0]]]
        found.append((row[1], int(run[0] + shift), int(run[-1] + shift) + WINDOW))
    return found


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, cut into parts between anchors, to spans."""
    rows, size, last = [], 0, None

    def spans() -> pa.RecordBatch:
        found = _later_windows(rows)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], ["row_key", "first", "last"])

    for batch in batches:
        for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "row_key", "first", "text"))):
            if anchor != last and size >= SORT_BYTES:
                yield spans()
                rows, size = [], 0
            rows.append(tuple(row))
            size, last = size + len(row[3]), anchor
    if rows:
        yield spans()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each stretch by its hash."""
    for batch in batches:
        for doc_id, row_key, first, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "first", "text"))):
            hashes = hash_windows(np.frombuffer(text, np.uint8), WINDOW)
            n = len(hashes)
            columns = [pa.array(hashes.view(np.int64)), pa.array([doc_id] * n, pa.int64()), pa.array([row_key] * n, pa.int64()), pa.array(np.arange(n) + first)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "row_key", "first"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (row_key, first, last) of `docs` (row_key, doc_id, text) that repeat earlier windows; they may overlap.

    Hashes of all stretches are sorted over the cluster, equal ones by their
    place in the corpus, so a passage that very many documents share spreads
    over many tasks. Only different stretches with one anchor travel as text.
    """
    hashes = docs.mapInArrow(_stretch_hashes, STRETCH)
    found = stored(hashes.repartitionByRange(*STRETCH_NAMES).sortWithinPartitions(*STRETCH_NAMES).mapInArrow(_settle, STRETCH))
    heads = found.where("anchor IS NOT NULL")
    contents = stored(heads.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "place")).alias("head"), F.count("*").alias("n")))
    apart = heads.join(contents.where("n > 1"), ["anchor", "content"]).where(F.struct("doc_id", "place") > F.col("head"))
    repeats = found.where("anchor IS NULL").select("row_key", "place").unionByName(apart.select("row_key", "place"))
    first = F.shiftright("place", LENGTH_BITS)
    spans = repeats.select("row_key", first.alias("first"), (first + F.col("place").bitwiseAND((1 << LENGTH_BITS) - 1)).alias("last"))

    groups = contents.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    wanted = heads.join(contents.join(groups, "anchor").drop("n"), ["anchor", "content"]).where(F.struct("doc_id", "place") == F.col("head"))
    wanted = stored(wanted.groupBy("row_key").agg(F.collect_set(F.struct("anchor", "place", "different")).alias("wanted")))
    texts = docs.join(wanted, "row_key").select("row_key", "doc_id", "text", "wanted")
    texts = texts.mapInArrow(_cut_stretches, "anchor long, different long, doc_id long, row_key long, first long, text binary")
    small = texts.where(F.col("different") <= LARGEST_GROUP).drop("different")
    spans = spans.unionByName(small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_groups, SPAN))
    windows = texts.where(F.col("different") > LARGEST_GROUP).mapInArrow(_windows, "window long, doc_id long, row_key long, first long")
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", "first")).alias("head"))
    later = windows.join(earliest, "window").where(F.struct("doc_id", "first") > F.col("head"))
    return spans.unionByName(later.select("row_key", "first", (F.col("first") + WINDOW).alias("last")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_removed, n_spans, and `kept`, the UTF-8 bytes that stay.

    A byte goes if a 100-byte string over it also starts earlier: in a smaller
    doc_id, or before it in the same document. All is judged on the input. Null
    texts count as empty, null ids come last, and rows that agree in doc_id and
    text have the same result.
    """
    own = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(own).groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                text, first, last = _listed(batch.column(2), block, "first", "last")
                begin, n = block.offsets[text], len(block.data)
                depth = np.bincount(begin + first, minlength=n + 1) - np.bincount(begin + last, minlength=n + 1)
                removed = np.cumsum(depth)[:n] > 0
                starts = removed & ~np.append(False, removed)[:n]
                edges = block.offsets[block.offsets < n]
                starts[edges] = removed[edges]
                gone, runs = (np.concatenate([[0], np.cumsum(x)])[block.offsets] for x in (removed, starts))
                counts = [pa.array(np.diff(x)) for x in (block.offsets, gone, runs)]
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids, *counts, _binary(block.data[~removed], block.offsets - gone)], names)

    return own.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document of `documents` repeats earlier passages, and a digest of what stays."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
