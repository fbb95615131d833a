"""Removal of repeated lines by an exact set-similarity join.

A line is a set of shingles, five consecutive words each. Two lines match from
a Jaccard similarity of 0.8. Lines that reach it must share a shingle among
the first few of each when both are put in one order, rare shingles first; so
only these prefixes are joined, and lengths and positions rule out most pairs
before their sets are compared. Lines with equal sets are joined as one.

Any order gives the same matches. Rarity is taken from counts in a table of
fixed size, which keeps phrases that very many lines share out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.components import connected_components
from tallyrank.llm.near import BLOCK_MEMBER_BYTES, SHINGLE_WORDS, set_keys
from tallyrank.llm.storage import stored
from tallyrank.llm.text import HASHED_BYTES, Block, find_words, text_blocks, word_windows

COUNT_BITS = 17
#: Similarity in tenths, so that bounds are exact in whole numbers.
TENTHS = 8
#: What tells two lines apart in time: documents without an id come last.
PLACE = ("no_id", "doc_id", "row", "line")
#: How many of the first shared shingles of a set are compared to see whether two sets met before.
EARLIER = 8
#: Sets in a block on average at most, and the pairs or shingles that are compared at a time.
BLOCK_SETS, PAIRS_COST = 4096, 1 << 19
#: The filter of wanted lines has 2 to this power bits.
FILTER_BITS = 25


def line_block(block: Block) -> tuple[Block, np.ndarray]:
    """The lines of a block as texts of their own, and the number of the first line of each text."""
    breaks = np.flatnonzero(block.data == 10) + 1
    offsets = np.union1d(block.offsets, breaks)
    begins = np.searchsorted(offsets, block.offsets)
    return Block(0, len(offsets) - 1, block.data, offsets), begins


def line_shingles(lines: Block, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each line in order of `ranks`, the line of each, and where lines begin."""
    words = find_words(lines)
    windows = word_windows(words.hashes, words.bounds, SHINGLE_WORDS)
    place = (windows.text << COUNT_BITS) | ranks[windows.hashes >> np.uint64(64 - COUNT_BITS)]
    # One number holds the place and as much of the rest of the hash as fits; that nearly always settles the order.
    spare = 63 - COUNT_BITS - lines.last.bit_length()
    key = (place << spare) | ((windows.hashes << np.uint64(COUNT_BITS)) >> np.uint64(64 - spare)).astype(np.int64)
    order = np.argsort(key)
    key, hashes = key[order], windows.hashes[order]
    if ((key[1:] == key[:-1]) & (hashes[1:] != hashes[:-1])).any():
        order = np.lexsort((windows.hashes, place))
        hashes = windows.hashes[order]
    line = windows.text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line = hashes[fresh], line[fresh]
    return hashes, line, np.searchsorted(line, np.arange(lines.last + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0), HASHED_BYTES):
            words = find_words(line_block(block)[0])
            hashes = word_windows(words.hashes, words.bounds, SHINGLE_WORDS).hashes
            total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each hash range, rare ones first, by how often its shingles occur; the number of ranges is fixed."""
    total = np.zeros(1 << COUNT_BITS, np.int64)
    found = docs.select("text").mapInArrow(_count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    ranks = np.empty_like(total)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total))
    return ranks


def read_lines(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Every line with words, with the prefix of its ordered shingles; a text without any has one row with `size` 0.

    `row` tells rows of `docs` apart, `row_key` is a hash of doc_id and text.
    Lines that repeat the shingles of a line read shortly before have no prefix.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            seen: set[int] = set()
            for block in text_blocks(batch.column(2), HASHED_BYTES):
                lines, begins = line_block(block)
                hashes, line, bounds = line_shingles(lines, ranks.value)
                size, keys = np.diff(bounds), set_keys(hashes, bounds)
                text = np.minimum(np.searchsorted(begins, np.arange(len(size)), "right") - 1, block.last - block.first - 1)
                wordless = np.setdiff1d(np.arange(block.last - block.first), text[size > 0])
                some = np.flatnonzero(size)
                prefix = np.zeros_like(size)
                fresh = some[np.sort(np.unique(keys[some], return_index=True)[1])]
                fresh = fresh[[key not in seen for key in keys[fresh].tolist()]] if len(fresh) else fresh
                seen.update(keys[fresh].tolist())
                prefix[fresh] = size[fresh] - -(-TENTHS * size[fresh] // 10) + 1
                kept = np.arange(len(hashes)) - bounds[line] < prefix[line]
                text_of = np.concatenate([text[some], wordless])
                ends = np.concatenate([[0], np.cumsum(prefix[some]), np.full(len(wordless), prefix[some].sum())]).astype(np.int32)
                nothing = np.zeros(len(wordless), np.int64)
                columns = [batch.column(k).slice(block.first, block.last - block.first).take(pa.array(text_of)) for k in (0, 1)]
                columns += [pa.array(x) for x in (text_of + row, np.append(some - begins[text[some]], nothing), np.append(keys[some], nothing), np.append(size[some], nothing))]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[kept].view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "row", "line", "shingles", "size", "prefix"])
                row += block.last - block.first

    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return own.mapInArrow(read, "doc_id long, row_key long, row long, line long, shingles long, size long, prefix array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches in order of their first column, cut anew so that its equal values stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            group = batch.column(0).to_numpy()
            start = int(np.searchsorted(group, group[-1]))
            if start:
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
                held = []
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _pairs(group: np.ndarray, cost: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i before j, of equal neighbours in `group`, some at a time; a pair costs `cost[i]`."""
    others = np.searchsorted(group, group, "right") - np.arange(len(group)) - 1
    total = np.concatenate([[0], np.cumsum(others * cost)])
    i = 0
    while i < len(group):
        end = max(i + 1, int(np.searchsorted(total, total[i] + PAIRS_COST, "right")) - 1)
        left = np.repeat(np.arange(i, end), others[i:end])
        first = np.cumsum(others[i:end]) - others[i:end]
        yield left, left + 1 + np.arange(len(left)) - np.repeat(first, others[i:end])
        i = end


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows (shingle, shingles, size, place) whose shingle is also in another set of fitting size, each once."""
    for rows in _whole_groups(batches):
        shingle, shingles, size = (rows.column(k).to_numpy() for k in range(3))
        order = np.lexsort((shingles, size, shingle))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(shingle[order]) != 0) | (np.diff(shingles[order]) != 0)
        order = order[fresh]
        # In order of size, the nearest size is next to each row.
        fits = (np.diff(shingle[order]) == 0) & (size[order[:-1]] * 10 >= size[order[1:]] * TENTHS)
        yield from rows.take(pa.array(order[np.append(fits, False) | np.append(False, fits)])).to_batches()


def _first_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, shingles, size, place, earlier) to the (shingle, shingles, size) of sets that may meet another there first."""
    for rows in _whole_groups(batches):
        shingle, _, size, place = (rows.column(k).to_numpy() for k in range(4))
        earlier = rows.column(4).combine_chunks().flatten().to_numpy().reshape(-1, EARLIER)
        needed = np.zeros(len(shingle), bool)
        for i, j in _pairs(shingle, np.ones(len(shingle), np.int64)):
            # Jaccard t needs an overlap of t / (1 + t) of both sizes; what follows the shared shingle must allow it.
            fits = np.minimum(size[i], size[j]) * 10 >= np.maximum(size[i], size[j]) * TENTHS
            fits &= np.minimum(size[i] - place[i], size[j] - place[j]) * (10 + TENTHS) >= (size[i] + size[j]) * TENTHS
            i, j = i[fits], j[fits]
            met = np.zeros(len(i), bool)
            for a in range(EARLIER):
                for b in range(EARLIER):
                    met |= (earlier[i, a] == earlier[j, b]) & (earlier[i, a] != 0)
            needed[i[~met]] = needed[j[~met]] = True
        yield from rows.select([0, 1, 2]).filter(pa.array(needed)).to_batches()


def _spanning(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member of each component, after `label` and the links (i, j) are joined."""
    i, j = np.append(i, np.arange(len(label))), np.append(j, label)
    while True:
        low, joined = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(joined, i, low)
        np.minimum.at(joined, j, low)
        joined = joined[joined]
        if (joined == label).all():
            return label
        label = joined


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each cell; per set with links: how many, the earliest line among them, and a set they lead to.

    Sets that share several shingles meet in several cells; only the first
    shingle in common counts. Sets of one block meet where `low` equals `high`.
    """
    for rows in _whole_groups(batches):
        rows = rows.sort_by([(name, "ascending") for name in ("cell", *PLACE)])
        cell, shingle, block, split = (rows.column(name).to_numpy() for name in ("cell", "shingle", "block", "split"))
        members = rows.column("members").to_pylist()
        size = np.array([len(x) // 8 for x in members])
        bounds = np.concatenate([[0], np.cumsum(size)])
        hashes = np.frombuffer(b"".join(members), np.int64)
        distinct, number = np.unique(hashes, return_inverse=True)
        codes = np.sort(np.repeat(np.arange(len(size)), size) * len(distinct) + number)
        links, earliest, label = np.zeros(len(size), np.int64), np.full(len(size), len(size)), np.arange(len(size))
        for i, j in _pairs(cell, size):
            fits = (np.minimum(size[i], size[j]) * 10 >= np.maximum(size[i], size[j]) * TENTHS) & ((block[i] != block[j]) == split[i])
            i, j = i[fits], j[fits]
            if not len(i):
                continue
            begin = np.cumsum(size[i]) - size[i]
            at = np.arange(size[i].sum()) + np.repeat(bounds[i] - begin, size[i])
            wanted = np.repeat(j, size[i]) * len(distinct) + number[at]
            held = codes[np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)] == wanted
            both = np.add.reduceat(held, begin, dtype=np.int64)
            first = np.minimum.reduceat(np.where(held, at, len(hashes) - 1), begin)
            similar = (both * (10 + TENTHS) >= (size[i] + size[j]) * TENTHS) & (hashes[first] == shingle[i])
            i, j = i[similar], j[similar]
            links += np.bincount(i, minlength=len(size)) + np.bincount(j, minlength=len(size))
            np.minimum.at(earliest, i, j)
            np.minimum.at(earliest, j, i)
            label = _spanning(label, i, j)
        some = pa.array(np.flatnonzero(links))
        shingles, nearest = rows.column("shingles"), rows.select(list(PLACE)).take(pa.array(earliest[links > 0]))
        found = {"shingles": shingles.take(some), "joined": shingles.take(pa.array(label[links > 0])), "links": pa.array(links[links > 0])}
        yield from pa.table(found | {name: nearest.column(name) for name in PLACE}).to_batches()


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each range of hashes that holds one of `keys` (key); its size is fixed."""
    word = F.shiftrightunsigned("key", 64 - FILTER_BITS + 6).alias("word")
    bits = keys.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(key, %d) & 63 as int)))" % (64 - FILTER_BITS)).alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return words


def _passes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    cell = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (words.view(np.uint64)[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def line_members(docs: DataFrame, sets: DataFrame, ranks: Broadcast) -> DataFrame:
    """The ordered shingles of each of `sets` (shingles, row_key), and of a few others, as (shingles, members).

    Texts are read again where they lie, and a filter of fixed size tells most of those that hold none.
    """
    words = docs.sparkSession.sparkContext.broadcast(key_filter(sets.select(F.explode(F.array("shingles", "row_key")).alias("key"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).filter(pa.array(_passes(batch.column(0).to_numpy(), words.value)))
            for block in text_blocks(texts, HASHED_BYTES):
                hashes, _, bounds = line_shingles(line_block(block)[0], ranks.value)
                keys = set_keys(hashes, bounds)
                some = np.flatnonzero((keys != 0) & _passes(keys, words.value))
                members = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in some]
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(members, pa.binary())], ["shingles", "members"])

    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(read, "shingles long, members binary")


def matching_lines(docs: DataFrame, lines: DataFrame, first: DataFrame, ranks: Broadcast) -> DataFrame:
    """Different shingle sets whose similarity is high enough: how many others match each, the earliest of them, and a set they lead to.

    A set may have several rows, whose `links` add up. `first` has the earliest line of each set.
    """
    tokens = lines.select("shingles", "size", F.posexplode("prefix").alias("place", "shingle")).select("shingle", "shingles", F.col("size").cast("int"), F.col("place"))
    shared = stored(tokens.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_shared_shingles, tokens.schema))
    order = F.array_sort(F.collect_list(F.struct("place", "shingle"))).alias("order")
    sets = shared.groupBy("shingles", "size").agg(order).select("shingles", "size", F.slice("order.shingle", 1, EARLIER).alias("head"), F.posexplode("order").alias("at", "own"))
    earlier = F.array(*[F.when(F.col("at") > k, F.get("head", F.lit(k))).otherwise(0) for k in range(EARLIER)]).alias("earlier")
    sets = sets.select("own.shingle", "shingles", "size", "own.place", earlier)
    met = stored(sets.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_first_meetings, "shingle long, shingles long, size int"))
    wanted = stored(met.select("shingles").distinct().join(first.select("shingles", "row_key", *(f"first.{name}" for name in PLACE)), "shingles"))
    members = line_members(docs, wanted, ranks).dropDuplicates(["shingles"])
    members = stored(wanted.drop("row_key").join(members, "shingles"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") * 8 / BLOCK_MEMBER_BYTES)).alias("blocks")
    dealt = met.join(met.groupBy("shingle").agg(blocks), "shingle").withColumn("block", F.expr("pmod(xxhash64(shingles, shingle), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cell = F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    dealt = dealt.select(cell, "shingle", "shingles", "block", (F.col("block") != F.col("other")).alias("split"))
    compared = dealt.join(members, "shingles").select("cell", "shingle", "block", "split", "shingles", "members", *PLACE)
    compared = compared.repartition("cell").sortWithinPartitions("cell")
    return compared.mapInArrow(_count_links, "shingles long, joined long, links long, no_id boolean, doc_id long, row long, line long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, class_id, n_lines, n_links, removed_lines.

    A line is removed if a line before it, by doc_id and then line number,
    matches it; all lines are judged on the input. `n_lines` counts lines with
    words; others never match. `n_links` adds up how many different texts each
    of them matches. Documents that matching lines connect, also by way of others,
    are one class; `class_id` is its smallest doc_id. Line numbers start at 0.
    Null ids come last.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs))
    lines = stored(read_lines(docs, ranks))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "line")
    first = stored(lines.where("size > 0").groupBy("shingles").agg(F.min(place).alias("first"), F.min("row_key").alias("row_key"), F.count("*").alias("times")))
    matches = stored(matching_lines(docs, lines, first, ranks))
    linked = matches.groupBy(F.col("shingles").alias("a")).agg(F.min(F.struct(*PLACE)).alias("linked"), F.sum("links").alias("links"))
    judged = first.join(linked, first["shingles"] == linked["a"], "left").where("times > 1 OR links > 0")
    judged = stored(judged.select("shingles", F.least("first", "linked").alias("earliest"), F.coalesce("links", F.lit(0)).alias("links")))
    found = lines.drop("prefix", "row_key", "size").join(judged, "shingles")
    removed = F.when(place > F.col("earliest"), F.col("line").cast("int"))
    repeated = found.groupBy("row").agg(F.sum("links").alias("links"), F.array_sort(F.collect_list(removed)).alias("removed"), F.collect_set("shingles").alias("found"))
    own = lines.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.count_if(F.col("size") > 0).alias("n_lines"))
    rows = stored(
        own.join(repeated, "row", "left").select(
            "row",
            "doc_id",
            "n_lines",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
            F.coalesce("found", F.array().cast("array<long>")).alias("shared"),
        )
    )
    # The shared lines of one document belong together as much as lines that match.
    together = rows.select(F.array_min("shared").alias("a"), F.explode("shared").alias("b")).where("a != b").distinct()
    components = connected_components(matches.select(F.col("shingles").alias("a"), F.col("joined").alias("b")).where("a != b").unionByName(together))
    connected = rows.where("size(shared) > 0").withColumn("node", F.array_min("shared")).join(components, "node", "left")
    connected = stored(connected.withColumn("component", F.coalesce("component", "node")).drop("node", "shared"))
    classes = stored(connected.groupBy("component").agg(F.min("doc_id").alias("class_id")))
    columns = ["doc_id", "class_id", "n_lines", "n_links", "removed_lines"]
    alone = rows.where("size(shared) = 0").withColumn("class_id", F.col("doc_id"))
    return connected.join(classes, "component").select(columns).unionByName(alone.select(columns))


def repeated_lines_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which lines of each document of `documents` repeat earlier ones."""
    return repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
