"""Near-duplicate documents by weighted minimum hashing with darts.

A document is a set of shingles, five consecutive words each, with a weight.
Every shingle is a region as wide as its weight, and the same hashed darts are
thrown at it in every document: each lands at a width, a time and a signature
coordinate. A coordinate keeps its earliest dart. Two documents keep the same
one with a probability equal to their weighted Jaccard similarity, and a
document only throws as many darts as fill its coordinates.

Signatures are cut into bands. Documents that agree in a band are candidates,
and a link is verified on the whole shingle sets. Documents with equal shingle
sets are one class from the start, so copies are never compared. The groups are
the connected components of the links among all candidates. To find them, every
document is first compared with a few others of its bucket: the two ends and the
one that meets most documents, often the original of the rest. Only where that
leaves a bucket in several components are all its members compared, block by
block, and only across components, since other links would change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.components import connected_components
from tallyrank.llm.storage import stored
from tallyrank.llm.text import find_words, mix, text_blocks, word_windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
#: The first slice of time ends at 2 to this power, each later one at twice the time before.
FIRST_SLICE = -12
#: What a block of a bucket holds on average at most: sets, and bytes of their members.
BLOCK_SETS, BLOCK_MEMBER_BYTES = 256, 1 << 23
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities, for drawing a count from a uniform number."""
    k = np.arange(int(mean + 12 * mean**0.5 + 12))
    logs = k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Signature of each weighted set; row i for the elements whose `owner` is i, in order of owner.

    Elements of one set must differ and have weights above 0. The rows of empty
    sets are filled with the largest value.
    """
    first = np.full((owners, coordinates), _EMPTY)
    flat = first.reshape(-1)
    # One cell for each unit of width; the last may be used in part.
    cells = np.ceil(weights).astype(np.int64)
    cell_owner = np.repeat(owner, cells)
    unit = np.arange(len(cell_owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    width = np.repeat(weights, cells) - unit
    cell = mix(np.repeat(elements, cells) + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    slice_number = 0
    while len(cell):
        duration = 2.0 ** (FIRST_SLICE + max(0, slice_number - 1))
        key = mix(cell ^ np.uint64(slice_number + 1))
        darts = np.searchsorted(_poisson_steps(duration), (key >> np.uint64(11)) / 2.0**53, "right")
        hit = np.flatnonzero(darts)
        number = np.arange(darts[hit].sum()) - np.repeat(np.cumsum(darts[hit]) - darts[hit], darts[hit])
        at = np.repeat(hit, darts[hit])
        dart = mix(key[at] + (number + 1).astype(np.uint64))
        inside = (mix(dart) >> np.uint64(11)) / 2.0**53 < width[at]
        dart, at = dart[inside], at[inside]
        # Slice, then time within it, then what tells the dart from others.
        value = (np.uint64(slice_number) << np.uint64(58)) | (dart >> np.uint64(6))
        coordinate = (mix(dart ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(coordinates)).astype(np.int64)
        np.minimum.at(flat, cell_owner[at] * coordinates + coordinate, value)
        slice_number += 1
        if slice_number > 3:
            open_sets = (first == _EMPTY).any(axis=1)[cell_owner]
            cell, cell_owner, width = cell[open_sets], cell_owner[open_sets], width[open_sets]
    return mix(first)


def _shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: number of texts, then the distinct shingles in order of text, their texts and bounds."""
    for block in text_blocks(column):
        words = find_words(block)
        windows = word_windows(words.hashes, words.bounds, SHINGLE_WORDS)
        order = np.lexsort((windows.hashes, windows.text))
        hashes, text = windows.hashes[order], windows.text[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[fresh], text[fresh]
        n = block.last - block.first
        yield n, hashes, text, np.searchsorted(text, np.arange(n + 1))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole shingle set; 0 for a text without words."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)))])
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + size), 0).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, row_key, text) to (doc_id, row_key, shingles, bands): the set's key and a hash of each band."""
    for batch in batches:
        keys, bands = [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.int64)]
        for n, hashes, text, bounds in _shingles(batch.column(2)):
            signature = dart_signatures(hashes, np.ones(len(hashes)), text, n).reshape(n, BANDS, ROWS)
            joined = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for row in range(ROWS):
                joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
            keys.append(set_keys(hashes, bounds))
            bands.append(joined.view(np.int64))
        bands = np.concatenate(bands)
        offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
        arrays = [batch.column(0), batch.column(1), pa.array(np.concatenate(keys)), pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row_key", "shingles", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (shingles, members): the set's key and the sorted set as 32-bit numbers."""
    for batch in batches:
        for _, hashes, text, bounds in _shingles(batch.column(0)):
            short = (hashes >> np.uint64(32)).astype("<u4")
            members = [np.sort(short[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(hashes, bounds)), pa.array(members, pa.binary())], ["shingles", "members"])


def similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs (a, b, members_a, members_b) whose sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            left, right = np.frombuffer(left, "<u4"), np.frombuffer(right, "<u4")
            both = len(np.intersect1d(left, right))
            keep.append(both >= SIMILARITY * (len(left) + len(right) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def join_blocks(rows: pa.Table) -> pa.Table:
    """Compare blocks `low` and `high` of a bucket; rows are (low, high, block, label, members).

    Returns links (a, b) between labels of similar sets, only as many as it takes to join them.
    """
    rows = rows.sort_by("block")
    block, label = rows.column("block").to_numpy(), rows.column("label").to_numpy()
    members = rows.column("members").to_pylist()
    size = np.array([len(x) // 4 for x in members])
    bounds = np.concatenate([[0], np.cumsum(size)])
    distinct, place = np.unique(np.frombuffer(b"".join(members), "<u4"), return_inverse=True)
    group = np.unique(label, return_inverse=True)[1]
    first = int(np.searchsorted(block, rows.column("high")[0].as_py()))
    links = []
    for i in np.flatnonzero(block == rows.column("low")[0].as_py()):
        fits = np.minimum(size[first:], size[i]) >= SIMILARITY * np.maximum(size[first:], size[i])
        if not (fits & (group[first:] != group[i])).any():
            continue
        held = np.zeros(len(distinct), np.int32)
        held[place[bounds[i] : bounds[i + 1]]] = 1
        both = np.add.reduceat(held[place[bounds[first] :]], bounds[first:-1] - bounds[first])
        for j in first + np.flatnonzero(both >= SIMILARITY * (size[i] + size[first:] - both)):
            if group[j] != group[i]:
                links.append((label[i], label[j]))
                group[group == group[j]] = group[i]
    return pa.table({name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate("ab")})


def _similar_components(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Shingle sets that share a band with others, as (node, component)."""
    heads = sketches.where("shingles != 0").groupBy("shingles").agg(F.min("row_key").alias("row_key"))
    sets = stored(sketches.join(heads, ["shingles", "row_key"]).dropDuplicates(["shingles"]).select("shingles", F.explode("bands").alias("band")))
    # Each band puts sets in an order of its own, so most sets meet different ends in different bands.
    mixed = F.col("shingles").bitwiseXOR(F.col("band"))
    buckets = sets.groupBy("band").agg(F.min(mixed).alias("low"), F.max(mixed).alias("high"), F.count("*").alias("size")).where("low < high")
    buckets = stored(buckets.select("band", "size", *(F.col(end).bitwiseXOR(F.col("band")).alias(end) for end in ("low", "high"))))
    near = sets.join(buckets, "band").select("shingles", F.explode(F.array("low", "high")).alias("end"))
    # In a bucket of up to three, the ends already meet everyone.
    crowded = stored(sets.join(buckets.where("size > 3").select("band", "size"), "band"))
    met = stored(crowded.groupBy("shingles").agg(F.sum("size").alias("met")))
    hubs = stored(crowded.join(met, "shingles").groupBy("band").agg(F.max(F.struct("met", "shingles")).alias("hub")).select("band", "hub.shingles"))
    near = near.unionByName(crowded.join(hubs.withColumnRenamed("shingles", "end"), "band").select("shingles", "end")).where("shingles != end")
    pairs = stored(near.select(F.least("shingles", "end").alias("a"), F.greatest("shingles", "end").alias("b")).distinct())
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("shingles")).distinct().join(heads, "shingles").select("row_key").distinct())
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(wanted, "row_key", "left_semi")
    members = stored(texts.select("text").mapInArrow(_shingle_sets, "shingles long, members binary").dropDuplicates(["shingles"]))
    left, right = (members.select(F.col("shingles").alias(x), F.col("members").alias(f"members_{x}")) for x in "ab")
    links = pairs.join(left, "a").join(right, "b").select("a", "b", "members_a", "members_b").mapInArrow(similar_sets, "a long, b long")
    return _join_within_buckets(crowded.select("band", "shingles"), members, connected_components(links))


def _join_within_buckets(crowded: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """`components` (node, component) after all sets of a bucket in `crowded` (band, shingles) are compared across components."""
    labels = crowded.select("shingles").distinct().join(members.select("shingles", F.length("members").alias("bytes")), "shingles")
    labels = labels.join(components, F.col("shingles") == F.col("node"), "left").select("shingles", "bytes", F.coalesce("component", "shingles").alias("label"))
    labelled = stored(crowded.join(stored(labels), "shingles"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / BLOCK_MEMBER_BYTES)).alias("blocks")
    divided = stored(labelled.groupBy("band").agg(blocks, F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("band", "blocks"))
    if divided.isEmpty():
        return components
    dealt = labelled.join(divided, "band").withColumn("block", F.expr("pmod(xxhash64(shingles, band), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "label", "shingles")
    compared = dealt.join(members, "shingles").drop("shingles").groupBy("band", "low", "high")
    joined = connected_components(stored(compared.applyInArrow(join_blocks, "a long, b long").distinct()))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    # A set without links so far is a component of its own, under its own number.
    everyone = components.unionByName(labels.where("shingles = label").select(F.col("shingles").alias("node"), F.col("label").alias("component"))).distinct()
    return everyone.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, class_id, kept, and row_key, a hash of doc_id and text.

    Documents of a class are linked by a Jaccard similarity of at least 0.8 on
    five-word shingles (a text of fewer words is one shingle); class_id is the
    smallest doc_id of the class, and that document is kept. Texts without
    words, null ones included, are in no class but their own. Rows that agree
    in doc_id and text count as one document. A null doc_id comes after all others.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sketches = stored(own.mapInArrow(_sketch, "doc_id long, row_key long, shingles long, bands array<long>"))
    components = _similar_components(docs, sketches)
    rows = sketches.select("doc_id", "row_key", "shingles")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    sets = stored(rows.where("shingles != 0").groupBy("shingles").agg(first))
    sets = sets.join(components, sets["shingles"] == components["node"], "left").withColumn("component", F.coalesce("component", "shingles"))
    classes = sets.groupBy("component").agg(F.min("first").alias("first"))
    heads = stored(stored(sets.select("shingles", "component")).join(stored(classes), "component").select("shingles", "first.doc_id", "first.row_key"))
    heads = heads.select("shingles", F.col("doc_id").alias("head_id"), F.col("row_key").alias("head_key"))
    return rows.join(heads, "shingles", "left").select(
        "doc_id",
        F.when(F.col("shingles") == 0, F.col("doc_id")).otherwise(F.col("head_id")).alias("class_id"),
        ((F.col("shingles") == 0) | (F.col("row_key") == F.col("head_key"))).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with their own columns."""
    kept = stored(near_duplicates(docs).where("kept").select("row_key"))
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return packed.join(kept, "row_key", "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates that each document of `documents` belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "class_id", "kept")
