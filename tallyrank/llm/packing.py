"""Packing of tokenised documents into fixed-length training sequences.

Documents become token ids inside the tasks that read them; only the lengths of
the pieces travel. Packing looks at lengths alone: a sequence length bounds how
many distinct ones exist, so their histogram is small for any corpus. The plan
made from it is a list of combinations of lengths with the number of times each
is used, and every piece finds its place from its rank among the pieces of its
length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Token ids of this many distinct words are remembered by a worker before it starts anew.
REMEMBERED_WORDS = 600_000
#: A worker that tokenised nothing for this many seconds forgets its words, so that the next job has the memory.
IDLE_SECONDS = 5
#: Pieces of one length are ranked in this many independent groups.
RANK_GROUPS = 256


class WordTokenizer:
    """Token ids by a vocabulary whose tokens never cross white space.

    Each distinct word is encoded once and remembered, which gives the same ids
    as encoding whole texts: the vocabulary drops white space and splits there.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {"": b""}
        self.idle = Timer(IDLE_SECONDS, self.forget)

    def forget(self) -> None:
        self.known = {"": b""}

    def start(self) -> None:
        """Keep what is known while a task runs."""
        self.idle.cancel()
        if self.idle.is_alive():
            self.idle.join()

    def stop(self) -> None:
        self.idle = Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(words)))
        parts = {word: self.parts(word) for word in new}
        stems = list(filterfalse(self.known.__contains__, set(chain.from_iterable(parts.values()))))
        for stem, encoded in zip(stems, self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)):
            self.known[stem] = array("I", encoded.ids).tobytes()
        for word, (stem, mark) in parts.items():
            self.known[word] = self.known[stem] + self.known[mark]
        return [b"".join(map(self.known.__getitem__, each)) for each in words]

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """The word in lower case, and the full stop or comma after its last letter: these are tokens of their own.

        A letter that becomes more than letters in lower case, such as İ, keeps the mark.
        """
        cut = len(word) - (word[-1] in ".," and word[-2:-1].lower().isalpha())
        stem = word[:cut]
        return stem.lower() if stem.isascii() else stem, word[cut:]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most `capacity` token ids, each document closed by `end_id`.

    Only documents longer than `capacity` are cut. `with_ids` adds the ids as a
    column `ids`. A null text counts as empty and gives one piece, the end id.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        tokenizer.start()
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, texts = [], [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        own = ids[at : at + width]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    ids = np.frombuffer(b"".join(columns[5]), "<i4")
                    offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)
        tokenizer.stop()

    schema = PIECES + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best, by subset sums over a bit set.

    Bit s of `reach` says that some choice of the available pieces sums to s.
    """
    everything, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(chunk, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & everything
            left, chunk = left - take, chunk * 2
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Minimum bin slack on a histogram of lengths: (times used, pieces of each length) until none is left.

    Each sequence takes the longest piece left and then the fullest feasible
    combination of the others; the same combination is used as often as the
    histogram allows.
    """
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        others = counts | {longest: counts[longest] - 1}
        chosen = fullest_combination(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in chosen.items())
        plan.append((times, chosen))
        for length, n in chosen.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For each run of ranks of one length: the sequences and offsets that it fills."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "n", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """`pieces` with the sequence and the offset where each is placed.

    `pieces` has the columns of `token_pieces` and may have more; no length may
    exceed `capacity`. Equal lengths are interchangeable, so ties change
    nothing about how full the sequences are. No pieces give no rows.
    """
    pieces = stored(pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")))
    sizes = stored(pieces.groupBy("length", "rank_group").agg(F.count("*").alias("pieces")))
    counts = {row[0]: row[1] for row in sizes.groupBy("length").agg(F.sum("pieces")).collect()}
    places = _places(plan_sequences(counts, capacity))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("pieces")
    own = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "ids_crc32")) - 1
    groups = sizes.select("length", "rank_group", before.alias("before"))
    ranked = pieces.withColumn("own_rank", own).join(groups, ["length", "rank_group"])
    ranked = ranked.withColumn("rank", F.col("own_rank") + F.col("before")).drop("own_rank", "before", "rank_group")
    names = [c for c in ranked.columns if c != "rank"]
    span = int(places["rank"].max(initial=0)) + max(counts.values(), default=0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"] * span + places["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length * span + rank, "right") - 1
            copy, slot = np.divmod(rank - places["rank"][at], places["n"][at])
            found = [pa.array(places["sequence"][at] + copy), pa.array(places["offset"][at] + slot * length)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + found, [*names, "sequence_id", "offset"])

    schema = ranked.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity), capacity)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The `documents` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
