"""Search, nearest neighbours and resampling against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from tallyrank.llm import lexical, ordering, resampling, vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, item long, place string, score double"


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Texts of few different words, so that scores tie, with null, empty, wordless, repeated, giant-word and very long ones."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmnñ" for b in ("a", "o", "ié", "u7")]
    common = vocabulary[:12]
    found = [" ".join(draw.choice(common if draw.random() < 0.6 else vocabulary) for _ in range(draw.randrange(1, 60))) for _ in range(400)]
    found += [found[3].upper(), found[3], found[3], None, "", " .\n", "X" * 5000 + " ba bo", " ".join(draw.choice(vocabulary) for _ in range(30_000))]
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 1, 2, "x", 0.5) for row in [*texts, (None, "ba bo")]], SCHEMA).repartition(5).cache()


def plain_scores(texts, query):
    counted = {doc_id: collections.Counter(words(text)) for doc_id, text in texts}
    lengths = {doc_id: n.total() for doc_id, n in counted.items()}
    total, documents = sum(lengths.values()), sum(n > 0 for n in lengths.values())
    holders = collections.Counter(term for n in counted.values() for term in n)
    for doc_id, n in counted.items():
        norm = 75 + 25 * lengths[doc_id] * documents // total
        score = sum(
            math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1))) * (10**9 * n[term] // (1000 * n[term] + 12 * norm))
            for term in words(query) if term in n
        )
        if score > 0:
            yield -score, doc_id


@pytest.fixture(params=[10_000, 7])
def batch_rows(spark, request):
    """Tasks get their rows at once, or a few at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield request.param
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_documents(spark, docs, texts, monkeypatch, batch_rows):
    monkeypatch.setattr(lexical, "QUERY_CHARS", 4 * batch_rows)
    items = [(1, "BA bo ñu7 ba"), (2, texts[3][1]), (3, None), (4, "nowhere"), (5, ""), (6, "ba"), (6, "kié"), (None, "lo lo lo gu7"), (7, texts[5][1] + " nowhere")]
    found = collections.defaultdict(list)
    for row in lexical.search_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    expected = collections.defaultdict(list)
    for item, text in items:
        best = sorted(plain_scores(texts, text))[:20]
        expected[item] += [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items() if v}


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "ba")], "item_id long, text string")
    assert lexical.search_documents(docs.limit(0), items).count() == 0
    assert lexical.search_documents(docs, items.limit(0)).count() == 0


def test_impact_lists_read_in_small_steps(texts, monkeypatch):
    """The same best texts, whether lists are read at once or entry by entry."""
    queries = lexical.parse_queries(["ba bo gu7 ñié lo", texts[7][1]])
    block = next(iter(lexical.text_blocks(lexical.pa.array([text for _, text in texts]))))
    found = lexical.find_words(block)
    term, _, _ = lexical._occurrences(found, queries.vocabulary)
    corpus = lexical.Statistics(int((np.diff(found.bounds) > 0).sum()), len(found.hashes), np.bincount(term, minlength=len(queries.vocabulary)))
    lists = lexical.ImpactLists(found, queries, corpus)
    for terms, repeats in zip(queries.terms, queries.repeats):
        answers = []
        for step in (1, 7, 10_000):
            monkeypatch.setattr(lexical, "FIRST_READ", step)
            text, score = lists.best(terms, corpus.weights()[terms] * repeats, 5, 0)
            answers.append(sorted(zip((-score).tolist(), text.tolist()))[:5])
        assert answers[0] == answers[1] == answers[2] and len(answers[0]) == 5


def test_nearest_neighbours(spark):
    """Clusters, one vector a third of the rows share, vectors of other lengths, and rows without a usable vector."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 24))
    rows = [(k, (centres[k % 12] + 0.8 * draw.standard_normal(24)).tolist()) for k in range(4000)]
    rows += [(k, centres[0].tolist()) for k in range(4000, 6000)]
    rows += [(6000, None), (6020, [0.0] * 24), (6040, [float("nan")] * 24), (6060, [1.0, None] * 12), (6080, [float("inf")] + [1.0] * 23), (6100, []), (6120, [1.0, 2.0]), (6121, [3.0, 1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, rank int, query_id long").repartition(4)
    found = collections.defaultdict(list)
    for row in vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    matrix = np.array([x for _, x in rows[:6000]])
    hits = 0
    for query in range(0, 6000, 20):
        score = np.zeros(6000)
        for k in range(24):
            score += matrix[:, k] * matrix[query, k]
        best = [x for x in np.lexsort((np.arange(6000), -score)).tolist() if x != query][:20]
        answer = sorted(found.pop(query))
        assert [rank for rank, _, _ in answer] == list(range(1, 21))
        assert all(value == score[vec_id] for _, vec_id, value in answer)
        assert answer == [(rank, *x) for rank, x in enumerate(sorted((x[1:] for x in answer), key=lambda x: (-x[1], x[0])), 1)]
        hits += len(set(best) & {vec_id for _, vec_id, _ in answer})
    assert hits >= 0.9 * 300 * 20
    assert dict(found) == {6120: [(1, 6121, 5.0)]}
    assert vectors.nearest_neighbours(table.limit(0), table).count() == vectors.nearest_neighbours(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_resample(spark, docs, texts, longest):
    target = [(1, "BA bo ba bo gu7"), (2, None), (3, "X" * 5000)]

    def features(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[k : k + size]).encode()) % 10_000 for size in range(1, longest + 1) for k in range(len(found) - size + 1)]

    held = {doc_id: features(text) for doc_id, text in texts}
    s = collections.Counter(x for found in [*held.values(), features("ba bo")] for x in found)
    t = collections.Counter(x for _, text in target for x in features(text))
    gain = {x: math.floor(1000 * math.log((t[x] + 1) * (s.total() + 10_000) / ((s[x] + 1) * (t.total() + 10_000)))) for x in s}
    expected, order = {}, []
    for doc_id, text in texts:
        weight = sum(gain[x] for x in held[doc_id])
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = (len(held[doc_id]), weight, score)
        if len(words(text)) >= 20:
            order.append((-score, doc_id))
    drawn = {doc_id: rank for rank, (_, doc_id) in enumerate(sorted(order)[: len(order) // 10], 1)}
    found = {row.doc_id: row for row in resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string"), longest=longest).collect()}
    assert {k: (row.n_features, row.weight, row.score) for k, row in found.items() if k is not None} == expected
    assert {k: row["rank"] for k, row in found.items() if row["rank"]} == drawn
    assert len(found) == len(texts) + 1 and found[None]["rank"] is None
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_place_in_order(spark, monkeypatch):
    """Several chunks, digits and signs; equal keys keep different places."""
    monkeypatch.setattr(ordering, "CHUNK_BITS", 6)
    draw = random.Random(9)
    rows = [(draw.choice([7, -3, draw.randrange(-(10**12), 10**12)]), draw.randrange(-50, 5000)) for _ in range(3000)]
    found = ordering.place_in_order(spark.createDataFrame(rows, "a long, b long").repartition(7), "a", "b").collect()
    assert [(row.a, row.b) for row in sorted(found, key=lambda row: row.place)] == sorted(rows)
    assert sorted(row.place for row in found) == list(range(3000))
    same = ordering.place_in_order(spark.range(500).selectExpr("1 as a"), "a").collect()
    assert sorted(row.place for row in same) == list(range(500))
