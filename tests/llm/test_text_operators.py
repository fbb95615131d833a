"""Each text operator against a plain version of what it promises, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyrank.llm import contamination, exact, language, lines, near, packing, passages, surrogates, toxicity, urls

SCHEMA = "doc_id long, text string, digest string, kept boolean"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(text, size=5):
    found = words(text)
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def prose(seed, n):
    """Made-up words, so that no two seeds share a phrase."""
    draw = random.Random(seed)
    return [f"{draw.choice('bdfgkmnpst')}{draw.choice('aeiouéñ')}{draw.randrange(900)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, repeated lines, null and empty texts, a null id, a repeated row and one long text."""
    base, other = prose(1, 120), prose(2, 90)
    near_copy = base.copy()
    near_copy[60] = "changed"
    text = "\n".join(" ".join(base[k : k + 12]) for k in range(0, 120, 12))
    return [
        (1, text), (2, text), (3, text.replace(" ", "  ")), (4, " ".join(near_copy)), (5, " ".join(other)), (5, " ".join(other)),
        (6, None), (7, ""), (8, " \n\t"), (9, "two words"), (10, "Two words!"), (None, " ".join(prose(3, 40))),
        (11, " ".join(prose(4, 30)) + "\n" + text.split("\n")[3] + " more"), (12, " ".join(prose(5, 20_000))),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "x", True) for row in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, docs, rows, nothing):
    index = exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", 4)
    found = exact.deduplicate(docs, index).collect()
    plain = collections.defaultdict(list)
    for doc_id, text in rows:
        plain[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for row in found:
        group = next(x for text, x in plain.items() if hashlib.sha256(text.encode()).hexdigest() == row.text_sha256)
        assert (row.keep_id, row.group_size) == (min((x for x in group if x is not None), default=None), len(group))
    assert len(found) == len(rows) and sum(row.kept for row in found) == len(plain)
    again = exact.deduplicate(docs, index).collect()
    assert not any(row.kept for row in again) and spark.table(index.name).count() == len(plain)
    assert exact.drop_duplicates(docs, exact.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", 4)).count() == len(plain)
    assert exact.deduplicate(nothing, index).count() == 0
    with exact.new_index(spark) as other:
        ranged = exact.deduplicate(docs, other, 3)
        assert exact.deduplicate(docs, other, 2).where("kept").isEmpty()
    assert not spark.catalog.tableExists(other.name)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collections.Counter(map(tuple, ranged.select(columns).collect())) == collections.Counter(tuple(row[c] for c in columns) for row in found)


def test_near_duplicates(docs, nothing):
    found = {row.doc_id: row.class_id for row in near.near_duplicates(docs).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 5)] == [1, 1, 1, 1, 5]
    assert [found[k] for k in (6, 7, 8, 9, 10, 11, 12, None)] == [6, 7, 8, 9, 9, 11, 12, None]
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 5, 6, 7, 8, 9, 11, 12]
    assert near.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_large_groups(spark):
    """Made-up copies that resemble one original more than each other, and a chain in which only neighbours are similar."""
    original, chain, draw = prose(21, 300), prose(22, 1500), random.Random(23)
    texts = [original] + [[f"x{k}y{at}" if at in changed else word for at, word in enumerate(original)] for k in range(300) for changed in [draw.sample(range(2, 298), 5)]]
    texts += [chain[k : k + 200] for k in range(0, 1300, 13)]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    sets, buckets = [shingles(text) for _, text in rows], collections.defaultdict(list)
    for batch in near._sketch([pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows])] * 2 + [pa.array([text for _, text in rows])], ["doc_id", "row_key", "text"])]):
        for doc_id, bands in zip(batch.column("doc_id").to_pylist(), batch.column("bands").to_pylist()):
            for band in bands:
                buckets[band].append(doc_id)
    label = list(range(len(rows)))
    for a, b in sorted({pair for bucket in buckets.values() for pair in itertools.combinations(bucket, 2)}):
        if label[a] != label[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == dict(enumerate(label))
    assert label.count(0) > 290


def test_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Sets of consecutive numbers, similar only to their neighbours, in two chains and one bucket."""
    monkeypatch.setattr(near, "BLOCK_SETS", 7)
    starts = [*range(0, 240, 8), *range(1000, 1240, 8)]
    members = spark.createDataFrame([(k, np.arange(start, start + 100, dtype="<u4").tobytes()) for k, start in enumerate(starts)], "shingles long, members binary")
    nothing = spark.createDataFrame([], "node long, component long")
    found = near._join_within_buckets(members.selectExpr("5L band", "shingles"), members, nothing).collect()
    assert {row.node: row.component for row in found} == {k: 0 if k < 30 else 30 for k in range(60)}


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    elements = draw.integers(1, 1 << 62, 400).astype(np.uint64)
    left, right = draw.uniform(0.2, 3, 400), draw.uniform(0.2, 3, 400)
    signature = near.dart_signatures(np.tile(elements, 2), np.append(left, right), np.repeat([0, 1], 400), 2, 4000)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.04


def test_repeated_lines(docs, nothing, rows):
    places = [(doc_id, k, frozenset(shingles(line))) for doc_id, text in sorted(set(rows), key=lambda x: (x[0] is None, x[0])) for k, line in enumerate((text or "").split("\n")) if words(line)]
    removed = collections.defaultdict(list)
    for at, (doc_id, k, line) in enumerate(places):
        if any(len(line & x) >= 0.8 * len(line | x) for _, _, x in places[:at]):
            removed[doc_id].append(k)
    for row in lines.repeated_lines(docs).collect():
        if row.doc_id != 5:
            assert row.removed_lines == removed[row.doc_id], row.doc_id
    assert removed[2] and removed[11] == [1]
    assert lines.repeated_lines(nothing).count() == 0


def test_documents_connected_by_lines_are_one_class(spark):
    """Made-up lines: 2 shares one with 1 and another with 3, and 5 nearly repeats one of 4."""
    a, b, c, d = (" ".join(prose(seed, 40)) for seed in (31, 32, 33, 34))
    texts = {1: a, 2: f"{a}\n{b}", 3: f"{c}\n{b}", 4: d, 5: f"{d} more", 6: "alone here"}
    found = lines.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_links_in_large_groups_are_counted_not_listed(spark, monkeypatch):
    """Made-up variants of one line, with one or two words changed; many, but not all, match each other."""
    original, draw = prose(41, 100), random.Random(42)
    texts = [original] + [[f"v{k}w{at}" if at in changed else word for at, word in enumerate(original)] for k in range(300) for changed in [draw.sample(range(100), 1 + k % 2)]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string").repartition(3).cache()
    sets, matches = [shingles(" ".join(text)) for text in texts], collections.defaultdict(list)
    for a, b in itertools.combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            matches[a].append(b)
            matches[b].append(a)
    expected = {k: (len(matches[k]), [0] if any(x < k for x in matches[k]) else []) for k in range(len(sets))}
    stored, written = lines.stored, []

    def counted(df):
        table = stored(df)
        written.append(table.count())
        return table

    monkeypatch.setattr(lines, "stored", counted)
    for size in (lines.BLOCK_SETS, 40):
        monkeypatch.setattr(lines, "BLOCK_SETS", size)
        assert {row.doc_id: (row.n_links, row.removed_lines) for row in lines.repeated_lines(docs).collect()} == expected
    pairs = sum(map(len, matches.values())) // 2
    assert pairs < len(sets) * (len(sets) - 1) / 2 and max(written) < pairs / 2


def test_contamination(spark, docs, nothing, rows):
    items = [(1, " ".join(prose(1, 30))), (2, "Two WORDS"), (3, None), (None, "two"), (4, "..."), (5, " ".join(prose(5, 20_000)[700:713]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = collections.defaultdict(set)
    for item, text in items:
        found = words(text) if item else []
        for k in range(max(1, len(found) - 12)) if found else []:
            phrases[tuple(found[k : k + 13])].add(str(item))
    for row in contamination.find_contamination(docs, benchmark).collect():
        own = words(next(text for doc_id, text in rows if doc_id == row.doc_id))
        hit, names = set(), set()
        for phrase, found in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= found
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert contamination.drop_contaminated(docs, nothing.selectExpr("doc_id item_id", "text")).count() == len(rows)


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    symbols = np.append(draw.integers(1, 4, 300), 0)
    index = contamination.FMIndex(symbols, 4)
    low, high = index.search(np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0]]), np.array([3, 2, 1]))
    for k, phrase in enumerate(([1, 2, 3], [2, 2], [3])):
        expected = [i for i in range(300) if symbols[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[k], high[k])).tolist()) == expected


def test_repeated_passages(docs, nothing, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda x: (x[0] is None, x[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[doc_id] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    for row in passages.remove_repeats(docs).collect():
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == expected[row.doc_id]
    assert expected[2][1] == expected[2][0] and passages.remove_repeats(nothing).count() == 0


def test_passages_window_by_window(docs, monkeypatch):
    usual = sorted(passages.remove_repeats(docs).select("n_bytes", "n_removed", "n_spans").collect())
    monkeypatch.setattr(passages, "LARGEST_GROUP", 1)
    assert sorted(passages.remove_repeats(docs).select("n_bytes", "n_removed", "n_spans").collect()) == usual


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_order(letters):
    data = np.append(np.random.default_rng(letters).integers(0, letters, 1500), 0).astype(np.uint8)
    order, text = passages.suffix_order(data), data.tobytes()
    found = [text[k : k + 100].ljust(100, b"\0") for k in order]
    assert found == sorted(found) and sorted(order.tolist()) == list(range(1501))


def test_packing(docs, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack(packing.token_pieces(docs, path, 64, with_ids=True), 64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        if doc_id and doc_id != 5:
            own = found[found.doc_id == doc_id].sort_values("piece")
            assert [x for ids in own.ids for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(nothing).count() == 0


def test_words_have_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "A'll, x.. B.a., É. 12. 1, ab'S. ..., it's. İx. ΣΑΣ. TATİLİ. İ, Iİ. \u00a0a. e\u0301.\n\n Ünï, CODE."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.WordTokenizer(path).encode([text])[0] == np.array(expected, "<u4").tobytes()


def test_plans_fill_sequences():
    counts = {7: 30, 5: 12, 4: 9, 3: 40, 1: 2}
    plan = packing.plan_sequences(counts, 10)
    used = collections.Counter()
    for times, chosen in plan:
        assert sum(length * n for length, n in chosen.items()) <= 10
        used.update({length: n * times for length, n in chosen.items()})
    assert used == counts and sum(times for times, _ in plan) == math.ceil(sum(k * n for k, n in counts.items()) / 10)


def test_toxicity(spark, nothing):
    """Texts are made up; three invented words mark the toxic ones."""
    texts = [" ".join(prose(k % 7, 30)[: 10 + k % 20]) + (" zogbad rukfoul" if k % 5 == 0 else "") for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, model).collect()}
    right = [(found[k] >= 0.3) == (k % 5 == 0) for k in range(500, 600)]
    assert np.mean(right) > 0.95
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    lone = toxicity.fit_toxicity(docs, nothing.selectExpr("doc_id", "1 toxic"))
    assert toxicity.score_toxicity(docs, lone).where("score != 0.5").isEmpty()


def test_language_scores(docs, nothing, rows):
    counts = collections.Counter(token for _, text in rows for token in [*re.findall(r"[^ \t-\r]+", (text or "").lower()), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    for row in language.score_language(docs, docs).collect():
        own = [*re.findall(r"[^ \t-\r]+", (texts[row.doc_id] or "").lower()), "\n"]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), len(own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6) and row.score < 0
    assert language.score_language(nothing, nothing).count() == 0


def test_language_scores_learn_from_order(spark):
    """Made-up texts of phrases whose words follow each other; texts that were not learned from score better than by counts."""
    phrases = [prose(k, 6) for k in range(40)]
    draw = random.Random(8)
    rows = [(k, " ".join(word for _ in range(12) for word in draw.choice(phrases))) for k in range(300)]
    found = []
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found.append(sorted(language.score_language(docs, docs.where("doc_id < 200")).where("doc_id >= 200").collect()))
    assert found[0] == found[1]
    assert all(row.score > 0.8 * row.base_score for row in found[0])


def test_urls(spark):
    rows = [
        (1, "http://A.Example.NET/en/x?y", "example.net/en/", "allow"), (2, "https://example.net/de/", "net/", "block"),
        (3, "https://net", None, None), (4, "http://b.org/fr/1#x", "org/fr/", "allow"), (5, "https://notexample.com/de/", None, None),
        (6, None, None, None), (7, "no address", None, None), (7, "", None, None), (8, "x://example.com/de/?a://b", "example.com/de/", "block"),
    ]
    pages = spark.createDataFrame([row[:2] for row in rows], "page_id long, url string")
    found = urls.judge_urls(pages).collect()
    assert sorted((r.page_id, r.rule or "") for r in found) == sorted((r[0], r[2] or "") for r in rows)
    assert all(r.verdict in ("allow", "block") for r in found)
    assert {(r.host, r.path) for r in found if r.page_id in (1, 6, 7)} == {("a.example.net", "/en/x"), ("", "")}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_surrogates(spark):
    """The personal data in these texts are made up."""
    texts = ["Mail jo.7@mail.example.com or call +1 (017) 555-7713.", "Frau Erna Muster, 4111 1111 1111 1111, 10.20.30.40", "again jo.7@mail.example.com", None, "", "Nothing here, 12."]
    found = [row.text for row in surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert found[3:] == texts[3:]
    before, after = ([x for text in each[:3] for x in surrogates.find_entities(text)] for each in (texts, found))
    assert [x[2] for x in before] == [x[2] for x in after]
    assert not {x[3] for x in before} & {x[3] for x in after}
    assert len({x[3] for x in after}) == len({x[3] for x in before}) and after[0][3] == after[-1][3]


def test_surnames_keep_one_surrogate(spark):
    """The people in these texts are made up."""
    texts = ["Mr Smith said no. Mr Smith went home. Smith slept, and John Smith too.", "Mr John Smith met Mrs Jones; John Smith left.", "A smith and Smithson."]
    found = [row.text for row in surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    family = re.match(r"Mr (\w+) said no", found[0])[1]
    given, other = re.match(rf"Mr (\w+) {family} met Mrs (\w+);", found[1]).groups()
    assert found[0] == texts[0].replace("John", given).replace("Smith", family)
    assert found[1] == f"Mr {given} {family} met Mrs {other}; {given} {family} left."
    assert len({given, other, family, "John", "Jones", "Smith"}) == 6 and found[2] == texts[2]


def test_names_and_the_words_around_them(spark):
    """The people in these texts are made up."""
    cases = {
        "Mr and Mrs Smith left.": ["Smith"],
        "Ms president spoke, Mr said.": [],
        "Mr May left in May.": ["May"],
        "Dr Jane Doe came; Doe sat.": ["Jane Doe", "Doe"],
        "Yesterday John Smith of Leeds met Ann Lee Other.": ["John Smith"],
        "General Public License, Apache License, The The": [],
    }
    for text, names in cases.items():
        assert [x[3] for x in surrogates.find_entities(text)] == names, text
    schema = "doc_id long, text string, known string, parts int"
    rows = [(1, "Mr May left in May.", "x", 1), (1, "Mr May left in May.", "x", 1), (None, "Dr Jane Doe", "x", 1), (2, "word " * 50_000 + "Mr Doe", "x", 1), (3, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = sorted(surrogates.replace_entities(docs, "key").collect(), key=lambda row: (row.doc_id or 0, row.text or ""))
    assert len(found) == 5 and [row.n_entities for row in found] == [1, 1, 1, 1, 0]
    assert found[1].text == found[2].text and re.fullmatch(r"Mr (?!May)\w+ left in May\.", found[1].text)
    assert found[3].text.endswith(found[0].text.split(" ")[-1])
    assert surrogates.replace_entities(docs.limit(0), "key").count() == 0


def test_pipeline_keeps_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        sizes.append(docs.count())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
