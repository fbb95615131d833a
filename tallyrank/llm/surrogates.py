"""Replacement of personal data by surrogates of the same kind and form.

Detected entities are gathered into one table of distinct values. Each gets a
surrogate derived from a secret key: digits for digits in the same grouping, a
valid card number for a valid one, a name of the same gender and script. First
names and surnames have surrogates of their own, so a surname found after a title
or a common first name is replaced alike wherever its document repeats it. A
surrogate that two entities share, or that is itself a detected entity, is
drawn again until all differ, so distinct people stay distinct and a person
keeps one surrogate in all documents.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored

#: Capital letters of the Latin and Cyrillic scripts.
CAPITAL = "".join(filter(str.isupper, map(chr, range(0x530))))
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señora|Señor|Madame|Monsieur|Г-н|Г-жа"
NAME = rf"[{CAPITAL}][^\W\d_]+"
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d))"
    r"|(?P<card>(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d))"
    r"|(?P<number>(?<![\d.,])\d{9,11}(?![\d.,]*\d))"
    rf"|(?:(?<!\w)(?P<title>{TITLES})\.? )(?P<name>{NAME}(?: (?!(?:{TITLES})\b){NAME}(?![\w@])){{0,2}})"
    rf"|(?<![\w@.-])(?P<person>{NAME}(?: (?!(?:{TITLES})\b){NAME}(?![\w@])){{1,3}})"
)
WORD = re.compile(r"[^\W\d_]+")
FEMALE = {"Mrs", "Ms", "Frau", "Señora", "Madame", "Г-жа"}
#: First names that show a person without a title.
WOMEN = set("Alice Amy Ana Andrea Angela Anna Anne Barbara Carmen Carol Christine Claudia Elena Elizabeth Emily Emma Eva Helen Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret María Marie Mary Michelle Nancy Nicole Patricia Rachel Rebecca Sandra Sarah Sophie Susan Анна Елена Ирина Мария Наталья Ольга Татьяна".split())
MEN = set("Alexander Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward Francisco George Hans Henry James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Mark Martin Matthew Michael Miguel Paul Pedro Peter Philip Pierre Richard Robert Stefan Stephen Steven Thomas William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Сергей".split())
#: Words that are surnames too, and stay where no title or first name stands before them.
ALSO_WORDS = set("April August Friday January June March May Monday Sunday König Mai März Mayo Abril".split())
#: First names by gender and script, and syllables of surnames by script.
FIRST_NAMES = {
    ("female", "latin"): "Ada Bea Clara Dora Edith Flora Greta Helen Ida Julia Karen Laura Mona Nora Olga Paula Rita Sara Tina Vera".split(),
    ("male", "latin"): "Adam Bruno Carl David Erik Frank Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul Robert Simon Tom Victor".split(),
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Иван Олег Павел".split(),
}
SYLLABLES = {"latin": "bar del fin gor hal kem lor man nel pol ran sel tor ven wil zan".split(), "cyrillic": "бар вел гор дан жев зор кал лем мар нов пол рем сор тан фил чер".split()}


def _person(found: re.Match) -> tuple[int, int, str] | None:
    """Where the name in a run of capitalised words begins and ends, and its kind; None if no first name leads to a surname."""
    words = [(word.start(), word[0]) for word in WORD.finditer(found.string, *found.span("person"))]
    for begin, word in words[:-1]:
        if word in WOMEN or word in MEN:
            return begin, found.end("person"), "female name" if word in WOMEN else "male name"
    return None


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(begin, end, kind, value) of each entity, from left to right; the kind of a name includes its gender.

    Names are capitalised words after a title, or a common first name with the
    capitalised words after it. Their surname is then found everywhere in the
    text, together with a first name before it that is known in the same way;
    surnames that are common words as well are not followed.
    """
    entities, surnames, first_names = [], {}, set()
    for found in PATTERN.finditer(text):
        if found["name"]:
            begin, end = found.span("name")
            kind = "female name" if found["title"] in FEMALE else "male name"
        elif found["person"]:
            if not (person := _person(found)):
                continue
            begin, end, kind = person
        else:
            kind = found.lastgroup
            begin, end = found.span(kind)
        if kind.endswith(" name"):
            *given, surname = text[begin:end].split(" ")
            first_names.update(given)
            if surname not in ALSO_WORDS:
                surnames.setdefault(surname, kind)
        entities.append((begin, end, kind, text[begin:end]))
    if not surnames:
        return entities
    gaps = zip([0, *(x[1] for x in entities)], [*(x[0] for x in entities), len(text)])
    for low, high in list(gaps):
        words = [x for x in WORD.finditer(text, low, high) if x[0] in surnames or x[0] in first_names]
        for k, word in enumerate(words):
            if word[0] in surnames:
                begin = word.start()
                for before in reversed(words[:k]):
                    if before[0] not in first_names or before[0] in surnames or text[before.end() : begin] != " ":
                        break
                    begin = before.start()
                entities.append((begin, word.end(), surnames[word[0]], text[begin : word.end()]))
    return sorted(entities)


def entity_parts(kind: str, value: str) -> list[tuple[str, str]]:
    """(kind, value) of what gets a surrogate of its own: each first name and the surname, or the whole value."""
    if not kind.endswith(" name"):
        return [(kind, value)]
    *given, surname = value.split(" ")
    return [*((kind, x) for x in given), ("surname", surname)]


def _luhn(digits: list[int]) -> int:
    """Checksum of a card number; 0 for a valid one."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: str, attempt: int = 0) -> str:
    """A replacement for `value` that only `key` can reproduce; each attempt gives another."""
    seed = hashlib.blake2b(f"{kind}\n{value}\n{attempt}".encode(), key=key.encode()[:64], digest_size=64).digest()
    draw = iter(seed * (1 + len(value) // 32)).__next__
    if kind.endswith("name"):
        script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
        if kind == "surname":
            return "".join(SYLLABLES[script][draw() % 16] for _ in range(3 + min(attempt, 8))).capitalize()
        # Later attempts lengthen the name, as there are more people than first names in the list.
        given = FIRST_NAMES[kind.split()[0], script]
        return given[draw() % len(given)] + "".join(SYLLABLES[script][draw() % 16] for _ in range(min(attempt, 8)))
    if kind == "ip":
        return ".".join(str(1 + draw() % 254) for _ in range(4))
    head, rest = re.match(r"(\+\d{1,3})?(.*)", value, re.DOTALL).groups("")
    if kind == "email":
        head, _, domain = value.partition("@")
        letters = [chr(97 + draw() % 26) if c.isalpha() else str(draw() % 10) if c.isdigit() else c for c in head]
        return "".join(letters) + f"{attempt or ''}@" + re.sub(r"\d", lambda _: str(draw() % 10), domain)
    changed = re.sub(r"\d", lambda _: str(draw() % 10), rest)
    if kind == "card" and _luhn([int(c) for c in rest if c.isdigit()]) == 0:
        changed = next(x for x in (changed[:-1] + str(d) for d in range(10)) if _luhn([int(c) for c in x if c.isdigit()]) == 0)
    return head + changed


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct `entities` (kind, value) with a column `surrogate`; no two are equal and none is itself an entity."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, values, attempts = (column.to_pylist() for column in batch.columns)
            drawn = pa.array([surrogate(*x[:2], key, x[2]) for x in zip(kinds, values, attempts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, drawn], ["kind", "value", "attempt", "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    taken = entities.select(F.col("value").alias("surrogate")).distinct()
    settled, open_ones = None, entities.select("kind", "value", F.lit(0).alias("attempt"))
    while True:
        drawn = stored(open_ones.mapInArrow(draw, schema))
        first = F.min(F.struct("kind", "value")).alias("first")
        free = drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(first)
        if settled is not None:
            free = free.join(settled, "surrogate", "left_anti")
        won = stored(free.select("first.kind", "first.value", "surrogate"))
        settled = won if settled is None else settled.unionByName(won)
        open_ones = stored(drawn.join(won, ["kind", "value"], "left_anti").select("kind", "value", (F.col("attempt") + 1).alias("attempt")))
        if open_ones.isEmpty():
            return settled


def _per_text(column: pa.Array, each: Callable[[str], list]) -> list:
    return [each(text) if text else [] for text in column.to_pylist()]


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Per row of `docs`: doc_id, text with surrogates, n_entities.

    A null text stays null. Texts are otherwise unchanged, and equal values
    have equal surrogates everywhere. Repeated rows are each replaced, rows
    without an id too; an empty table gives an empty one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _per_text(batch.column(1), lambda text: sorted({part for x in find_entities(text) for part in entity_parts(*x[2:])}))
            parts = pa.array([[{"kind": kind, "value": value} for kind, value in each] for each in found], pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], ["doc_id", "text", "parts"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, known in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                known, parts, at, n = {(x["kind"], x["value"]): x["surrogate"] for x in known or []}, [], 0, 0
                for begin, end, kind, value in find_entities(text) if known else []:
                    parts += [text[at:begin], " ".join(known[part] for part in entity_parts(kind, value))]
                    at, n = end, n + 1
                texts.append("".join([*parts, text[at:]]) if n else text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_entities"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, text string, parts array<struct<kind: string, value: string>>")
    found = stored(found.withColumn("row_key", F.monotonically_increasing_id()))
    # Only texts that hold entities move.
    holders = found.where(F.size("parts") > 0)
    mentions = holders.select("row_key", F.inline("parts"))
    chosen = stored(assign_surrogates(mentions.select("kind", "value").distinct(), key))
    known = mentions.join(chosen, ["kind", "value"]).groupBy("row_key").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("known"))
    replaced = holders.join(stored(known), "row_key").select("doc_id", "text", "known").mapInArrow(replace, "doc_id long, text string, n_entities long")
    return replaced.unionByName(found.where(F.size("parts") == 0).select("doc_id", "text", F.lit(0).cast("long").alias("n_entities")))


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The `documents` table with surrogates for personal data, keyed by `spark.tallyrank.surrogateKey`.

    Without that setting each run draws a key of its own, so surrogates cannot
    be traced back, nor matched with those of another run.
    """
    key = spark.conf.get("spark.tallyrank.surrogateKey", None) or secrets.token_hex(32)
    return replace_entities(spark.read.parquet(f"{tables}/documents.parquet"), key)
