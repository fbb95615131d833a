"""From raw documents to packed training sequences, in five stages.

`STAGES` lists (name, function). Each function takes the session, the documents
that the stage before it left, and the folder of the tables; all but the last
return documents with the same columns. `run` writes the result of every stage
and reads it again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.llm import contamination, exact, near, packing, toxicity
from tallyrank.llm.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that models of the `labels` table don't call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts, checked against a new index."""
    with exact.new_index(spark) as index:
        return exact.drop_duplicates(docs, index, exact.BATCHES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the `benchmark` table."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, one after the other, on the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
