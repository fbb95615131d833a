"""Curate raw snapshots as they land, resuming after a restart.

Raw snapshot files landing in a folder are read as a file stream. Each
micro-batch only tells which snapshot dates changed; the change log then curates
every raw date from the earliest changed one on. A date that lands late thus
corrects the curated rows of the dates after it, as if it had landed in order,
and older raw dates are not read. Curating reads all files landed, those of later
micro-batches too, so a run curates again only when an earlier date turns up.

A state is compared with all history, so what the stream remembers is the change
log itself, not a state store with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.schemas import RAW_SCHEMA
from tallyrank.sources.change_log import ChangeLog


def curate_stream(
    spark: SparkSession,
    landing: str,
    log: ChangeLog,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every raw file landed so far, then stop (`availableNow`).

    Progress is checkpointed, so calling it again later resumes with the
    files that landed since; a batch interrupted before its commit is
    redone, and its date replacements make that harmless.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    # The run's files had all landed before its first micro-batch; from this date on they are curated.
    done_from: int | None = None

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal done_from
        first = batch.agg(F.min("fecha_proceso")).first()[0]
        if first is not None and (done_from is None or int(first) < done_from):
            log.curate(spark.read.schema(RAW_SCHEMA).parquet(landing), int(first))
            done_from = int(first)

    query = (
        reader.parquet(landing)
        .select("fecha_proceso")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
