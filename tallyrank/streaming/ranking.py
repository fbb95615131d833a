"""Keep the monthly ranking current while curated rows stream in.

The ranking sees one row per player and day: the one with the smallest board
position. Each micro-batch adds its own such rows to a table in the stream's
checkpoint folder, and the ranking is worked out from that table exactly as in a
batch job, then published as a new complete version. The table takes the place of
a state store, which would hold the whole month in the executors' memory.

The smallest position of a day is the same in whatever batches its rows come, and
however often. So no row is ever dropped for lateness, and a micro-batch that was
cut short can add its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.ranking import current_ranking
from tallyrank.operators.snapshots import dedupe_player_day, filter_current_month
from tallyrank.schemas import CURATED_SCHEMA
from tallyrank.sources import storage


def live_ranking_stream(
    spark: SparkSession,
    landing: str,
    published: str,
    checkpoint: str,
    run_date,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every curated file landed so far (`availableNow`), publishing
    the complete ranking after each micro-batch; resumes from `checkpoint`."""
    reader = spark.readStream.schema(CURATED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    days = f"{checkpoint}/days"
    publisher = storage.Publisher(published)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A checkpoint without the table comes from an earlier version: start from all files landed.
        rows = spark.read.schema(CURATED_SCHEMA).parquet(landing) if batch_id and not storage.path_exists(spark, days) else batch
        dedupe_player_day(filter_current_month(rows, run_date)).write.mode("append").parquet(days)
        publisher.publish(current_ranking(spark.read.schema(CURATED_SCHEMA).parquet(days), run_date))

    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
