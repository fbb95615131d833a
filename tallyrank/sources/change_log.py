"""The curated change log as a table laid out by counter state.

Rows are partitioned by origin and date and bucketed by state. A new snapshot is
compared with all history by a join on the state, and since the log already lies
in that order, only the snapshot's rows move. The state holds the counters as
well as the nickname, so the default nickname, which a tenth of all rows share,
spreads over all buckets.

Rows have one of two origins: `given` rows were curated elsewhere and count as
older than any snapshot; `landed` rows come from the raw table, date by date,
and can be worked out anew from any date on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import changes, cleaning
from tallyrank.operators.ordering import pin
from tallyrank.schemas import CURATED_COLUMNS, CURATED_SCHEMA, STATE_KEYS
from tallyrank.sources import storage

BUCKETS = 16


class ChangeLog:
    """The change log whose files lie at `path`, a folder on a shared file system.

    `buckets` is fixed when the first rows are written; the largest date's rows
    divided by it should fit one task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path = spark, path
        self.name = f"change_log_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, origin STRING) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (origin, fecha_proceso) "
            f"CLUSTERED BY ({', '.join(STATE_KEYS)}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        if storage.path_exists(spark, path):
            # Other sessions may have written since the table was last opened here.
            spark.sql(f"MSCK REPAIR TABLE {self.name}")
        self.buckets = buckets

    def rows(self) -> DataFrame:
        """All curated rows."""
        return self.spark.table(self.name).select(*CURATED_COLUMNS)

    def landed(self) -> DataFrame:
        """The rows curated from the raw table."""
        return self.spark.table(self.name).where("origin = 'landed'").select(*CURATED_COLUMNS)

    def before(self, date: int) -> DataFrame:
        """What a snapshot of `date` is compared with: given rows, and landed rows of earlier dates."""
        older = (F.col("origin") == "given") | (F.col("fecha_proceso") < date)
        return self.spark.table(self.name).where(older).select(*CURATED_COLUMNS)

    def dates(self) -> list[int]:
        """Dates curated from the raw table, those without a new state included."""
        found = [row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name} PARTITION (origin = 'landed')").collect()]
        dates = [partition.rpartition("=")[2] for partition in found]
        return sorted(int(date) for date in dates if date.isdigit())

    def add_given(self, rows: DataFrame) -> None:
        """Start the log with rows curated elsewhere; their dates replace given rows of the same dates."""
        self._write(rows, "given")

    def curate(self, raw: DataFrame, first: int) -> None:
        """Curate every date of `raw` from `first` on, in place of what the log had landed from there.

        Equals curating these dates one by one. Dates are texts of eight digits,
        so the scan of `raw` skips the files of older ones.
        """
        typed = cleaning.typed_snapshots(raw.where(F.col("fecha_proceso") >= str(first)))
        fresh = pin(changes.catch_up_states(typed, self.before(first)))
        self._write(fresh, "landed")
        filled = {row[0] for row in fresh.select("fecha_proceso").distinct().collect()}
        dates = {int(row[0]) for row in raw.where(F.col("fecha_proceso") >= str(first)).select("fecha_proceso").distinct().collect()}
        for date in sorted((dates | {x for x in self.dates() if x >= first}) - filled):
            self._empty(date)

    def _write(self, rows: DataFrame, origin: str) -> None:
        laid_out = rows.select(*[c for c in CURATED_COLUMNS if c != "fecha_proceso"], F.lit(origin).alias("origin"), "fecha_proceso")
        # The same hash as the buckets', so that each task writes one of them.
        laid_out.repartition(self.buckets, *STATE_KEYS).write.mode("overwrite").insertInto(self.name)

    def _empty(self, date: int) -> None:
        partition = f"PARTITION (origin = 'landed', fecha_proceso = {date})"
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in CURATED_SCHEMA.fields if f.name != "fecha_proceso")
        self.spark.sql(f"INSERT OVERWRITE {self.name} {partition} SELECT {nulls} WHERE false")
        # An empty folder keeps the date on record.
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")
        self.spark.sql(f"ALTER TABLE {self.name} ADD {partition}")
