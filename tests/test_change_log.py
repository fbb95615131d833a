"""The change log: curated from any date on, compared without moving history, shared by all jobs."""

from __future__ import annotations

import tempfile

import pytest

from tallyrank.operators import changes, cleaning
from tallyrank.schemas import CURATED_SCHEMA, RAW_SCHEMA
from tallyrank.sources.change_log import ChangeLog
from tallyrank.streaming.curation import curate_stream


def line(nick, points, date):
    # Made-up board line; only name, points and date matter here.
    return ("1", nick, str(points), "0", "1", "0", "0", "0", "0", "0", "0,00%", "0", "", str(date))


def given(nick, points, date):
    return (1, nick, points, 0, 1, 0, 0, None, 0, 0, 0, 0.0, None, 0, None, 0, 0, 0, date)


@pytest.fixture()
def log(spark):
    log = ChangeLog(spark, f"{tempfile.mkdtemp(prefix='tallyrank-test-')}/log", buckets=4)
    log.add_given(spark.createDataFrame([given("a", 1, 20250401), given("b", 1, 20250402)], CURATED_SCHEMA))
    return log


def states(rows):
    return sorted((row.nickname, row.points, row.fecha_proceso) for row in rows.collect())


def test_late_date_corrects_the_dates_after_it(spark, log):
    raw = [line("a", 1, 20250410), line("a", 2, 20250411), line("b", 7, 20250412), line("b", 7, 20250412)]
    log.curate(spark.createDataFrame(raw, RAW_SCHEMA), 20250410)
    assert states(log.landed()) == [("a", 2, 20250411), ("b", 7, 20250412), ("b", 7, 20250412)]
    assert log.dates() == [20250410, 20250411, 20250412]  # The first brought no new state.
    raw = spark.createDataFrame([*raw, line("b", 7, 20250411)], RAW_SCHEMA)
    for _ in range(2):
        log.curate(raw, 20250411)
    assert states(log.landed()) == [("a", 2, 20250411), ("b", 7, 20250411)]
    assert states(log.rows()) == [("a", 1, 20250401), ("a", 2, 20250411), ("b", 1, 20250402), ("b", 7, 20250411)]
    # A date that leaves the raw table leaves the log, and another session finds the same dates.
    log.curate(raw.where("fecha_proceso < '20250412'"), 20250410)
    spark.sql(f"DROP TABLE {log.name}")
    again = ChangeLog(spark, log.path, buckets=4)
    assert again.dates() == [20250410, 20250411, 20250412]
    assert states(again.rows()) == [("a", 1, 20250401), ("a", 2, 20250411), ("b", 1, 20250402), ("b", 7, 20250411)]


def test_a_run_curates_its_files_once(spark, log, tmp_path, monkeypatch):
    """However many micro-batches the files make; only an earlier date is a reason to curate again."""
    curate, begun = log.curate, []
    monkeypatch.setattr(log, "curate", lambda raw, first: (begun.append(first), curate(raw, first)))
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"

    def land(*rows):
        for row in rows:
            spark.createDataFrame([row], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        curate_stream(spark, landing, log, checkpoint, max_files_per_trigger=1)

    land(line("a", 2, 20250410), line("a", 2, 20250411), line("c", 1, 20250412))
    assert begun == [20250410] and states(log.landed()) == [("a", 2, 20250410), ("c", 1, 20250412)]
    land(line("d", 1, 20250413), line("c", 1, 20250409))
    assert begun == [20250410, 20250413, 20250409]
    assert states(log.landed()) == [("a", 2, 20250410), ("c", 1, 20250409), ("d", 1, 20250413)]


def test_only_the_snapshot_moves(spark, log):
    """The history side of the comparison is read in its buckets, without a shuffle."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    batch = cleaning.typed_snapshots(spark.createDataFrame([line("a", 1, 20250410)], RAW_SCHEMA))
    plan = changes.new_states(batch, log.before(20250410))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    history = plan[plan.index("LeftAnti") :].rpartition("Exchange")[2]
    assert plan.count("Exchange") == 1 and "Bucketed: true" in history
