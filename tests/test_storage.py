"""Sinks: the CSV archive, date partitions and published versions."""

from __future__ import annotations

import os
import tempfile

import pytest
from tallyrank.sources import tables


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tallyrank-test-")


def test_scan_rejects_mismatched_schema(spark, workdir):
    bad = spark.createDataFrame([(1, "x")], "position long, cs_nick string")
    bad.write.parquet(f"{workdir}/bad")
    with pytest.raises(tables.SchemaMismatch):
        tables.scan_raw(spark, f"{workdir}/bad")
