"""Tests for compacting archives with one partition directory per run."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kinfold.errors import VerificationError
from kinfold.jobs.upkeep import compact_archive
from kinfold.sources.archive import Archive
from kinfold.sources.base import FrameSource
from tests.support import collect_multiset

SCHEMA = "note string, run_id bigint, total decimal(12,2), placed timestamp_ntz"
ROWS = [("a", 1, Decimal("9.99"), datetime(2019, 3, 31, 2, 30, 0, 1))] * 5 + [
    ("", -2, None, None),
    (None, 3, Decimal("-1.00"), datetime(1500, 1, 1)),
    ("b", None, None, None),
]


@pytest.mark.parametrize("is_nested", [False, True])
def test_compacting_run_partitions_preserves_rows(
    spark, frame, tmp_path, configure, is_nested
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = frame(SCHEMA, *ROWS).withColumn(
        "extra", F.array("note") if is_nested else F.col("note")
    )
    archive = Archive(spark, str(tmp_path / "cold store"))
    archive.put_runs_apart("t", df)
    assert (
        collect_multiset(archive["t"]) == collect_multiset(df)
        and archive.read_run("t", 1).count() == 5
    )
    assert len(list(tmp_path.rglob("run_id=*/*.parquet"))) == 4
    assert compact_archive(archive, "t") == (4, 1)
    assert collect_multiset(archive["t"]) == collect_multiset(df) and not list(
        tmp_path.rglob("run_id=*")
    )


def test_compaction_scans_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda run_id: rows_read.add(1) or run_id, "bigint")
    df = spark.range(6, numPartitions=2).withColumn("run_id", count_reads_udf("id"))
    archive = Archive(spark, str(tmp_path), FrameSource(spark, {"t": df}))
    compact_archive(archive, "t")
    assert rows_read.value == 6
    assert collect_multiset(archive["t"]) == Counter((n, n) for n in range(6))


def test_failed_compaction_leaves_archive_unchanged(
    spark, frame, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path))
    archive.put_runs_apart("t", frame(SCHEMA, *ROWS))
    original_stage = archive.stage
    monkeypatch.setattr(
        archive,
        "stage",
        lambda name, df, layout: original_stage(name, df.distinct(), layout),
    )
    with pytest.raises(VerificationError, match="run 1"):
        compact_archive(archive, "t")
    assert collect_multiset(archive["t"]) == Counter(ROWS)
