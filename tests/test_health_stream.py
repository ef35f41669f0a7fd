"""The health stream against the same windows computed in one batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from petalrec.operators.monitoring import window_metrics
from petalrec.streaming.health import read_health, run_health_stream

SCHEMA = "timestamp timestamp, latency_ms double, fallback boolean, error string"


def test_late_requests_count_after_a_restart(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    first = [(noon + timedelta(seconds=20 * i), float(i), i % 2 == 0, None) for i in range(30)]
    late = [(noon - timedelta(hours=13), 7.0, False, "timeout"), (noon + timedelta(seconds=5), 900.0, True, None),
            (None, 1.0, False, None)]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in (first, late):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_health_stream(spark.readStream.schema(SCHEMA).parquet(source), out, str(tmp_path / "state")).awaitTermination()
    want = window_metrics(spark.read.parquet(source))
    got = read_health(spark, out).select(*want.columns)
    assert got.count() == 11
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
