"""The incident stream against the same rules evaluated in one batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from petalrec.operators.monitoring import cooldown, evaluate_alerts, incidents
from petalrec.streaming.incidents import read_incidents, run_incident_stream

SCHEMA = "timestamp timestamp, latency_ms double, fallback boolean, error string"


def rows_of(df):
    return sorted(map(tuple, df.select("rule", "started_at", "ended_at", "windows", "worst", "notifications").collect()))


def test_incidents_do_not_depend_on_where_batches_are_cut(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    # Made-up requests, one a minute: slow for an hour, a pause, slow again; a few come late.
    log = [(noon + timedelta(minutes=i), 600.0 if i < 60 or i > 100 else 20.0, i % 9 == 0, None)
           for i in range(130) if not 70 <= i < 84]
    late = [(noon + timedelta(minutes=72), 30.0, False, "timeout"), (noon - timedelta(minutes=11), 900.0, False, None),
            (None, 1.0, False, None)]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in (log[:33], log[33:] + late):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # Each call is a restart from the stored state.
        run_incident_stream(spark.readStream.schema(SCHEMA).parquet(source), out, str(tmp_path / "state")).awaitTermination()
    alerts = evaluate_alerts(spark.read.parquet(source)).persist()
    got = rows_of(read_incidents(spark, out))
    assert got == rows_of(incidents(alerts))
    slow = [r for r in got if r[0] == "critical_latency"]
    assert [(r[1], r[3], r[5]) for r in slow] == [
        (noon - timedelta(minutes=15), 1, 1), (noon, 12, 2), (noon + timedelta(minutes=100), 6, 1)]
    sent = cooldown(alerts.selectExpr("rule", "window_end as alert_at", "value"))
    for rule in {r[0] for r in got}:
        assert sum(r[3] for r in got if r[0] == rule) == alerts.filter(alerts.rule == rule).count()
        assert sum(r[5] for r in got if r[0] == rule) == sent.filter(sent.rule == rule).count()
