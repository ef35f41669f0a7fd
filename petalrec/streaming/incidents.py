"""Alert rules watched over the request stream, as incidents that open, grow and end.

Each micro-batch updates the windows its requests fall into, evaluates the rules on all windows
and publishes the incidents as a new version, so readers see the state after one batch or the
next. What the cooldown and open incidents need lies in the stored windows: a restart goes on from
them, a late request changes its own window, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalrec.operators import monitoring
from petalrec.session import materialize
from petalrec.sources.versions import VersionedTables
from petalrec.streaming import health


def run_incident_stream(requests: DataFrame, out_dir: str, checkpoint_dir: str, rules: list[tuple] | None = None,
                        minutes: float = 30.0, available_now: bool = True):
    """Start the stream; ``read_incidents`` gives its latest result."""
    rules = rules or monitoring.DEFAULT_RULES
    folders = {size: "windows_" + size.replace(" ", "_") for size in sorted({r[4] for r in rules})}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        health.store_requests(rows, batch_id, out_dir)
        for size, name in folders.items():
            health.update_windows(rows, batch_id, out_dir, size, name=name)
        rows.unpersist()
        metrics = {size: health.read_health(spark, out_dir, name) for size, name in folders.items()}
        alerts = materialize(monitoring.alerts_in_windows(metrics, rules))
        draft = VersionedTables(spark, f"{out_dir}/incidents").draft()
        draft.write("incidents", monitoring.incidents(alerts, rules, minutes))
        draft.publish(str(batch_id))

    return health.start_stream(requests, write, checkpoint_dir, available_now)


def read_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The incidents as of the last finished batch."""
    return VersionedTables(spark, f"{out_dir}/incidents").read("incidents")
