"""Service health windows over the request log as a Structured Streaming job.

Each micro-batch stores its requests by day and computes anew the windows that they fall
into, from everything stored for those days. A request therefore counts in its own window
however late it arrives, and the stream itself keeps no state. Both outputs of a batch lie
under ``batch_id=N`` and are overwritten when a restart replays it, so nothing is counted
twice; the reader keeps each window's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators.monitoring import window_metrics


STORED_REQUESTS = "timestamp timestamp, latency_ms double, fallback boolean, error string, batch_id long, day date"


def store_requests(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Keep what the windows need of a batch's requests, by day."""
    (batch.select("timestamp", "latency_ms", "fallback", "error", F.to_date("timestamp").alias("day"))
     .filter("timestamp is not null")
     .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/requests/batch_id={batch_id}"))


def update_windows(batch: DataFrame, batch_id: int, out_dir: str, size: str, slide: str | None = None,
                   name: str = "windows") -> None:
    """Compute anew the windows that a batch's requests fall into; only the days they touch are read."""
    spark = batch.sparkSession
    window = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    touched = batch.filter("timestamp is not null").select(window.alias("w")).select("w.start", "w.end").distinct()
    days = touched.select(F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day")).distinct()
    # One value per calendar day: as literals they keep the scan from the folders of other days.
    stored = spark.read.schema(STORED_REQUESTS).parquet(f"{out_dir}/requests").filter(
        (F.col("batch_id") <= batch_id) & F.col("day").isin([r["day"] for r in days.collect()]))
    (window_metrics(stored, size, slide)
     .join(touched.select(F.col("start").alias("window_start")), "window_start", "left_semi")
     .write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}"))


def start_stream(requests: DataFrame, write, checkpoint_dir: str, available_now: bool):
    stream = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def run_health_stream(requests: DataFrame, out_dir: str, checkpoint_dir: str, size: str = "1 minute",
                      slide: str | None = None, available_now: bool = True):
    """Start the health stream; it writes ``requests`` and ``windows`` under ``out_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store_requests(batch, batch_id, out_dir)
        update_windows(batch, batch_id, out_dir, size, slide)

    return start_stream(requests, write, checkpoint_dir, available_now)


def read_health(spark: SparkSession, out_dir: str, name: str = "windows") -> DataFrame:
    """Each window's latest version across the batches that updated it."""
    rows = spark.read.parquet(f"{out_dir}/{name}")
    cols = [c for c in rows.columns if c not in ("window_start", "batch_id")]
    best = F.max_by(F.struct(*cols), "batch_id").alias("b")
    return rows.groupBy("window_start").agg(best).select("window_start", *[f"b.{c}" for c in cols])
