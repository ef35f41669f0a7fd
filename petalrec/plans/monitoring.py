"""Jobs for drift checks, service monitoring, alerting and event ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import catalog as cat
from petalrec.operators import cleaning, drift, monitoring, text
from petalrec.plans import reviews as rv
from petalrec.session import materialize, state_dir, work_dir
from petalrec.sources.tables import read_stream, read_table
from petalrec.sources.versions import VersionedTables
from petalrec.streaming import health, incidents, ingest

CUT = "2024-01-01 00:00:00"
AS_OF = "2025-01-01 00:00:00"


def _periods(spark: SparkSession, data_dir: str):
    reviews = materialize(rv.deduped_reviews(spark, data_dir).select("user_id", "product_id", "rating",
                                                                    "cmt_date"))
    old, new = drift.periods(reviews, CUT, AS_OF)
    return reviews, old, new


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, old, new = _periods(spark, data_dir)
    return drift.rating_drift(old, new)


def histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, old, new = _periods(spark, data_dir)
    return drift.histogram_drift(old, new)


def popularity_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, old, new = _periods(spark, data_dir)
    return drift.popularity_shift(old, new)


def top_set_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, old, new = _periods(spark, data_dir)
    return drift.top_set_drift(old, new)


def activity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, old, new = _periods(spark, data_dir)
    return drift.activity_drift(old, new)


def _vector_versions(spark: SparkSession, data_dir: str):
    v = read_table(spark, data_dir, "product_vectors")
    return cat.vectors_of(v, cat.PREVIOUS_VERSION), cat.vectors_of(v, cat.CURRENT_VERSION)


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = _vector_versions(spark, data_dir)
    return drift.embedding_drift(old, new)


def drift_report(spark: SparkSession, data_dir: str, baseline_dir: str | None = None) -> DataFrame:
    """All checks and the retrain decision; the new period's statistics become the next baseline."""
    reviews, old, new = _periods(spark, data_dir)
    vo, vn = _vector_versions(spark, data_dir)
    report = materialize(drift.drift_report(
        drift.rating_drift(old, new), drift.histogram_drift(old, new), drift.popularity_shift(old, new),
        drift.top_set_drift(old, new), drift.activity_drift(old, new, 0.3), drift.embedding_drift(vo, vn),
        drift.data_age_days(reviews, AS_OF)))
    out = baseline_dir or work_dir(spark, "drift_baseline")
    stats = new.groupBy(F.col("rating")).agg(F.count(F.lit(1)).alias("rows"))
    stats.write.mode("overwrite").parquet(f"{out}/rating_histogram")
    new.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        f"{out}/product_counts")
    return report


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.request_stats(read_table(spark, data_dir, "request_log"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.run_history(read_table(spark, data_dir, "training_runs"),
                                  read_table(spark, data_dir, "run_iterations"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.learning_curves(read_table(spark, data_dir, "run_iterations"))


def health_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   size: str = "1 minute") -> DataFrame:
    """Run the request-log stream to the end of the available data and return its windows."""
    out = out_dir or work_dir(spark, "health_windows")
    q = health.run_health_stream(read_stream(spark, data_dir, "request_log"), out,
                                 f"{out}/checkpoint", size)
    q.awaitTermination()
    return health.read_health(spark, out)


def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.evaluate_alerts(read_table(spark, data_dir, "request_log")).drop("window_end")


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = materialize(monitoring.evaluate_alerts(read_table(spark, data_dir, "request_log")))
    return monitoring.cooldown(alerts.select("rule", F.col("window_end").alias("alert_at"), "value"))


def alert_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert rules over the request stream to the end of the available data; returns the incidents."""
    out = out_dir or work_dir(spark, "alert_incidents")
    incidents.run_incident_stream(read_stream(spark, data_dir, "request_log"), out,
                                  f"{out}/checkpoint").awaitTermination()
    return incidents.read_incidents(spark, out)


# ---------------------------------------------------------------------------
# Ingestion

def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = rv.deduped_reviews(spark, data_dir).select("user_id", "product_id", "rating", "cmt_date",
                                                        "comment")
    return ingest.merge_events(history, read_table(spark, data_dir, "staged_events"))


# Output column order of the merged review history and of the event stream's table.
MERGED_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "comment", "source"]
STREAMED_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "comment", "interaction_type", "ingested_at"]


def merge_staged_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge, write the quarantine and the merged history; returns the merged history."""
    out = out_dir or work_dir(spark, "merge_staged_events")
    events = read_table(spark, data_dir, "staged_events")
    ingest.rejected_events(events).write.mode("overwrite").parquet(f"{out}/quarantine")
    merged_history(spark, data_dir).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*MERGED_COLUMNS)


def stream_ingest_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the staged-event stream (checkpointed) and return the merged table."""
    out = out_dir or work_dir(spark, "stream_ingest_events")
    q1, q2 = ingest.run_event_stream(read_stream(spark, data_dir, "staged_events"), f"{out}/data",
                                     f"{out}/checkpoint")
    q1.awaitTermination()
    q2.awaitTermination()
    return ingest.read_merged_events(spark, f"{out}/data").select(*STREAMED_COLUMNS)


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_stats(read_table(spark, data_dir, "staged_events"))


def new_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid event per key, the same rows the event stream ends with."""
    return ingest.latest_events(ingest.typed_events(read_table(spark, data_dir, "staged_events")))


def scored_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """New events, latest per pair, scored and labelled like the batch preparation."""
    latest = ingest.latest_per_pair(new_event_rows(spark, data_dir)).withColumn(
        "processed_comment", F.lit(None).cast("string"))
    return text.label(text.confidence(latest, rv.AS_OF))


def upsert_interactions(store: VersionedTables, scored: DataFrame) -> DataFrame:
    """Fold scored events into the stored interactions as a new version, and return them.

    A replay of the same events gives the same rows; a stop halfway leaves the old ones.
    """
    draft = store.draft()
    rows = draft.write("interactions", ingest.incremental_update(store.read("interactions"), scored), "split")
    draft.publish()
    return rows


def incremental_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the staged events into the interactions stored below ``out_dir``, which are prepared first if absent."""
    store = VersionedTables(spark, out_dir or work_dir(spark, "incremental_update"))
    if store.current() is None:
        draft = store.draft()
        draft.write("interactions", rv.prepared(spark, data_dir), "split")
        draft.publish()
    return upsert_interactions(store, scored_new_events(spark, data_dir))


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    state = rv.prepared(spark, data_dir)
    new = text.label(new_event_rows(spark, data_dir))
    return ingest.refresh_plan(state, new)


NIGHTLY_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "confidence_score", "is_positive",
                   "is_hard_negative", "split"]


def refresh_training_tables(store: VersionedTables, spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored training tables from history and staged events, if these changed."""
    merged = materialize(merged_history(spark, data_dir).withColumn("processed_comment", F.lit(None).cast("string")))
    digest = cleaning.fingerprint(merged, ["user_id", "product_id", "rating", "cmt_date"]).first()["digest"]
    if (store.current() or {}).get("key") == digest:
        return store.read("interactions")
    events = read_table(spark, data_dir, "staged_events")
    return rv.publish_training_tables(store, merged, read_table(spark, data_dir, "catalog_products"), digest,
                                      {"merged_events": events})


def nightly_data_refresh(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Merge staged events, rebuild and check the training tables, and return the interactions.

    The tables are stored below ``state`` (a folder per input folder if not given) together with
    the events they contain. Nothing is written while the merged history keeps its fingerprint,
    and a stopped run leaves the old version, so it is simply started again.
    """
    base = state or state_dir(spark, "nightly_refresh/" + data_dir.strip("/").replace("/", "_"))
    return refresh_training_tables(VersionedTables(spark, base), spark, data_dir).select(*NIGHTLY_COLUMNS)


def interaction_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the stored interactions with the staged events and list what was added, changed or removed.

    Without a stored version, the interactions of the history alone are stored first.
    """
    store = VersionedTables(spark, out_dir or work_dir(spark, "interaction_changes"))
    if store.current() is None:
        rv.publish_training_tables(store, rv.clean_reviews(spark, data_dir), read_table(spark, data_dir, "catalog_products"))
    old = store.read("interactions")
    return ingest.changed_interactions(old, refresh_training_tables(store, spark, data_dir))


def purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answered requests whose user bought something within a week, by day and kind of answer."""
    purchases = ingest.typed_events(read_table(spark, data_dir, "staged_events")).filter("interaction_type = 'purchase'")
    requests = read_table(spark, data_dir, "request_log").filter("error is null")
    return monitoring.conversion(requests, purchases.select("user_id", F.col("cmt_date").alias("bought_at")))


# Reference SQL (DuckDB dialect, tables registered as views under their names, UTC
# session time zone) that states what the jobs above return; the tests compare them.

REQUEST_STATS_SQL = """
WITH per_group AS (
    SELECT CAST("timestamp" AS DATE) AS day,
           count(*) AS requests,
           avg(latency_ms) AS latency_mean,
           min(latency_ms) AS latency_min,
           max(latency_ms) AS latency_max,
           list_sort(list(latency_ms))[CAST(floor(count(*) * 0.95) AS BIGINT) + 1] AS latency_p95,
           count(*) FILTER (WHERE fallback) AS fallbacks,
           count(*) FILTER (WHERE error IS NOT NULL) AS errors
    FROM request_log
    GROUP BY GROUPING SETS ((CAST("timestamp" AS DATE)), ())
)
SELECT day, requests, latency_mean, latency_min, latency_max, latency_p95, fallbacks, errors,
       fallbacks / requests AS fallback_rate, errors / requests AS error_rate
FROM per_group
"""

INGEST_STATS_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, interaction_type,
       count(*) AS events, count(DISTINCT interaction_id) AS distinct_events,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM staged_events
GROUP BY 1, 2
"""

# One row per (run, iteration): the latest log line; a tie on time keeps the largest
# values, as the job does.
LATEST_ITERATIONS_SQL = """
SELECT * FROM run_iterations
QUALIFY row_number() OVER (PARTITION BY run_id, iteration
                           ORDER BY "timestamp" DESC, loss DESC, validation_recall DESC NULLS LAST,
                                    validation_ndcg DESC NULLS LAST, wall_time_seconds DESC) = 1
"""

LEARNING_CURVES_SQL = f"""
WITH latest AS ({LATEST_ITERATIONS_SQL})
SELECT run_id, iteration, loss, validation_recall, validation_ndcg,
       loss - lag(loss) OVER (PARTITION BY run_id ORDER BY iteration) AS loss_change
FROM latest
"""

RUN_HISTORY_SQL = f"""
WITH latest AS ({LATEST_ITERATIONS_SQL}), curve AS (
    SELECT run_id, count(DISTINCT iteration) AS iterations, arg_max(loss, iteration) AS final_loss,
           max(validation_recall) AS best_val_recall
    FROM latest GROUP BY run_id
), best AS (
    SELECT run_id,
           row_number() OVER (PARTITION BY model_type
                              ORDER BY recall_at_10 DESC, started_at, run_id) AS place
    FROM training_runs
    WHERE status = 'completed' AND recall_at_10 IS NOT NULL
)
SELECT r.run_id, r.model_type, r.status, r.started_at, r.recall_at_10,
       CAST(coalesce(c.iterations, 0) AS INTEGER) AS iterations, c.final_loss, c.best_val_recall,
       coalesce(b.place = 1, false) AS is_best
FROM training_runs r LEFT JOIN curve c USING (run_id) LEFT JOIN best b USING (run_id)
"""
