"""Service monitoring: request statistics, training run history, health windows and alerts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalrec.session import ship_package


def order_statistic(df: DataFrame, group: list[str], value: str, index: Column, out: str,
                    buckets: int = 256) -> DataFrame:
    """The zero-based ``index``-th smallest ``value`` per group, exactly.

    Values are cut into equal-width buckets between the group's min and max; bucket
    counts aggregate map-side, the bucket holding the index is found from the
    cumulative counts, and only that bucket's rows are sorted. A group is never
    sorted whole in one task.
    """
    g = df.groupBy(*group).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"),
                               F.count(F.lit(1)).alias("__n"))
    g = g.withColumn("__idx", index)
    width = (F.col("__hi") - F.col("__lo")) / buckets
    x = df.select(*group, value).join(g, group)
    b = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("__lo")) / width), F.lit(buckets - 1))) \
        .otherwise(F.lit(0)).cast("int")
    x = x.withColumn("__b", b)
    counts = x.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("__cum", F.sum("__c").over(w)).join(g.select(*group, "__idx"), group)
    hit = cum.filter((F.col("__cum") - F.col("__c") <= F.col("__idx")) & (F.col("__cum") > F.col("__idx"))) \
        .select(*group, F.col("__b").alias("__bb"), (F.col("__idx") - (F.col("__cum") - F.col("__c"))).alias("__off"))
    inb = x.join(hit, group).filter(F.col("__b") == F.col("__bb"))
    wr = Window.partitionBy(*group).orderBy(value)
    ranked = inb.withColumn("__r", F.row_number().over(wr) - 1).filter(F.col("__r") == F.col("__off"))
    return ranked.select(*group, F.col(value).alias(out))


def request_stats(log: DataFrame, since: str | None = None, user_id: int | None = None) -> DataFrame:
    """Requests, latency summary (p95 = sorted[floor(0.95·n)]), fallbacks and errors per UTC day and overall."""
    x = log
    if since:
        x = x.filter(F.col("timestamp") >= F.to_timestamp(F.lit(since)))
    if user_id is not None:
        x = x.filter(F.col("user_id") == user_id)
    x = x.select(F.to_date("timestamp").alias("day"), "latency_ms", "fallback", "error")
    both = x.unionByName(x.withColumn("day", F.lit(None).cast("date"))).withColumn(
        "__g", F.coalesce(F.col("day").cast("string"), F.lit("all")))
    agg = both.groupBy("__g", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("latency_mean"),
        F.min("latency_ms").alias("latency_min"), F.max("latency_ms").alias("latency_max"),
        F.count_if(F.col("fallback")).alias("fallbacks"), F.count_if(F.col("error").isNotNull()).alias("errors"))
    p95 = order_statistic(both, ["__g"], "latency_ms", F.floor(F.col("__n") * 0.95).cast("long"), "latency_p95")
    j = agg.join(p95, "__g")
    return j.select("day", F.col("requests").cast("bigint"), "latency_mean", "latency_min", "latency_max",
                    "latency_p95", F.col("fallbacks").cast("bigint"), F.col("errors").cast("bigint"),
                    (F.col("fallbacks") / F.col("requests")).alias("fallback_rate"),
                    (F.col("errors") / F.col("requests")).alias("error_rate"))


def latest_iterations(iterations: DataFrame) -> DataFrame:
    """One row per (run, iteration): the latest logged one."""
    best = F.max(F.struct("timestamp", "loss", "validation_recall", "validation_ndcg", "wall_time_seconds"))
    return iterations.groupBy("run_id", "iteration").agg(best.alias("b")).select(
        "run_id", "iteration", "b.timestamp", "b.loss", "b.validation_recall", "b.validation_ndcg",
        "b.wall_time_seconds")


def learning_curves(iterations: DataFrame) -> DataFrame:
    """Loss and validation metrics per iteration, with the change from the previous iteration."""
    it = latest_iterations(iterations)
    w = Window.partitionBy("run_id").orderBy("iteration")
    return it.select("run_id", "iteration", "loss", "validation_recall", "validation_ndcg",
                     (F.col("loss") - F.lag("loss").over(w)).alias("loss_change"))


def run_history(runs: DataFrame, iterations: DataFrame) -> DataFrame:
    """Each run's outcome and curve summary; the best completed run per model type is flagged."""
    it = latest_iterations(iterations)
    summ = it.groupBy("run_id").agg(
        F.count_distinct("iteration").cast("int").alias("iterations"),
        F.max_by("loss", "iteration").alias("final_loss"),
        F.max("validation_recall").alias("best_val_recall"))
    done = runs.filter((F.col("status") == "completed") & F.col("recall_at_10").isNotNull())
    w = Window.partitionBy("model_type").orderBy(F.col("recall_at_10").desc(), F.col("started_at").asc(),
                                                 F.col("run_id").asc())
    best = done.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).select(
        "run_id", F.lit(True).alias("is_best"))
    j = runs.join(summ, "run_id", "left").join(best, "run_id", "left")
    return j.select("run_id", "model_type", "status", "started_at", "recall_at_10",
                    F.coalesce("iterations", F.lit(0)).alias("iterations"), "final_loss", "best_val_recall",
                    F.coalesce("is_best", F.lit(False)).alias("is_best"))


def _quantile_from_sorted(arr: Column, n: Column, p: float) -> Column:
    return F.element_at(arr, (F.floor(n * p) + 1).cast("int"))


def window_metrics(log: DataFrame, size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Health metrics per event-time window (batch): requests, mean latency, rates, p50/p95/p99."""
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    g = log.groupBy(win.alias("w")).agg(*health_aggregates())
    return finish_health(g)


def health_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("latency_mean"),
            F.count_if(F.col("fallback")).alias("__fb"), F.count_if(F.col("error").isNotNull()).alias("__err"),
            F.sort_array(F.collect_list("latency_ms")).alias("__lat")]


def finish_health(g: DataFrame) -> DataFrame:
    n = F.col("requests")
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    n.cast("bigint").alias("requests"), "latency_mean",
                    (F.col("__fb") / n).alias("fallback_rate"), (F.col("__err") / n).alias("error_rate"),
                    _quantile_from_sorted(F.col("__lat"), n, 0.5).alias("p50"),
                    _quantile_from_sorted(F.col("__lat"), n, 0.95).alias("p95"),
                    _quantile_from_sorted(F.col("__lat"), n, 0.99).alias("p99"))


# Default alert rules: name, metric, comparator, threshold, window, severity.
DEFAULT_RULES = [
    ("high_latency", "latency_mean", ">", 200.0, "5 minutes", "warning"),
    ("critical_latency", "p95", ">", 500.0, "5 minutes", "critical"),
    ("high_error_rate", "error_rate", ">", 0.05, "5 minutes", "critical"),
    ("high_fallback_rate", "fallback_rate", ">", 0.95, "1 hour", "warning"),
    ("low_traffic", "requests_per_minute", "<", 1.0, "5 minutes", "warning"),
]


def _minutes(window: str) -> int:
    num, unit = window.split()
    return int(num) * (60 if unit.startswith("hour") else 1)


def fill_gaps(metrics: DataFrame, size: str) -> DataFrame:
    """Every tumbling window between the first and last one of ``metrics``, those without requests included."""
    m = _minutes(size)
    step = m * 60
    starts = metrics.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).select(
        F.explode(F.sequence(F.unix_seconds("lo"), F.unix_seconds("hi"), F.lit(step).cast("long"))).alias("s")).select(
        F.timestamp_seconds("s").alias("window_start"))
    j = starts.join(metrics.drop("window_end"), "window_start", "left")
    return j.withColumn("requests", F.coalesce("requests", F.lit(0))).withColumn(
        "requests_per_minute", F.col("requests") / float(m))


def evaluate_alerts(log: DataFrame, rules: list[tuple] | None = None) -> DataFrame:
    """(rule, severity, window_start, value, window_end) for each window where a rule's comparison holds."""
    rs = rules or DEFAULT_RULES
    log = log.filter("timestamp is not null")
    return alerts_in_windows({size: window_metrics(log, size) for size in {r[4] for r in rs}}, rs)


def alerts_in_windows(metrics: dict[str, DataFrame], rules: list[tuple]) -> DataFrame:
    """``evaluate_alerts`` on window metrics that were computed before, by window size."""
    windows = {size: fill_gaps(m, size) for size, m in metrics.items()}
    out = None
    for name, metric, op, thr, window, sev in rules:
        v = F.col(metric).cast("double")
        cond = {">": v > thr, "<": v < thr, ">=": v >= thr, "<=": v <= thr, "==": v == thr}[op]
        fired = windows[window].filter(cond).select(
            F.lit(name).alias("rule"), F.lit(sev).alias("severity"), "window_start", v.alias("value"),
            (F.col("window_start") + F.expr(f"INTERVAL {_minutes(window)} MINUTES")).alias("window_end"))
        out = fired if out is None else out.unionByName(fired)
    return out


def incidents(alerts: DataFrame, rules: list[tuple] | None = None, minutes: float = 30.0) -> DataFrame:
    """Runs of consecutive windows in which a rule fires, with their worst value and notifications sent.

    ``minutes`` is the cooldown between two notifications of a rule; it runs on from one incident to
    the next. A rule has one alert per window at most, so its rows grow with time, not with traffic.
    """
    low = [r[0] for r in rules or DEFAULT_RULES if r[2].startswith("<")]
    sent = cooldown(alerts.select("rule", F.col("window_end").alias("alert_at"), "value"), minutes).select(
        "rule", F.col("alert_at").alias("window_end"), F.lit(1).alias("sent"))
    in_time = Window.partitionBy("rule").orderBy("window_start")
    opens = F.coalesce(F.lag("window_end").over(in_time) != F.col("window_start"), F.lit(True))
    runs = (alerts.join(sent, ["rule", "window_end"], "left").withColumn("opens", opens.cast("int"))
            .withColumn("incident", F.sum("opens").over(in_time)))
    return runs.groupBy("rule", "incident").agg(
        F.min("window_start").alias("started_at"), F.max("window_end").alias("ended_at"),
        F.count(F.lit(1)).alias("windows"),
        F.when(F.col("rule").isin(low), F.min("value")).otherwise(F.max("value")).alias("worst"),
        F.count("sent").alias("notifications")).drop("incident")


def _cooldown_group(pdf: pd.DataFrame, minutes: float) -> pd.DataFrame:
    pdf = pdf.sort_values("alert_at", kind="stable")
    keep, last = [], None
    for t in pdf["alert_at"]:
        if last is None or (t - last).total_seconds() > minutes * 60:
            keep.append(True)
            last = t
        else:
            keep.append(False)
    return pdf[keep][["rule", "alert_at", "value"]]


def cooldown(alerts: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Emit an alert only when more than ``minutes`` passed since that rule's last emitted one.

    The fold is sequential per rule; a rule's alerts are bounded by the number of
    windows in the period, so each rule is one small group.
    """
    ship_package(alerts.sparkSession)
    return alerts.groupBy("rule").applyInPandas(lambda p: _cooldown_group(p, minutes),
                                                "rule string, alert_at timestamp, value double")


def conversion(requests: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Requests, those followed by a purchase of the same user in less than ``days`` days, and their share.

    ``purchases`` has user_id and bought_at. They are first reduced to what each day of requests
    needs: the user's last purchase of that day, whether there is one on the days between, and
    the first one of the last day. A request then meets one row, however much its user bought.
    """
    day = F.to_date("bought_at")
    bought = (purchases.groupBy("user_id", day.alias("bought_on"))
              .agg(F.min("bought_at").alias("first"), F.max("bought_at").alias("last"))
              .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days)))))
    needed = bought.groupBy("user_id", F.date_sub("bought_on", F.col("later")).alias("day")).agg(
        F.max(F.when(F.col("later") == 0, F.col("last"))).alias("same_day"),
        F.max(F.col("later").between(1, days - 1)).alias("between"),
        F.min(F.when(F.col("later") == days, F.col("first"))).alias("last_day"))
    at = F.col("timestamp")
    hit = ((F.col("same_day") >= at) | F.col("between") | (F.col("last_day") < at + F.expr(f"interval {24 * days} hours")))
    asked = requests.filter("user_id is not null and timestamp is not null").select(
        "user_id", F.to_date("timestamp").alias("day"), "timestamp", "fallback")
    counted = asked.join(needed, ["user_id", "day"], "left").groupBy("day", "fallback").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(hit).alias("converted"))
    return counted.withColumn("rate", F.col("converted") / F.col("requests"))
