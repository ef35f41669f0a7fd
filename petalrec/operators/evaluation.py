"""Ranking metrics per user, evaluation baselines, list-level metrics and model tables.

Lists are (user_id, rank, product_id) with bounded length, so per-user windows
here hold at most one list. Metrics are computed with one join of lists to the
truth and keyed aggregates; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalrec.functions.hashing import uniform
from petalrec.functions.vectors import unit
from petalrec.operators.common import global_rank
from petalrec.operators.kernel import top_k_scores
from petalrec.operators.prep import first_unseen

METRICS = ["recall", "recall_capped", "precision", "ndcg", "ap", "hit", "mrr"]


def _ideal_dcg(n):
    return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0.0),
                       lambda acc, i: acc + F.when(i <= n, 1.0 / F.log2(i + 1.0)).otherwise(0.0))


def evaluate(lists: DataFrame, truth: DataFrame, ks: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Per-user metrics for each k: recall (h/G), capped recall (h/min(G,k)), precision
    (h/k′), NDCG, AP, hit and MRR, with k′ = min(k, list length).

    Users with empty truth are skipped; a user without a list scores 0.
    """
    t = truth.select("user_id", "product_id").distinct()
    g = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("G"))
    lists = lists.select("user_id", "rank", "product_id").join(g.select("user_id"), "user_id", "left_semi")
    hits = (lists.join(t.withColumn("__hit", F.lit(1)), ["user_id", "product_id"], "left")
            .withColumn("__hit", F.coalesce("__hit", F.lit(0))))
    w = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("__cum", F.sum("__hit").over(w))
    ks_arr = F.array(*[F.lit(k) for k in ks])
    per_k = hits.select("*", F.explode(ks_arr).alias("k"))
    user_len = lists.groupBy("user_id").agg(F.max("rank").alias("__len"))
    first_hit = hits.filter(F.col("__hit") == 1).groupBy("user_id").agg(F.min("rank").alias("__first"))
    in_cut = F.col("rank") <= F.col("k")
    agg = per_k.groupBy("user_id", "k").agg(
        F.sum(F.when(in_cut, F.col("__hit")).otherwise(0)).alias("h"),
        F.sum(F.when(in_cut & (F.col("__hit") == 1), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("dcg"),
        F.sum(F.when(in_cut & (F.col("__hit") == 1), F.col("__cum") / F.col("rank")).otherwise(0.0)).alias("ap_sum"),
        F.count(F.when(in_cut, 1)).alias("kp"))
    base = g.crossJoin(F.broadcast(lists.sparkSession.createDataFrame([(k,) for k in ks], "k int")))
    j = (base.join(agg, ["user_id", "k"], "left").join(first_hit, "user_id", "left")
         .join(user_len.select("user_id", "__len"), "user_id", "left"))
    h = F.coalesce("h", F.lit(0)).cast("double")
    kp = F.least(F.col("k"), F.coalesce("__len", F.lit(0)))
    m = F.least(F.col("G"), kp)
    return j.select(
        "user_id", F.col("k").cast("int"),
        (h / F.col("G")).alias("recall"),
        (h / F.least(F.col("G"), F.col("k"))).alias("recall_capped"),
        F.when(kp == 0, F.lit(0.0)).otherwise(h / kp).alias("precision"),
        F.when(m == 0, F.lit(0.0)).otherwise(F.coalesce("dcg", F.lit(0.0)) / _ideal_dcg(m)).alias("ndcg"),
        F.when(m == 0, F.lit(0.0)).otherwise(F.coalesce("ap_sum", F.lit(0.0)) / m).alias("ap"),
        (h > 0).cast("int").alias("hit"),
        F.coalesce(1.0 / F.col("__first"), F.lit(0.0)).alias("mrr"))


def summarize(per_user: DataFrame, metrics: list[str] | None = None,
              by: list[str] | None = None) -> DataFrame:
    """Mean, sample std, min and max of each metric per k (and per ``by`` columns)."""
    ms = metrics or METRICS
    keys = (by or []) + ["k"]
    long = per_user.unpivot(keys + ["user_id"], ms, "metric", "value")
    return long.groupBy(*keys, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------------------
# Baselines

def popular_baseline(users: DataFrame, seen: DataFrame, catalog_ids: DataFrame, k: int = 20) -> DataFrame:
    """Catalogue products by train count descending, then id, minus each user's seen products."""
    counts = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("__c"))
    cat = catalog_ids.select("product_id").distinct().join(counts, "product_id", "left").withColumn(
        "__c", F.coalesce("__c", F.lit(0)))
    ranked = global_rank(cat, [F.col("__c").desc(), F.col("product_id").asc()], "pop_rank")
    picks = first_unseen(users, ranked, seen, k)
    return picks.select("user_id", F.col("pos").cast("int").alias("rank"), "product_id")


def text_baseline(seen: DataFrame, units: DataFrame, strategy: str = "mean", k: int = 20) -> DataFrame:
    """Cosine to the mean or element-wise max of the user's seen unit vectors."""
    from petalrec.operators.catalog import user_profiles
    prof = user_profiles(seen, units, strategy)
    q = prof.select("user_id", unit(F.col("profile")).alias("features"))
    items = units.select("product_id", F.col("unit").alias("features"))
    res = top_k_scores(q, items, k, exclude=seen.select("user_id", "product_id"))
    return res.select("user_id", "rank", "product_id")


def random_baseline(users: DataFrame, seen: DataFrame, catalog_ids: DataFrame, k: int = 20,
                    seed: int = 42) -> DataFrame:
    """k distinct unseen catalogue products per user, uniformly without replacement.

    Each user draws catalogue positions from a seeded hash, drops seen and repeated
    products and keeps the first k in draw order, which is sequential sampling
    without replacement. The number of draws grows with the user's history, so a
    heavy user draws more; a user whose draws still fall short (or who has seen
    nearly everything) ranks all unseen products by a seeded hash instead.
    """
    cat = global_rank(catalog_ids.select("product_id").distinct(), [F.col("product_id").asc()], "__idx")
    n = cat.agg(F.count(F.lit(1)).alias("__n"))
    s = seen.select("user_id", "product_id").distinct().join(cat.select("product_id"), "product_id", "left_semi")
    s_counts = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("__s"))
    u = (users.select("user_id").distinct().join(s_counts, "user_id", "left")
         .withColumn("__s", F.coalesce("__s", F.lit(0))).crossJoin(F.broadcast(n))
         .withColumn("__need", F.least(F.lit(k), F.col("__n") - F.col("__s"))))
    draws = F.lit(3) * (F.lit(k) + F.col("__s")) + 30
    sparse = u.filter(F.col("__n") - F.col("__s") > 4 * k)
    ex = sparse.select("user_id", "__n", "__need", F.explode(F.sequence(F.lit(0), draws - 1)).alias("__j"))
    ex = ex.withColumn("__idx", (F.floor(uniform(seed, F.col("user_id"), F.col("__j")) * F.col("__n")) + 1)
                       .cast("int"))
    cand = (ex.join(cat, "__idx").join(s, ["user_id", "product_id"], "left_anti")
            .groupBy("user_id", "product_id").agg(F.min("__j").alias("__j"), F.first("__need").alias("__need")))
    w = Window.partitionBy("user_id").orderBy("__j")
    first = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("__need"))
    got = first.groupBy("user_id").agg(F.count(F.lit(1)).alias("__got"))
    short = (u.join(got, "user_id", "left")
             .filter(F.coalesce("__got", F.lit(0)) < F.col("__need")).select("user_id", "__need"))
    dense = (short.crossJoin(cat.select("product_id"))
             .join(s, ["user_id", "product_id"], "left_anti")
             .withColumn("__u", uniform(seed + 1, "user_id", "product_id")))
    wd = Window.partitionBy("user_id").orderBy("__u")
    dense = dense.withColumn("rank", F.row_number().over(wd)).filter(F.col("rank") <= F.col("__need"))
    keep = first.join(short, "user_id", "left_anti")
    return (keep.select("user_id", F.col("rank").cast("int"), "product_id")
            .unionByName(dense.select("user_id", F.col("rank").cast("int"), "product_id")))


# ---------------------------------------------------------------------------
# List-level metrics

def coverage(lists: DataFrame, catalog_ids: DataFrame, ks: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Distinct recommended products ÷ catalogue size, per k."""
    size = catalog_ids.agg(F.count(F.lit(1)).alias("catalog_size"))
    kk = lists.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    x = lists.select("rank", "product_id").crossJoin(F.broadcast(kk)).filter(F.col("rank") <= F.col("k"))
    d = x.groupBy("k").agg(F.count_distinct("product_id").alias("distinct_items"))
    d = kk.join(d, "k", "left").withColumn("distinct_items", F.coalesce("distinct_items", F.lit(0)))
    return d.crossJoin(size).select(
        "k", F.col("distinct_items").cast("bigint"), F.col("catalog_size").cast("bigint"),
        (F.col("distinct_items") / F.col("catalog_size")).alias("coverage"))


def diversity(lists: DataFrame, units: DataFrame) -> DataFrame:
    """1 − mean pairwise cosine of listed items with non-zero vectors, clipped to [0, 1].

    The pair sum is (‖Σv‖² − Σ‖v‖²) / 2 over unit vectors, so it needs one
    aggregate per list and no pairs.
    """
    v = units.filter(F.col("norm") > 0).select("product_id", "unit")
    j = lists.select("user_id", "product_id").join(v, "product_id")
    e = j.select("user_id", "product_id", F.posexplode("unit").alias("pos", "x"))
    per_pos = e.groupBy("user_id", "pos").agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"))
    tot = per_pos.groupBy("user_id").agg(F.sum(F.col("s") * F.col("s")).alias("ss"), F.sum("q").alias("qq"))
    n = j.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = lists.select("user_id").distinct()
    r = users.join(tot, "user_id", "left").join(n, "user_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    pairs = F.col("n") * (F.col("n") - 1) / 2.0
    mean_cos = ((F.col("ss") - F.col("qq")) / 2.0) / pairs
    div = F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.least(F.greatest(1.0 - mean_cos, F.lit(0.0)), F.lit(1.0)))
    return r.select("user_id", div.alias("diversity"), F.col("n").cast("int").alias("n_vectors"))


def novelty(lists: DataFrame, popularity: DataFrame, n_users: float | None = None) -> DataFrame:
    """Mean log2(n_users ÷ pop) of listed items with pop > 0; n_users defaults to max pop + 1."""
    pop = popularity.select("product_id", F.col("count").alias("pop"))
    nu = (pop.agg((F.max("pop") + 1).alias("__nu")) if n_users is None
          else lists.sparkSession.createDataFrame([(float(n_users),)], "__nu double"))
    j = lists.select("user_id", "product_id").join(pop, "product_id", "left").crossJoin(F.broadcast(nu))
    val = F.when(F.col("pop") > 0, F.log2(F.col("__nu") / F.col("pop")))
    return j.groupBy("user_id").agg(F.avg(val).alias("novelty"))


def alignment(lists: DataFrame, profiles: DataFrame, units: DataFrame) -> DataFrame:
    """Mean cosine of listed items to the user's profile, clipped to [0, 1] after averaging."""
    from petalrec.functions.vectors import cosine
    j = (lists.select("user_id", "product_id").join(profiles.select("user_id", "profile"), "user_id")
         .join(units.select("product_id", "unit"), "product_id"))
    return (j.groupBy("user_id").agg(F.avg(cosine(F.col("profile"), F.col("unit"))).alias("a"))
            .select("user_id", F.least(F.greatest("a", F.lit(0.0)), F.lit(1.0)).alias("alignment")))


def cold_coverage(lists: DataFrame, catalog_ids: DataFrame, train: DataFrame, threshold: int = 5) -> DataFrame:
    """Share of catalogue products with fewer than ``threshold`` train rows that appear in a list."""
    counts = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("__c"))
    cold = (catalog_ids.select("product_id").distinct().join(counts, "product_id", "left")
            .filter(F.coalesce("__c", F.lit(0)) < threshold).select("product_id"))
    rec = cold.join(lists.select("product_id").distinct(), "product_id", "left_semi")
    a = cold.agg(F.count(F.lit(1)).alias("cold_items"))
    b = rec.agg(F.count(F.lit(1)).alias("cold_recommended"))
    return a.crossJoin(b).select(
        F.col("cold_items").cast("bigint"), F.col("cold_recommended").cast("bigint"),
        F.when(F.col("cold_items") == 0, F.lit(0.0)).otherwise(F.col("cold_recommended") / F.col("cold_items"))
        .alias("share"))


def serendipity(lists: DataFrame, truth: DataFrame, baseline: DataFrame, k: int = 10) -> DataFrame:
    """Hits in the top k′ that the baseline's top k′ misses, ÷ k′ (0 when k′ = 0)."""
    t = truth.select("user_id", "product_id").distinct()
    users = t.select("user_id").distinct()
    ln = lists.groupBy("user_id").agg(F.max("rank").alias("__len"))
    top = lists.filter(F.col("rank") <= k).join(ln, "user_id").filter(
        F.col("rank") <= F.least(F.lit(k), F.col("__len")))
    hits = top.join(t, ["user_id", "product_id"], "left_semi")
    base = baseline.join(ln, "user_id").filter(F.col("rank") <= F.least(F.lit(k), F.col("__len")))
    surprising = hits.join(base.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    s = surprising.groupBy("user_id").agg(F.count(F.lit(1)).alias("__s"))
    r = users.join(ln, "user_id", "left").join(s, "user_id", "left")
    kp = F.least(F.lit(k), F.coalesce("__len", F.lit(0)))
    return r.select("user_id", F.when(kp == 0, F.lit(0.0)).otherwise(F.coalesce("__s", F.lit(0)) / kp)
                    .alias("serendipity"))


ACTIVITY_BINS = [("[2,5)", 2, 5), ("[5,10)", 5, 10), ("[10,50)", 10, 50), ("[50,inf)", 50, None)]


def activity_bin(activity: Column) -> Column:
    """The name of the activity bin that a number of training rows falls into; null below the first."""
    b = F.lit(None).cast("string")
    for name, lo, hi in reversed(ACTIVITY_BINS):
        inside = (activity >= lo) if hi is None else ((activity >= lo) & (activity < hi))
        b = F.when(inside, F.lit(name)).otherwise(b)
    return b


def stratify(per_user: DataFrame, activity: DataFrame,
             metrics: tuple[str, ...] = ("recall", "precision", "ndcg", "hit"),
             ks: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Mean metrics per activity bin and k; every bin appears, empty bins report 0."""
    spark = per_user.sparkSession
    binned = per_user.join(activity, "user_id", "left").withColumn(
        "bin", activity_bin(F.col("activity"))).filter(F.col("bin").isNotNull())
    long = binned.unpivot(["bin", "k", "user_id"], list(metrics), "metric", "value")
    agg = long.groupBy("bin", "k", "metric").agg(F.count(F.lit(1)).alias("users"), F.avg("value").alias("mean"))
    grid = spark.createDataFrame([(n, k, m) for n, _, _ in ACTIVITY_BINS for k in ks for m in metrics],
                                 "bin string, k int, metric string")
    return grid.join(agg, ["bin", "k", "metric"], "left").select(
        "bin", "k", "metric", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("mean", F.lit(0.0)).alias("mean"))


def binned_quality(lists: DataFrame, truth: DataFrame, activity: DataFrame, n_catalog: int,
                   k: int = 10) -> DataFrame:
    """(bin, users, recall, ndcg, coverage) of k-lists over the users with a truth, one row per activity bin."""
    bins = activity.select("user_id", activity_bin(F.col("activity")).alias("bin")).filter("bin is not null")
    quality = evaluate(lists, truth, (k,)).join(bins, "user_id").groupBy("bin").agg(
        F.count(F.lit(1)).alias("users"), F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"))
    shown = (lists.filter(F.col("rank") <= k).join(truth.select("user_id").distinct(), "user_id", "left_semi")
             .join(bins, "user_id").select("bin", "product_id").distinct().groupBy("bin")
             .agg((F.count(F.lit(1)) / F.lit(n_catalog)).alias("coverage")))
    names = lists.sparkSession.createDataFrame([(name,) for name, _, _ in ACTIVITY_BINS], "bin string")
    return names.join(quality, "bin", "left").join(shown, "bin", "left").fillna(
        0, ["users", "recall", "ndcg", "coverage"])


def compare_models(per_user: DataFrame, baseline: str = "popular",
                   metrics: tuple[str, ...] = ("recall", "precision", "ndcg", "ap", "hit", "mrr")) -> DataFrame:
    """Model × metric × k table of mean, std, min, max and lift over the baseline model."""
    s = summarize(per_user, list(metrics), ["model"])
    b = s.filter(F.col("model") == baseline).select("metric", "k", F.col("mean").alias("__b"))
    j = s.join(b, ["metric", "k"], "left")
    lift = F.col("mean") - F.col("__b")
    return j.select("model", "metric", "k", "mean", "std", "min", "max", lift.alias("lift"),
                    F.when(F.col("__b") > 0, 100.0 * lift / F.col("__b")).otherwise(F.lit(0.0)).alias("lift_pct"))
