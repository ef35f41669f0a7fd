"""Drift checks between an old and a new period of reviews, and across vector versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalrec.functions.stats import ks_pvalue_col
from petalrec.functions.vectors import cosine, is_zero
from petalrec.operators.common import global_rank


def periods(reviews: DataFrame, cut: str = "2024-01-01 00:00:00",
            as_of: str = "2025-01-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """(old, new): rows before ``cut``, and rows in [cut, as_of)."""
    c, a = F.to_timestamp(F.lit(cut)), F.to_timestamp(F.lit(as_of))
    return (reviews.filter(F.col("cmt_date") < c),
            reviews.filter((F.col("cmt_date") >= c) & (F.col("cmt_date") < a)))


def rating_drift(old: DataFrame, new: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov test on ratings with the asymptotic p-value."""
    both = (old.select(F.lit("old").alias("p"), "rating")
            .unionByName(new.select(F.lit("new").alias("p"), "rating")))
    mom = both.groupBy().agg(
        F.count_if(F.col("p") == "old").alias("n_old"), F.count_if(F.col("p") == "new").alias("n_new"),
        F.avg(F.when(F.col("p") == "old", F.col("rating"))).alias("mean_old"),
        F.avg(F.when(F.col("p") == "new", F.col("rating"))).alias("mean_new"),
        F.stddev_pop(F.when(F.col("p") == "old", F.col("rating"))).alias("std_old"),
        F.stddev_pop(F.when(F.col("p") == "new", F.col("rating"))).alias("std_new"))
    # Counts per distinct rating value; the window runs over distinct values only.
    per_val = both.groupBy("rating").agg(F.count_if(F.col("p") == "old").alias("co"),
                                         F.count_if(F.col("p") == "new").alias("cn"))
    w = Window.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cdf = per_val.withColumn("so", F.sum("co").over(w)).withColumn("sn", F.sum("cn").over(w))
    d = cdf.crossJoin(mom.select("n_old", "n_new")).agg(
        F.max(F.abs(F.try_divide("so", "n_old") - F.try_divide("sn", "n_new"))).alias("d"))
    j = mom.crossJoin(d)
    empty = (F.col("n_old") == 0) | (F.col("n_new") == 0)
    dstat = F.when(~empty, F.col("d"))
    lam = dstat * F.sqrt(F.try_divide(F.col("n_old") * F.col("n_new"), F.col("n_old") + F.col("n_new")))
    out = j.withColumn("d_stat", dstat).withColumn("p_value", F.when(~empty, ks_pvalue_col(lam)))
    return out.select(F.col("n_old").cast("bigint"), F.col("n_new").cast("bigint"), "mean_old", "mean_new",
                      "std_old", "std_new", "d_stat", "p_value",
                      F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("drift"))


def histogram_drift(old: DataFrame, new: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Shares of ratings 1–5 per period, their absolute differences, and the total (rating 0)."""
    spark = old.sparkSession
    rs = spark.createDataFrame([(r,) for r in range(1, 6)], "rating int")

    def shares(df, name):
        tot = df.agg(F.count(F.lit(1)).alias("__n"))
        c = df.filter(F.col("rating").isin([1.0, 2.0, 3.0, 4.0, 5.0])).groupBy(
            F.col("rating").cast("int").alias("rating")).agg(F.count(F.lit(1)).alias("__c"))
        return (rs.join(c, "rating", "left").crossJoin(tot)
                .select("rating", F.when(F.col("__n") > 0, F.coalesce("__c", F.lit(0)) / F.col("__n"))
                        .otherwise(F.lit(0.0)).alias(name)))

    j = shares(old, "share_old").join(shares(new, "share_new"), "rating")
    j = j.withColumn("abs_diff", F.abs(F.col("share_old") - F.col("share_new")))
    total = j.agg(F.sum("abs_diff").alias("abs_diff")).select(
        F.lit(0).alias("rating"), F.lit(None).cast("double").alias("share_old"),
        F.lit(None).cast("double").alias("share_new"), "abs_diff")
    allr = j.unionByName(total)
    flag = total.select((F.col("abs_diff") > threshold).alias("drift"))
    return allr.crossJoin(flag)


def _mid_ranks(counts: DataFrame, col: str, out: str) -> DataFrame:
    """Average ranks of ``col`` (ties share the mean rank), via counts per distinct value."""
    per_val = counts.groupBy(col).agg(F.count(F.lit(1)).alias("__t"))
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    r = per_val.withColumn("__below", F.coalesce(F.sum("__t").over(w), F.lit(0)))
    r = r.withColumn(out, F.col("__below") + (F.col("__t") + 1) / 2.0).select(col, out)
    return counts.join(r, col)


def popularity_shift(old: DataFrame, new: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Spearman correlation of product review counts over products seen in both periods."""
    co = old.groupBy("product_id").agg(F.count(F.lit(1)).alias("c_old"))
    cn = new.groupBy("product_id").agg(F.count(F.lit(1)).alias("c_new"))
    common = co.join(cn, "product_id")
    ranked = _mid_ranks(_mid_ranks(common, "c_old", "r_old"), "c_new", "r_new")
    s = ranked.agg(F.count(F.lit(1)).alias("common_items"), F.corr("r_old", "r_new").alias("rho"),
                   F.stddev_pop("r_old").alias("so"), F.stddev_pop("r_new").alias("sn"))
    ok = (F.col("common_items") >= 2) & (F.col("so") > 0) & (F.col("sn") > 0)
    rho = F.when(ok, F.col("rho"))
    return s.select(F.col("common_items").cast("bigint"), rho.alias("spearman"),
                    F.coalesce(rho < threshold, F.lit(False)).alias("drift"))


def top_set_drift(old: DataFrame, new: DataFrame, k: int = 20, threshold: float = 0.2) -> DataFrame:
    """Jaccard distance of the two periods' top-k products, with each product's status."""
    def top(df, name):
        c = df.groupBy("product_id").agg(F.count(F.lit(1)).alias("__c"))
        return global_rank(c, [F.col("__c").desc(), F.col("product_id").asc()], "__r").filter(
            F.col("__r") <= k).select("product_id", F.lit(True).alias(name))

    j = top(old, "in_old").join(top(new, "in_new"), "product_id", "full")
    status = (F.when(F.col("in_old") & F.col("in_new"), "kept").when(F.col("in_new"), "new")
              .otherwise("dropped"))
    s = j.agg(F.count_if(F.col("in_old") & F.col("in_new")).alias("i"), F.count(F.lit(1)).alias("u"))
    dist = s.select(F.when(F.col("u") == 0, F.lit(0.0)).otherwise(1.0 - F.col("i") / F.col("u")).alias("distance"))
    return (j.select("product_id", status.alias("status")).crossJoin(dist)
            .withColumn("drift", F.col("distance") > threshold))


def activity_drift(old: DataFrame, new: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Relative change in rows per active user; returning and new users."""
    uo = old.groupBy("user_id").agg(F.count(F.lit(1)).alias("ro"))
    un = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("rn"))
    j = uo.join(un, "user_id", "full")
    s = j.agg(F.count("ro").alias("users_old"), F.count("rn").alias("users_new"),
              F.sum("ro").alias("rows_old"), F.sum("rn").alias("rows_new"),
              F.count_if(F.col("ro").isNotNull() & F.col("rn").isNotNull()).alias("returning"),
              F.count_if(F.col("ro").isNull() & F.col("rn").isNotNull()).alias("new_users"))
    rpo = F.when(F.col("users_old") > 0, F.col("rows_old") / F.col("users_old"))
    rpn = F.when(F.col("users_new") > 0, F.col("rows_new") / F.col("users_new"))
    x = s.withColumn("rows_per_user_old", rpo).withColumn("rows_per_user_new", rpn)
    rel = F.when((F.col("rows_per_user_old") > 0) & F.col("rows_per_user_new").isNotNull(),
                 (F.col("rows_per_user_new") - F.col("rows_per_user_old")) / F.col("rows_per_user_old"))
    x = x.withColumn("rel_change", rel)
    return x.select(F.col("users_old").cast("bigint"), F.col("users_new").cast("bigint"),
                    "rows_per_user_old", "rows_per_user_new", "rel_change",
                    F.coalesce(F.abs("rel_change") > threshold, F.lit(False)).alias("drift"),
                    F.col("returning").cast("bigint"), F.col("new_users").cast("bigint"))


def embedding_drift(old: DataFrame, new: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Cosine per product between two vector versions, with summary and drift flag."""
    j = old.select("product_id", F.col("embedding").alias("a")).join(
        new.select("product_id", F.col("embedding").alias("b")), "product_id")
    c = j.select("product_id", F.when(is_zero(F.col("a")) | is_zero(F.col("b")), F.lit(0.0))
                 .otherwise(cosine(F.col("a"), F.col("b"))).alias("cosine"))
    s = c.agg(F.avg("cosine").alias("mean"), F.stddev_pop("cosine").alias("std"),
              F.min("cosine").alias("min"), F.count_if(F.col("cosine") < threshold).cast("bigint").alias("below"))
    return c.crossJoin(s).withColumn("drift", F.col("mean") < threshold)


def data_age_days(reviews: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Days from the latest review before ``as_of`` to ``as_of``."""
    a = F.to_timestamp(F.lit(as_of))
    latest = reviews.filter(F.col("cmt_date") < a).agg(F.max("cmt_date").alias("latest"))
    return latest.select(((F.unix_micros(a) - F.unix_micros("latest")) / 86400e6).alias("age_days"))


def drift_report(rating: DataFrame, histogram: DataFrame, popularity: DataFrame, top_set: DataFrame,
                 activity: DataFrame, embedding: DataFrame, age: DataFrame,
                 max_age_days: float = 30.0) -> DataFrame:
    """One row per check, then 'overall' (any drift) and 'retrain' (rating drift or stale data)."""
    rows = [
        rating.select(F.lit("rating").alias("check"), F.col("p_value").alias("value"), "drift"),
        histogram.filter(F.col("rating") == 0).select(F.lit("histogram").alias("check"),
                                                       F.col("abs_diff").alias("value"), "drift"),
        popularity.select(F.lit("popularity").alias("check"), F.col("spearman").alias("value"), "drift"),
        top_set.groupBy().agg(F.first("distance").alias("value"), F.max("drift").alias("drift")).select(
            F.lit("top_set").alias("check"), "value", F.coalesce("drift", F.lit(False)).alias("drift")),
        activity.select(F.lit("activity").alias("check"), F.col("rel_change").alias("value"), "drift"),
        embedding.groupBy().agg(F.first("mean").alias("value"), F.max("drift").alias("drift")).select(
            F.lit("embedding").alias("check"), "value", F.coalesce("drift", F.lit(False)).alias("drift")),
        age.select(F.lit("data_age").alias("check"), F.col("age_days").alias("value"),
                   F.coalesce(F.col("age_days") > max_age_days, F.lit(False)).alias("drift")),
    ]
    checks = rows[0]
    for r in rows[1:]:
        checks = checks.unionByName(r)
    checks = checks.select("check", F.col("value").cast("double"), "drift")
    summary = checks.agg(
        F.max(F.col("drift").cast("int")).alias("any"),
        F.max(F.when(F.col("check").isin("rating", "data_age"), F.col("drift").cast("int"))).alias("re"))
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("overall").alias("check"), F.lit(None).cast("double").alias("value"),
                 (F.col("any") == 1).alias("drift")),
        F.struct(F.lit("retrain").alias("check"), F.lit(None).cast("double").alias("value"),
                 (F.col("re") == 1).alias("drift")))).alias("x")).select("x.*")
    return checks.unionByName(extra)


def default_as_of() -> str:
    return dt.datetime(2025, 1, 1).strftime("%Y-%m-%d %H:%M:%S")
