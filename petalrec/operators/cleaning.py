"""Cleaning the raw review export: typing, validation, deduplication and profiles.

All steps are projections, filters and keyed aggregates. Nothing is imputed: a
row that fails a rule is set aside with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalrec.functions.parse import (parse_finite_double, parse_id, parse_review_time,
                                      trim_ws)

OUTCOMES = ["accepted", "type_error", "missing_value", "missing_time", "rating_range"]
REVIEW_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "comment", "processed_comment"]


def validate_reviews(raw: DataFrame, lo: float = 1.0, hi: float = 5.0,
                     formats: list[str] | None = None) -> DataFrame:
    """Type every row and tag it with its outcome (``reject_reason``).

    Reasons, first one wins: ``type_error`` (non-blank id or rating that does not
    parse), ``missing_value`` (blank id or rating), ``missing_time`` (no time
    format parses), ``rating_range`` (rating outside [lo, hi]); else ``accepted``.
    """
    u, p, r, t = (trim_ws("user_id"), trim_ws("product_id"), trim_ws("rating"),
                  trim_ws("cmt_date"))
    uid, pid, rating = parse_id(u), parse_id(p), parse_finite_double(r)
    ts = parse_review_time(t, formats)

    def blank(c):
        return c.isNull() | (c == "")

    type_error = ((~blank(u) & uid.isNull()) | (~blank(p) & pid.isNull())
                  | (~blank(r) & rating.isNull()))
    missing = blank(u) | blank(p) | blank(r)
    # Accepted comes first, so that a filter on accepted rows tests this one condition and no reasons.
    accepted = (uid.isNotNull() & pid.isNotNull() & rating.isNotNull() & ts.isNotNull()
                & (rating >= lo) & (rating <= hi))
    fault = (F.when(type_error, "type_error")
             .when(missing, "missing_value")
             .when(ts.isNull(), "missing_time")
             .otherwise("rating_range"))
    reason = F.when(accepted, "accepted").otherwise(fault)
    return raw.select(uid.alias("user_id"), pid.alias("product_id"), rating.alias("rating"),
                      ts.alias("cmt_date"), "comment", "processed_comment",
                      reason.alias("reject_reason"))


def accepted_reviews(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason") == "accepted").select(*REVIEW_COLUMNS)


def rejected_reviews(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason") != "accepted")


def validation_report(validated: DataFrame) -> DataFrame:
    """Rows and share per outcome; every outcome appears, 0 when absent."""
    spark = validated.sparkSession
    counts = validated.groupBy("reject_reason").count()
    outcomes = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)],
                                     "outcome string, ord int")
    total = validated.agg(F.count(F.lit(1)).alias("total"))
    return (F.broadcast(outcomes)
            .join(counts, outcomes.outcome == counts.reject_reason, "left")
            .crossJoin(F.broadcast(total))
            .select("outcome", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"),
                    (F.coalesce("count", F.lit(0)) / F.col("total")).alias("share"), "ord")
            .orderBy("ord").drop("ord"))


def dedup_latest(reviews: DataFrame) -> DataFrame:
    """One row per (user, product): the latest time, then the highest rating.

    A keyed aggregate of a struct, so exact repeats (a scripted account posting the
    same review many times) collapse in the map-side partial aggregate before the
    shuffle. The struct order makes the pick deterministic on full ties.
    """
    best = F.max(F.struct("cmt_date", "rating", "comment", "processed_comment")).alias("b")
    return (reviews.groupBy("user_id", "product_id").agg(best)
            .select("user_id", "product_id", "b.rating", "b.cmt_date", "b.comment",
                    "b.processed_comment"))


def detect_outliers(reviews: DataFrame, max_user: int = 500, min_item: int = 3,
                    bias: float = 0.9) -> DataFrame:
    """Flag very active users, rarely reviewed products and dominant ratings. Removes nothing."""
    total = reviews.agg(F.count(F.lit(1)).alias("total"))
    users = (reviews.groupBy("user_id").count().filter(F.col("count") > max_user)
             .select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("id"),
                     "count"))
    items = (reviews.groupBy("product_id").count().filter(F.col("count") < min_item)
             .select(F.lit("item").alias("kind"), F.col("product_id").cast("string").alias("id"),
                     "count"))
    ratings = (reviews.groupBy("rating").count()
               .select(F.lit("rating").alias("kind"), F.col("rating").cast("string").alias("id"),
                       "count"))
    flagged = users.unionByName(items).unionByName(ratings)
    out = (flagged.crossJoin(F.broadcast(total))
           .select("kind", "id", F.col("count").cast("bigint").alias("count"),
                   (F.col("count") / F.col("total")).alias("share")))
    return out.filter((F.col("kind") != "rating") | (F.col("share") > bias))


def quality_report(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """Null count and share per raw column, then the rating histogram of accepted rows."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = raw.agg(*aggs)
    nulls = (wide.unpivot("__rows", cols, "name", "count")
             .select(F.lit("nulls").alias("kind"), "name", F.col("count").cast("bigint"),
                     (F.col("count") / F.col("__rows")).alias("share")))
    acc_total = accepted.agg(F.count(F.lit(1)).alias("n"))
    hist = (accepted.groupBy(F.format_string("%.1f", "rating").alias("name")).count()
            .crossJoin(F.broadcast(acc_total))
            .select(F.lit("rating").alias("kind"), "name", F.col("count").cast("bigint"),
                    (F.col("count") / F.col("n")).alias("share")))
    return nulls.unionByName(hist)


def fingerprint(df: DataFrame, cols: list[str]) -> DataFrame:
    """Order-independent digest of the multiset of rows over ``cols``.

    Each row is hashed (MD5 of its canonical text); the digest combines the row
    count and the exact decimal sums of two 60-bit slices of the row hashes, so no
    global sort is needed and the aggregate is partial on every executor.
    """
    canon = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                    for c in cols])
    h = F.md5(canon)
    s1 = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(20,0)")
    s2 = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(20,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(s1).alias("s1"), F.sum(s2).alias("s2"))
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"),
                                F.coalesce(F.col("s1").cast("string"), F.lit("0")),
                                F.coalesce(F.col("s2").cast("string"), F.lit("0"))), 256)
    return agg.select(F.col("rows").cast("bigint"), digest.alias("digest"))
