"""Segmentation, item filtering, dense IDs, temporal and random splits, training tables.

Per-user facts (counts, last positive, earliest holdout) are keyed aggregates
joined back to the rows, not windows over the user: an aggregate combines
map-side, and adaptive execution splits a hot user's partition in the join,
whereas a window would hand all of a hot user's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalrec.functions.hashing import uniform
from petalrec.operators.common import bottom_m_per_group, global_rank


# ---------------------------------------------------------------------------
# Segments and item filter

def segment_users(labelled: DataFrame, min_n: int = 2, min_pos: int = 1) -> DataFrame:
    """One row per user: rows, positives, trainable flag and segment name."""
    g = labelled.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                        F.sum("is_positive").cast("bigint").alias("n_pos"))
    trainable = (F.col("n") >= min_n) & (F.col("n_pos") >= min_pos)
    return (g.withColumn("is_trainable_user", trainable)
            .withColumn("segment", F.when(trainable, "trainable").otherwise("cold_start")))


def with_segments(labelled: DataFrame, min_n: int = 2, min_pos: int = 1) -> DataFrame:
    seg = segment_users(labelled, min_n, min_pos).select("user_id", "is_trainable_user")
    return labelled.join(seg, "user_id")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Shares of trainable and cold-start users."""
    total = segments.agg(F.count(F.lit(1)).alias("__t"))
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("users"),
                                            F.sum("n").alias("rows"))
            .crossJoin(F.broadcast(total))
            .select("segment", "users", "rows", (F.col("users") / F.col("__t")).alias("share")))


def filter_items(rows: DataFrame, min_pos: int = 5, max_rounds: int = 10) -> DataFrame:
    """Drop every row of products with 1 to min_pos − 1 positives from trainable users.

    Products with no positive are kept and users are not re-segmented, so a
    product's count never changes once other products are removed: the second
    round always drops nothing. The job therefore runs one pass and reports the
    round it stopped in (1 if nothing was dropped, else 2), which equals what
    repeating the rounds up to ``max_rounds`` would report.
    """
    pos = (rows.filter(F.col("is_trainable_user") & (F.col("is_positive") == 1))
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("__np")))
    bad = pos.filter((F.col("__np") >= 1) & (F.col("__np") < min_pos)).select("product_id")
    kept = rows.join(bad, "product_id", "left_anti")
    stop = bad.agg(F.when(F.count(F.lit(1)) > 0, F.lit(min(2, max_rounds))).otherwise(F.lit(1))
                   .cast("int").alias("rounds"))
    return kept.crossJoin(F.broadcast(stop))


# ---------------------------------------------------------------------------
# Dense ids

def dense_ids(df: DataFrame, col: str, kind: str) -> DataFrame:
    """Distinct ``col`` values mapped to 0..n−1 in ascending order, as (kind, id, idx)."""
    ids = df.select(F.col(col).alias("id")).distinct().filter(F.col("id").isNotNull())
    ranked = global_rank(ids, [F.col("id").asc()], "idx")
    return ranked.select(F.lit(kind).alias("kind"), "id", (F.col("idx") - 1).cast("int").alias("idx"))


def encode(df: DataFrame, col: str, mapping: DataFrame, out: str) -> DataFrame:
    """Replace ids by their index; an id missing from the map raises an error."""
    m = mapping.select(F.col("id").alias(col), F.col("idx").alias(out))
    j = df.join(m, col, "left")
    return j.withColumn(out, F.when(F.col(out).isNull(),
                                    F.raise_error(F.concat(F.lit(f"unknown {col}: "), F.col(col).cast("string"))))
                        .otherwise(F.col(out)))


def decode(df: DataFrame, idx_col: str, mapping: DataFrame, out: str) -> DataFrame:
    m = mapping.select(F.col("idx").alias(idx_col), F.col("id").alias(out))
    return df.join(m, idx_col, "left")


# ---------------------------------------------------------------------------
# Temporal split

def _order_key() -> F.Column:
    # Rows of a user in time order, then rating descending, then product ascending:
    # the greatest key is the user's last row.
    return F.struct(F.col("cmt_date"), (-F.col("rating")).alias("nr"), F.col("product_id"))


def leave_one_out(labelled: DataFrame, validation: bool = False,
                  negative_holdout: bool = True) -> DataFrame:
    """Hold out each user's last positive (and last hard negative) in time.

    Adds ``split`` ('train', 'val', 'test', 'dropped') and ``holdout_type``. Train
    is the rows strictly before the user's earliest holdout; other rows are
    dropped. Users without a holdout are all train.
    """
    key = _order_key()
    x = labelled.withColumn("__k", key)
    per_user = x.groupBy("user_id").agg(
        F.max(F.when(F.col("is_positive") == 1, F.col("__k"))).alias("__p1"),
        F.max(F.when(F.col("is_hard_negative") == 1, F.col("__k"))).alias("__n1"))
    if validation:
        second = (x.join(per_user.select("user_id", "__p1"), "user_id")
                  .filter((F.col("is_positive") == 1) & (F.col("__k") < F.col("__p1")))
                  .groupBy("user_id").agg(F.max("__k").alias("__p2")))
        per_user = per_user.join(second, "user_id", "left")
        test = F.when(F.col("__p2").isNotNull(), F.col("__p1"))
        val = F.col("__p2")
    else:
        test = F.col("__p1")
        val = F.when(F.lit(False), F.col("__p1"))
    per_user = per_user.select("user_id", test.alias("__test"), val.alias("__val"),
                               (F.when(test.isNotNull(), F.col("__n1")) if negative_holdout
                                else F.when(F.lit(False), F.col("__n1"))).alias("__neg"))
    per_user = per_user.withColumn("__t", F.least(F.col("__test.cmt_date"), F.col("__val.cmt_date"),
                                                  F.col("__neg.cmt_date")))
    j = x.join(per_user, "user_id")
    k = F.col("__k")
    split = (F.when(k == F.col("__test"), "test")
             .when(k == F.col("__val"), "val")
             .when(k == F.col("__neg"), "test")
             .when(F.col("__t").isNull() | (F.col("cmt_date") < F.col("__t")), "train")
             .otherwise("dropped"))
    hold = (F.when(k == F.col("__test"), "positive").when(k == F.col("__val"), "positive")
            .when(k == F.col("__neg"), "negative"))
    return (j.withColumn("split", split).withColumn("holdout_type", hold)
            .drop("__k", "__test", "__val", "__neg", "__t"))


def split_audit(split: DataFrame) -> DataFrame:
    """Leaking users, rows per split and holdout type, users with a holdout."""
    hold = F.col("split").isin("val", "test")
    per_user = split.groupBy("user_id").agg(
        F.min(F.when(hold, F.col("cmt_date"))).alias("first_hold"),
        F.max(F.when(F.col("split") == "train", F.col("cmt_date"))).alias("last_train"),
        F.max(hold.cast("int")).alias("has_hold"))
    checks = per_user.agg(
        F.count_if(F.col("first_hold") <= F.col("last_train")).cast("bigint").alias("leaking_users"),
        F.count_if(F.col("has_hold") == 1).cast("bigint").alias("users_with_holdout"))
    head = checks.unpivot([], ["leaking_users", "users_with_holdout"], "check", "value")
    by_split = split.groupBy(F.concat(F.lit("split:"), F.col("split")).alias("check")).agg(
        F.count(F.lit(1)).cast("bigint").alias("value"))
    by_hold = (split.filter(F.col("holdout_type").isNotNull())
               .groupBy(F.concat(F.lit("holdout:"), F.col("holdout_type")).alias("check"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("value")))
    return head.unionByName(by_split).unionByName(by_hold)


def random_holdout(df: DataFrame, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Hold out exactly max(1, floor(n·ratio)) random rows of each user with n > 1 rows.

    The pick is the rows with the smallest seeded hash, found per user by
    ``bottom_m_per_group`` so that very active users are split across tasks.
    """
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
    m = F.when(F.col("__n") > 1, F.greatest(F.lit(1), F.floor(F.col("__n") * ratio))).otherwise(0)
    x = (df.join(counts, "user_id").withColumn("__m", m.cast("long"))
         .withColumn("__u", uniform(seed, "user_id", "product_id")))
    picked = bottom_m_per_group(x, ["user_id"], "__u", "__m")
    return (picked.withColumn("split", F.when(F.col("__pick"), "test").otherwise("train"))
            .drop("__n", "__m", "__u", "__pick"))


# ---------------------------------------------------------------------------
# Popularity, negatives and training tables

def item_popularity(train: DataFrame, catalog: DataFrame | None = None,
                    cold_threshold: float = 5.0) -> DataFrame:
    """Train rows per product (0 if none), log count, summed confidence, cold flag and rank."""
    conf = F.col("confidence_score") if "confidence_score" in train.columns else F.lit(0.0)
    counts = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"),
                                             F.sum(conf).alias("total_conf"))
    if catalog is not None:
        counts = catalog.select("product_id").distinct().join(counts, "product_id", "full")
    pop = counts.select("product_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                        F.coalesce("total_conf", F.lit(0.0)).alias("total_conf"))
    pop = (pop.withColumn("log_count", F.log1p("count"))
           .withColumn("is_cold", F.col("total_conf") < cold_threshold))
    ranked = global_rank(pop, [F.col("count").desc(), F.col("product_id").asc()], "pop_rank")
    return ranked.select("product_id", "count", "log_count", "total_conf", "is_cold", "pop_rank")


def top_popular(popularity: DataFrame, k: int = 50) -> DataFrame:
    """The k most popular products (pop_rank ≤ k)."""
    return popularity.filter(F.col("pop_rank") <= k)


def first_unseen(users: DataFrame, ranked_items: DataFrame, seen: DataFrame, n: int,
                 rank_col: str = "pop_rank") -> DataFrame:
    """For each user, the first ``n`` items of a ranked list that the user has not seen.

    Only a prefix of ``n`` + (the user's seen items inside that list) positions
    can hold the answer, so each user expands just that prefix; the list prefix
    is at most ``n`` + list length rows per user and the list itself is joined by
    position. Returns (user_id, product_id, pos) with pos = 1..n.
    """
    lst = ranked_items.select(F.col(rank_col).alias("__pos"), "product_id")
    seen_in = (seen.select("user_id", "product_id").distinct()
               .join(lst, "product_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("__s")))
    u = (users.select("user_id").distinct().join(seen_in, "user_id", "left")
         .withColumn("__len", F.lit(n) + F.coalesce("__s", F.lit(0))))
    exp = u.select("user_id", F.explode(F.sequence(F.lit(1), F.col("__len"))).alias("__pos"))
    cand = exp.join(lst, "__pos").join(seen.select("user_id", "product_id"),
                                       ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("__pos")
    return (cand.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
            .select("user_id", "product_id", "pos", "__pos"))


def eval_negatives(split: DataFrame, n: int = 50, pool: int = 500) -> DataFrame:
    """n unseen products from the pool of most-reviewed products per test user."""
    counts = split.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))
    ranked = global_rank(counts, [F.col("count").desc(), F.col("product_id").asc()], "pop_rank")
    top = ranked.filter(F.col("pop_rank") <= pool)
    test_users = (split.filter(F.col("split") == "test").groupBy("user_id")
                  .agg(F.max("cmt_date").alias("cmt_date")))
    picks = first_unseen(test_users, top, split, n)
    return (picks.join(test_users, "user_id")
            .select("user_id", "product_id", F.lit(0.0).alias("rating"), "cmt_date"))


def hard_negatives(split: DataFrame, k: int = 50) -> DataFrame:
    """Explicit negatives (low-rated train rows) and implicit ones (top-k popular, untouched)."""
    train = split.filter(F.col("split") == "train")
    explicit = (train.filter(F.col("is_hard_negative") == 1)
                .select("user_id", "product_id", F.lit("explicit").alias("source")))
    pop = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))
    top = global_rank(pop, [F.col("count").desc(), F.col("product_id").asc()], "pop_rank").filter(
        F.col("pop_rank") <= k)
    users = train.select("user_id").distinct()
    # The top list has k rows (a parameter), so the per-user expansion is bounded by k.
    implicit = (users.crossJoin(F.broadcast(top.select("product_id")))
                .join(split.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
                .select("user_id", "product_id", F.lit("implicit").alias("source")))
    return explicit.unionByName(implicit)


MATRIX_KINDS = ("confidence", "positive", "normalised", "binary", "scaled")


def interaction_matrix(train: DataFrame, kind: str = "confidence", alpha: float = 40.0) -> DataFrame:
    """(user, product, kind, value); several rows hitting one cell add up."""
    c = F.col("confidence_score")
    if kind == "confidence":
        src, v = train, c
    elif kind == "positive":
        src, v = train.filter(F.col("is_positive") == 1), F.lit(1.0)
    elif kind == "normalised":
        src, v = train, (c - 1.0) / 5.0
    elif kind == "binary":
        src, v = train.filter(c >= 4.5), F.lit(1.0)
    elif kind == "scaled":
        src, v = train, 1.0 + alpha * c
    else:
        raise ValueError(f"unknown matrix kind {kind!r}")
    return (src.groupBy("user_id", "product_id").agg(F.sum(v.cast("double")).alias("value"))
            .select("user_id", "product_id", F.lit(kind).alias("kind"), "value"))


def matrix_profile(matrix: DataFrame) -> DataFrame:
    """Size, density, value moments and suggested ALS settings (one row)."""
    v = F.col("value")
    prof = matrix.agg(F.count_distinct("user_id").cast("bigint").alias("users"),
                      F.count_distinct("product_id").cast("bigint").alias("items"),
                      F.count(F.lit(1)).cast("bigint").alias("nonzeros"),
                      F.avg(v).alias("value_mean"), F.stddev_pop(v).alias("value_std"),
                      F.min(v).alias("value_min"), F.max(v).alias("value_max"))
    items, users, nnz = F.col("items"), F.col("users"), F.col("nonzeros")
    density = nnz / (users * items)
    vmin, vmax = F.col("value_min"), F.col("value_max")
    return prof.select(
        "users", "items", "nonzeros", density.alias("density"), "value_mean", "value_std",
        "value_min", "value_max",
        F.when(items < 1000, 32).when(items < 5000, 64).otherwise(128).cast("int").alias("rank"),
        F.when(density < 0.001, 0.1).when(density < 0.01, 0.05).otherwise(0.01).alias("reg"),
        F.when(vmin >= vmax, 20.0).when(vmax <= 1, 10.0).when(vmax <= 6, 40.0).otherwise(80.0)
        .alias("alpha"),
        F.when(nnz / users < 3, 20).otherwise(15).cast("int").alias("iterations"))


def positive_pairs(train: DataFrame) -> DataFrame:
    """Training positives with confidence, plus two confidence shares on every row."""
    pos = train.filter(F.col("is_positive") == 1)
    c, r = F.col("confidence_score"), F.col("rating")
    shares = pos.agg(
        (F.count_if(c >= 4.5) / F.count(F.lit(1))).alias("high_conf_share"),
        F.coalesce(F.count_if((r == 5) & (c < 5.3)) / F.nullif(F.count_if(r == 5), F.lit(0)),
                   F.lit(0.0)).alias("five_low_share"))
    return (pos.select("user_id", "product_id", "confidence_score")
            .crossJoin(F.broadcast(shares)))


def user_histories(reviews: DataFrame) -> DataFrame:
    """Distinct (user, product) with the last review time; train rows only when split exists."""
    src = reviews.filter(F.col("split") == "train") if "split" in reviews.columns else reviews
    return src.groupBy("user_id", "product_id").agg(F.max("cmt_date").alias("last_at"))


def cooccurrence(pairs: DataFrame, block: int = 1000) -> DataFrame:
    """(product_a, product_b, users): users with both products, for each pair that any user has.

    A user's products are dealt into blocks of about ``block``, and each two blocks meet under
    their own key, so a very active user's pairs are made in many tasks.
    """
    p = pairs.select("user_id", "product_id").filter("user_id is not null and product_id is not null").distinct()
    sizes = p.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    p = p.join(sizes, "user_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = p.select("user_id", F.col("product_id").alias("product_a"), F.col("own").alias("first"), other.alias("second"))
    right = p.select("user_id", F.col("product_id").alias("product_b"), F.col("own").alias("second"), other.alias("first"))
    both = left.join(right, ["user_id", "first", "second"]).filter("product_a < product_b")
    return both.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("users"))
