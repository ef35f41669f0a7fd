"""Top-k recommendation, cold-start fallbacks, routing, filters and reranking.

Scoring of all user-product pairs goes through the blocked kernel; every other
step works on ranked lists of bounded length (k or a small multiple), so per-user
windows and per-list collections here are bounded by the list length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalrec.functions.vectors import dot, norm, unit
from petalrec.operators.common import global_rank
from petalrec.operators.kernel import top_k_scores
from petalrec.operators.prep import first_unseen
from petalrec.session import ship_package

RANKED = ["user_id", "rank", "product_id", "score"]


def factor_sides(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a factor table into (user factors, item factors) with named id columns."""
    users = factors.filter(F.col("side") == "user").select(F.col("id").alias("user_id"), "features")
    items = factors.filter(F.col("side") == "item").select(F.col("id").alias("product_id"), "features")
    return users, items


def top_k(users: DataFrame, items: DataFrame, history: DataFrame | None, k: int = 10,
          allowed: DataFrame | None = None) -> DataFrame:
    """The k highest dot-product items per user, excluding the user's history before the cut."""
    if allowed is not None:
        items = items.join(allowed.select("product_id"), "product_id", "left_semi")
    excl = history.select("user_id", "product_id") if history is not None else None
    return top_k_scores(users, items, k, query_key="user_id", item_key="product_id",
                        query_vec="features", item_vec="features", exclude=excl).select(*RANKED)


def similar_items(vectors: DataFrame, k: int = 10, vec: str = "features",
                  exclude_ids: list[int] | None = None) -> DataFrame:
    """(product_id, rank, similar_id, score): nearest other products by dot product of ``vec``.

    Pass unit vectors for cosine. The product itself and ``exclude_ids`` are never returned.
    """
    v = vectors.select("product_id", vec)
    cands = v if not exclude_ids else v.filter(~F.col("product_id").isin(exclude_ids))
    self_pairs = v.select(F.col("product_id").alias("qid"), F.col("product_id").alias("iid"))
    res = top_k_scores(v.withColumnRenamed("product_id", "qid"),
                       cands.withColumnRenamed("product_id", "iid"), k,
                       query_key="qid", item_key="iid", query_vec=vec, item_vec=vec,
                       exclude=self_pairs)
    return res.select(F.col("qid").alias("product_id"), "rank", F.col("iid").alias("similar_id"), "score")


# ---------------------------------------------------------------------------
# Fallbacks

def popularity_list(reviews: DataFrame) -> DataFrame:
    """(product_id, pop, pop_rank): rows per product, ranked by pop descending then id."""
    pop = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("pop"))
    return global_rank(pop, [F.col("pop").desc(), F.col("product_id").asc()], "pop_rank")


def _apply_equality(df: DataFrame, catalog: DataFrame | None, filters: dict | None) -> DataFrame:
    if not filters:
        return df
    cols = list(filters)
    j = df.join(catalog.select("product_id", *cols), "product_id", "left")
    for c, v in filters.items():
        j = j.filter(F.col(c) == F.lit(v))
    return j.drop(*cols)


def popular_fallback(users: DataFrame, popular: DataFrame, seen: DataFrame, k: int = 10,
                     filters: dict | None = None, catalog: DataFrame | None = None) -> DataFrame:
    """Most popular unseen products per user; score = pop ÷ max pop.

    The list minus the user's history is cut at 2k, equality filters apply to
    those candidates only (a product missing the field fails), then k are kept.
    """
    cand = first_unseen(users, popular, seen, 2 * k)
    cand = _apply_equality(cand, catalog, filters)
    max_pop = popular.agg(F.max("pop").alias("__max"))
    w = Window.partitionBy("user_id").orderBy("pos")
    out = (cand.join(popular.select("product_id", "pop"), "product_id", "left")
           .crossJoin(F.broadcast(max_pop))
           .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))
    score = F.when(F.col("pop").isNull(), F.lit(0.5)).otherwise(F.col("pop") / F.col("__max"))
    return out.select("user_id", F.col("rank").cast("int"), "product_id", score.alias("score"))


def content_candidates(profiles: DataFrame, units: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """First ``n`` products by cosine to the user's profile, history excluded."""
    q = profiles.select("user_id", unit(F.col("profile")).alias("features"))
    items = units.select("product_id", F.col("unit").alias("features"))
    return top_k_scores(q, items, n, exclude=history.select("user_id", "product_id")).select(*RANKED)


def content_fallback(users: DataFrame, history: DataFrame, profiles: DataFrame, units: DataFrame,
                     popular: DataFrame, k: int = 10, filters: dict | None = None,
                     catalog: DataFrame | None = None) -> DataFrame:
    """Cosine to the mean history vector for users with a profile, else the popular fallback."""
    cand = content_candidates(profiles, units, history, 2 * k)
    cand = _apply_equality(cand, catalog, filters)
    w = Window.partitionBy("user_id").orderBy(F.col("rank"))
    content = (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
               .withColumn("method", F.lit("content")))
    no_profile = users.select("user_id").distinct().join(profiles.select("user_id"), "user_id", "left_anti")
    pop = popular_fallback(no_profile, popular, history, k, filters, catalog).withColumn(
        "method", F.lit("popularity"))
    return content.select(*RANKED, "method").unionByName(pop)


def hybrid_fallback(content_2k: DataFrame, popular: DataFrame, popular_rows: DataFrame,
                    k: int = 10, w_content: float = 0.7, w_pop: float = 0.3) -> DataFrame:
    """Rescore 2k content candidates by w_content·content + w_pop·pop/max pop.

    ``content_2k`` is a content fallback run with k replaced by 2k; users it sent to
    popularity keep ``popular_rows`` (their popular fallback, k rows).
    """
    max_pop = popular.agg(F.max("pop").alias("__max"))
    c = content_2k.filter(F.col("method") == "content")
    scored = (c.join(popular.select("product_id", "pop"), "product_id", "left")
              .crossJoin(F.broadcast(max_pop))
              .withColumn("score", F.round(w_content * F.col("score")
                                           + w_pop * F.coalesce(F.col("pop") / F.col("__max"), F.lit(0.0)), 6)))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    hyb = (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
           .select(*RANKED, F.lit("hybrid").alias("method")))
    pop_users = content_2k.filter(F.col("method") == "popularity").select("user_id").distinct()
    pop = popular_rows.join(pop_users, "user_id", "left_semi").select(*RANKED).withColumn(
        "method", F.lit("popularity"))
    return hyb.unionByName(pop)


def with_catalog_fields(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ranked lists with the name, brand, price and rating of each product; null outside the catalogue."""
    fields = catalog.select("product_id", "product_name", "brand", "price", "avg_star")
    return lists.join(fields, "product_id", "left").select(
        *RANKED, "method", "product_name", "brand", "price", "avg_star")


# ---------------------------------------------------------------------------
# Post-processing of ranked lists

def rerank(df: DataFrame, score: Column | str, tie: list[Column] | None = None,
           keep: int | None = None) -> DataFrame:
    """Renumber ranks per user by ``score`` descending, ties by ``tie`` (default old rank)."""
    s = F.col(score) if isinstance(score, str) else score
    order = [s.desc()] + (tie if tie is not None else [F.col("rank").asc()])
    w = Window.partitionBy("user_id").orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.filter(F.col("rank") <= keep) if keep else out


def filter_recs(recs: DataFrame, items: DataFrame, price: tuple[float, float] | None = (100000, 600000),
                min_rating: float | None = 4.0, any_of: dict[str, list[str]] | None = None,
                equals: dict[str, str] | None = None, exclude_ids: list[int] | None = None,
                keep_missing: bool = False) -> DataFrame:
    """Keep list items passing every condition (AND) and renumber ranks 1..n per user.

    Price bounds are inclusive; a null price or rating fails unless
    ``keep_missing``. ``any_of`` matches array columns by overlap and string
    columns by substring; ``equals`` is exact string equality.
    """
    any_of = {"skin_tags": ["oily", "combination"]} if any_of is None else any_of
    cols = {"price", "avg_star"} | set(any_of) | set(equals or {})
    j = recs.join(items.select("product_id", *[c for c in cols if c in items.columns]), "product_id", "left")
    cond = F.lit(True)

    def guard(c: str, test: Column) -> Column:
        return F.coalesce(test, F.lit(keep_missing)) if keep_missing else F.coalesce(test, F.lit(False))

    if price is not None:
        cond = cond & guard("price", F.col("price").between(price[0], price[1]))
    if min_rating is not None:
        cond = cond & guard("avg_star", F.col("avg_star") >= min_rating)
    for c, values in any_of.items():
        dtype = items.schema[c].dataType
        if isinstance(dtype, T.ArrayType):
            test = F.arrays_overlap(F.col(c), F.array(*[F.lit(v) for v in values]))
        else:
            test = F.greatest(*[F.instr(F.col(c), v) > 0 for v in values]) if len(values) > 1 else (
                F.instr(F.col(c), values[0]) > 0)
        cond = cond & guard(c, test)
    for c, v in (equals or {}).items():
        cond = cond & guard(c, F.col(c) == F.lit(v))
    if exclude_ids:
        cond = cond & ~F.col("product_id").isin(exclude_ids)
    kept = j.filter(cond).select(*recs.columns)
    return rerank(kept, F.lit(0), [F.col("rank").asc()])


# Default attribute boosts: array rules (every match applies) and substring rules (first match only).
DEFAULT_ARRAY_BOOSTS = [("skin_tags", "sensitive", 1.2), ("skin_tags", "oily", 1.1)]
DEFAULT_SUBSTRING_BOOSTS = [("brand", "lumera", 1.15), ("brand", "ozen", 1.05)]


def boost(recs: DataFrame, items: DataFrame, array_rules=None, substring_rules=None) -> DataFrame:
    """Multiply scores by matching rule factors and re-rank (ties by old rank)."""
    ar = DEFAULT_ARRAY_BOOSTS if array_rules is None else array_rules
    sr = DEFAULT_SUBSTRING_BOOSTS if substring_rules is None else substring_rules
    cols = {c for c, _, _ in ar} | {c for c, _, _ in sr}
    j = recs.join(items.select("product_id", *cols), "product_id", "left")
    factor = F.lit(1.0)
    for c, v, f in ar:
        factor = factor * F.when(F.coalesce(F.array_contains(F.col(c), v), F.lit(False)), f).otherwise(1.0)
    first = F.lit(1.0)
    for c, v, f in reversed(sr):
        first = F.when(F.coalesce(F.instr(F.lower(F.col(c)), v) > 0, F.lit(False)), F.lit(f)).otherwise(first)
    factor = factor * first
    out = j.withColumn("boost", factor).withColumn("score", F.col("score") * F.col("boost"))
    return rerank(out, "score").select(*RANKED, "boost")


def infer_preferences(history: DataFrame, items: DataFrame, attr: str = "brand", n: int = 3,
                      ignore: tuple[str, ...] = ("no_brand",)) -> DataFrame:
    """(user_id, value, pref_rank): the n most frequent attribute values per user, ties by value."""
    j = history.select("user_id", "product_id").join(items.select("product_id", attr), "product_id")
    j = j.filter(F.col(attr).isNotNull() & ~F.col(attr).isin(list(ignore)))
    counts = j.groupBy("user_id", attr).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("user_id").orderBy(F.col("__c").desc(), F.col(attr).asc())
    return (counts.withColumn("pref_rank", F.row_number().over(w)).filter(F.col("pref_rank") <= n)
            .select("user_id", F.col(attr).alias("value"), "pref_rank"))


def boost_preferences(recs: DataFrame, items: DataFrame, prefs: DataFrame, attr: str = "brand",
                      first: float = 1.2, rest: float = 1.1) -> DataFrame:
    """×first for the top preferred value, ×rest for the others; re-rank by new score, then old rank."""
    j = recs.join(items.select("product_id", attr), "product_id", "left")
    j = j.join(prefs.withColumnRenamed("value", attr), ["user_id", attr], "left")
    f = F.when(F.col("pref_rank") == 1, first).when(F.col("pref_rank").isNotNull(), rest).otherwise(1.0)
    return rerank(j.withColumn("score", F.col("score") * f), "score").select(*RANKED)


def normalize_scores(recs: DataFrame, mode: str = "minmax", lo: float = 0.0, hi: float = 1.5) -> DataFrame:
    """Rescale scores to [0, 1]: fixed range, per-list min-max, or per-list clipped p01–p99."""
    s = F.col("score")
    if mode == "fixed":
        out = recs.withColumn("norm_score", F.when(
            s.isNotNull(), F.least(F.greatest((s - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))))
    else:
        if mode == "minmax":
            b = recs.groupBy("user_id").agg(F.min("score").alias("__lo"), F.max("score").alias("__hi"))
            x = s
        elif mode == "robust":
            b = recs.groupBy("user_id").agg(F.percentile("score", F.lit(0.01)).alias("__lo"),
                                            F.percentile("score", F.lit(0.99)).alias("__hi"))
            x = F.least(F.greatest(s, F.col("__lo")), F.col("__hi"))
        else:
            raise ValueError(f"unknown mode {mode!r}")
        j = recs.join(b, "user_id")
        rng = F.col("__hi") - F.col("__lo")
        out = j.withColumn("norm_score", F.when(s.isNull(), F.lit(None).cast("double"))
                           .when(rng == 0, F.lit(0.5)).otherwise((x - F.col("__lo")) / rng))
    return out.select(F.lit(mode).alias("mode"), "user_id", "rank", "product_id", "norm_score")


def _clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def candidate_signals(cands: DataFrame, profiles: DataFrame, units: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Attach raw signals to candidates: cf (model score for 'cf' rows), content cosine,
    popularity_score and avg_star."""
    p = profiles.select("user_id", F.col("profile"))
    u = units.select("product_id", F.col("unit"))
    j = (cands.join(p, "user_id", "left").join(u, "product_id", "left")
         .join(items.select("product_id", F.col("popularity_score").alias("__pop"),
                            F.col("avg_star").alias("__stars")), "product_id", "left"))
    np_ = norm(F.col("profile"))
    nu = norm(F.col("unit"))
    content = F.when(F.col("profile").isNull() | F.col("unit").isNull(), F.lit(None).cast("double")) \
        .when((np_ > 0) & (nu > 0), dot(F.col("profile"), F.col("unit")) / (np_ * nu)).otherwise(F.lit(0.0))
    return (j.withColumn("raw_cf", F.when(F.col("method") == "cf", F.col("score")))
            .withColumn("raw_content", content).drop("profile", "unit"))


def hybrid_rerank(signals: DataFrame, keep: int = 10) -> DataFrame:
    """Weighted sum of signals on fixed ranges; cold users drop the cf weight."""
    cf = _clip01(F.coalesce("raw_cf", F.lit(0.0)) / 1.5)
    content = _clip01((F.coalesce("raw_content", F.lit(0.0)) + 1.0) / 2.0)
    pop = _clip01(F.coalesce("__pop", F.lit(0.0)) / 6.0)
    qual = _clip01((F.coalesce("__stars", F.lit(3.0)) - 1.0) / 4.0)
    is_cf = F.col("method") == "cf"
    final = F.when(is_cf, 0.3 * F.col("cf") + 0.4 * F.col("content") + 0.2 * F.col("popularity")
                   + 0.1 * F.col("quality")).otherwise(
        0.6 * F.col("content") + 0.3 * F.col("popularity") + 0.1 * F.col("quality"))
    x = (signals.withColumn("cf", cf).withColumn("content", content).withColumn("popularity", pop)
         .withColumn("quality", qual).withColumn("final_score", final))
    return rerank(x, "final_score", [F.col("product_id").asc()], keep).select(
        "user_id", "rank", "product_id", "final_score", "cf", "content", "popularity", "quality")


def _minmax_in_list(c: str, zero: float = 0.5) -> Column:
    w = Window.partitionBy("user_id")
    lo, hi = F.min(c).over(w), F.max(c).over(w)
    return F.when(F.col(c).isNull() | (hi == lo), F.lit(zero)).otherwise((F.col(c) - lo) / (hi - lo))


def local_rerank(signals: DataFrame, keep: int = 10) -> DataFrame:
    """Per-list min-max signals; cf users 0.6 cf + 0.2 pop + 0.2 quality, others 0.6 content + 0.3 pop + 0.1 quality."""
    q = F.when(F.col("__stars").isNull(), F.lit(0.5)).otherwise((F.col("__stars") - 1.0) / 4.0)
    x = (signals.withColumn("__cf", _minmax_in_list("raw_cf"))
         .withColumn("__ct", _minmax_in_list("raw_content"))
         .withColumn("__pp", _minmax_in_list("__pop")).withColumn("__q", q))
    score = F.when(F.col("method") == "cf", 0.6 * F.col("__cf") + 0.2 * F.col("__pp") + 0.2 * F.col("__q")) \
        .otherwise(0.6 * F.col("__ct") + 0.3 * F.col("__pp") + 0.1 * F.col("__q"))
    x = x.withColumn("score", score)
    return rerank(x, "score", [F.col("product_id").asc()], keep).select(*RANKED)


ADAPTIVE_WEIGHTS = [(2, (0.1, 0.6, 0.3)), (5, (0.3, 0.5, 0.2)), (10, (0.5, 0.35, 0.15))]
ADAPTIVE_DEFAULT = (0.6, 0.3, 0.1)
FIXED_WEIGHTS = (0.4, 0.4, 0.2)


def ensemble(signals: DataFrame, history_size: DataFrame, mode: str = "adaptive",
             keep: int = 10) -> DataFrame:
    """Fuse sigmoid(z-scored cf), min-max content and popularity with history-size weights."""
    w = Window.partitionBy("user_id")
    mu, sd = F.avg("raw_cf").over(w), F.stddev_pop("raw_cf").over(w)
    z = F.when(F.col("raw_cf").isNull() | sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(
        (F.col("raw_cf") - mu) / sd)
    cfp = 1.0 / (1.0 + F.exp(-z))
    x = (signals.join(history_size, "user_id", "left")
         .withColumn("__cf", cfp).withColumn("__ct", _minmax_in_list("raw_content"))
         .withColumn("__pp", 0.7 * _minmax_in_list("__pop")
                     + 0.3 * F.coalesce(F.col("__stars"), F.lit(0.0)) / 5.0))
    n = F.coalesce(F.col("n_history"), F.lit(0))
    if mode == "fixed":
        wc, wt, wp = (F.lit(v) for v in FIXED_WEIGHTS)
    elif mode == "adaptive":
        def pick(i):
            e = F.lit(ADAPTIVE_DEFAULT[i])
            for limit, ws in reversed(ADAPTIVE_WEIGHTS):
                e = F.when(n < limit, F.lit(ws[i])).otherwise(e)
            return e
        wc, wt, wp = pick(0), pick(1), pick(2)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    x = x.withColumn("score", wc * F.col("__cf") + wt * F.col("__ct") + wp * F.col("__pp"))
    return rerank(x, "score", [F.col("product_id").asc()], keep).select(*RANKED)


def diversity_penalty(recs: DataFrame, units: DataFrame, p: float = 0.1, t: float = 0.85,
                      score: str = "final_score") -> DataFrame:
    """Penalise items whose highest cosine to an item ranked above exceeds t, then re-sort.

    Each list (bounded by its length) is gathered into one array and the running
    maximum similarity is folded over it, so no pair rows are produced.
    """
    j = recs.select("user_id", "rank", "product_id", F.col(score).alias("score")).join(
        units.select("product_id", "unit"), "product_id", "left")
    lists = j.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "score", "unit")))
                                     .alias("l"))

    def max_sim(x, i):
        prev = F.slice(F.col("l"), 1, i)
        # greatest skips nulls, so items without a vector and the empty start take no part.
        best = F.aggregate(prev, F.lit(None).cast("double"),
                           lambda acc, y: F.greatest(acc, dot(x["unit"], y["unit"]).cast("double")))
        return F.coalesce(best, F.lit(0.0))

    with_m = lists.select("user_id", F.explode(F.transform("l", lambda x, i: F.struct(
        x["rank"].alias("old_rank"), x["product_id"].alias("product_id"), x["score"].alias("score"),
        F.when(x["unit"].isNull(), F.lit(0.0)).otherwise(max_sim(x, i)).alias("max_sim")))).alias("r"))
    r = with_m.select("user_id", "r.*")
    pen = F.when(F.col("max_sim") > t, F.col("score") * (1.0 - p * (F.col("max_sim") - t) / (1.0 - t))) \
        .otherwise(F.col("score"))
    out = r.withColumn("score", pen).withColumn("rank", F.col("old_rank"))
    return rerank(out, "score").select(*RANKED, "max_sim")


def cap_per_group(recs: DataFrame, items: DataFrame, key: str = "brand", n: int = 3,
                  exempt: tuple[str, ...] = ("no_brand",)) -> DataFrame:
    """Move items past the n-th of the same key to the end of the list, in order; drop none."""
    j = recs.join(items.select("product_id", key), "product_id", "left") if key not in recs.columns else recs
    occ = F.row_number().over(Window.partitionBy("user_id", key).orderBy("rank"))
    x = j.withColumn("moved", F.col(key).isNotNull() & ~F.col(key).isin(list(exempt)) & (occ > n))
    w = Window.partitionBy("user_id").orderBy(F.col("moved").asc(), F.col("rank").asc())
    return x.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "user_id", "rank", "product_id", key, "moved")


def content_score(cands: DataFrame, history: DataFrame, profiles: DataFrame, units: DataFrame,
                  items: DataFrame) -> DataFrame:
    """0.7·cosine + 0.2·share of skin tags seen in history + 0.1·brand familiarity."""
    mean_all = units.select(F.posexplode("unit").alias("pos", "v")).groupBy("pos").agg(F.avg("v").alias("v"))
    global_prof = mean_all.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))),
                                           lambda s: s["v"]).alias("__gp"))
    h = history.select("user_id", "product_id").join(items.select("product_id", "skin_tags", "brand"),
                                                     "product_id", "left")
    user_sets = h.groupBy("user_id").agg(
        F.array_distinct(F.flatten(F.collect_set(F.coalesce("skin_tags", F.array().cast("array<string>")))))
        .alias("__tags"), F.collect_set("brand").alias("__brands"))
    has_hist = history.select("user_id").distinct().withColumn("__h", F.lit(True))
    j = (cands.select("user_id", "product_id")
         .join(has_hist, "user_id", "left").join(profiles.select("user_id", "profile"), "user_id", "left")
         .join(user_sets, "user_id", "left").crossJoin(F.broadcast(global_prof))
         .join(units.select("product_id", "unit"), "product_id", "left")
         .join(items.select("product_id", F.col("skin_tags").alias("__it"), F.col("brand").alias("__ib")),
               "product_id", "left"))
    prof = F.when(F.col("__h").isNull(), F.col("__gp")).otherwise(F.col("profile"))
    np_, nu = norm(prof), norm(F.col("unit"))
    cos = F.when(prof.isNull() | F.col("unit").isNull(), F.lit(0.5)).when(
        (np_ > 0) & (nu > 0), dot(prof, F.col("unit")) / (np_ * nu)).otherwise(F.lit(0.0))
    tags = F.col("__it")
    attr = F.when(tags.isNull() | (F.size(tags) == 0), F.lit(0.5)).otherwise(
        F.size(F.array_intersect(tags, F.coalesce("__tags", F.array().cast("array<string>")))) / F.size(tags))
    brand = F.when(F.col("__ib").isNull() | (F.col("__ib") == "no_brand"), F.lit(0.5)).when(
        F.coalesce(F.array_contains("__brands", F.col("__ib")), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.3))
    return j.select("user_id", "product_id", (0.7 * cos + 0.2 * attr + 0.1 * brand).alias("content_score"))


def _mmr_group(pdf: pd.DataFrame, k: int, lam: float) -> pd.DataFrame:
    pdf = pdf.sort_values("product_id", kind="stable").reset_index(drop=True)
    n = len(pdf)
    has = pdf["unit"].notna().to_numpy()
    dim = max((len(v) for v in pdf["unit"] if v is not None), default=0)
    vecs = np.zeros((n, dim))
    for i, v in enumerate(pdf["unit"]):
        if v is not None:
            vecs[i] = np.asarray(v, dtype=np.float64)
    sims = vecs @ vecs.T
    rel = pdf["score"].to_numpy(dtype=np.float64)
    picked: list[int] = []
    best_sim = np.full(n, -np.inf)
    remaining = np.ones(n, dtype=bool)
    out_rank, out_pid, out_score = [], [], []
    for r in range(min(k, n)):
        val = lam * rel - (1 - lam) * np.where(np.isfinite(best_sim), best_sim, 0.0)
        val = np.where(remaining, val, -np.inf)
        i = int(np.argmax(val))
        out_rank.append(r + 1)
        out_pid.append(int(pdf.at[i, "product_id"]))
        out_score.append(float(val[i]))
        remaining[i] = False
        picked.append(i)
        if has[i]:
            best_sim = np.where(has, np.maximum(best_sim, sims[:, i]), best_sim)
    return pd.DataFrame({"user_id": pdf["user_id"].iloc[0] if n else [], "rank": out_rank,
                         "product_id": out_pid, "mmr_score": out_score})


def mmr(cands: DataFrame, units: DataFrame, k: int = 10, lam: float = 0.7) -> DataFrame:
    """Greedy maximal-marginal-relevance selection per user (groups are candidate lists)."""
    ship_package(cands.sparkSession)
    j = cands.select("user_id", "product_id", "score").join(units.select("product_id", "unit"),
                                                           "product_id", "left")
    schema = "user_id long, rank int, product_id long, mmr_score double"
    return j.groupBy("user_id").applyInPandas(lambda pdf: _mmr_group(pdf, k, lam), schema)
