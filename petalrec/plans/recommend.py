"""Serving jobs: top-k lists for every user, cold-start fallbacks, filters and reranking."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import prep
from petalrec.operators import recommend as rc
from petalrec.operators import text
from petalrec.plans import catalog as pc
from petalrec.plans import reviews as rv
from petalrec.session import materialize, work_dir
from petalrec.sources.tables import read_table


class ServingInputs:
    """The tables the serving jobs share; each is built when a job first needs it.

    ``reviews`` may stand in for all deduplicated reviews (say, to serve from training rows
    only), ``trainable`` for the users found trainable on them, and ``users`` for everyone.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reviews: DataFrame | None = None,
                 trainable: DataFrame | None = None, users: DataFrame | None = None):
        self.spark, self.data_dir = spark, data_dir
        self._reviews, self._trainable, self._users = reviews, trainable, users
        self.factors = read_table(spark, data_dir, "model_factors")
        self.user_f, self.item_f = rc.factor_sides(self.factors)

    @cached_property
    def reviews(self) -> DataFrame:
        rows = self._reviews if self._reviews is not None else rv.deduped_reviews(self.spark, self.data_dir)
        return materialize(rows.select("user_id", "product_id", "rating", "cmt_date"))

    @cached_property
    def users(self) -> DataFrame:
        return (self._users if self._users is not None else self.reviews).select("user_id").distinct()

    @cached_property
    def history(self) -> DataFrame:
        return materialize(prep.user_histories(self.reviews))

    @cached_property
    def units(self) -> DataFrame:
        return materialize(pc.unit_vectors(self.spark, self.data_dir))

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(pc.user_profiles_from(self.history, self.units, "mean"))

    @cached_property
    def popular(self) -> DataFrame:
        return materialize(rc.popularity_list(self.reviews))

    @cached_property
    def items(self) -> DataFrame:
        return materialize(pc.enriched(self.spark, self.data_dir))

    @cached_property
    def trainable(self) -> DataFrame:
        if self._trainable is not None:
            return self._trainable
        segments = prep.segment_users(text.label(self.reviews))
        return materialize(segments.filter("is_trainable_user").select("user_id"))

    def cf_lists(self, k: int, users: DataFrame | None = None) -> DataFrame:
        factors = self.user_f if users is None else self.user_f.join(users, "user_id", "left_semi")
        return materialize(rc.top_k(factors, self.item_f, self.history, k))

    def popular_lists(self, k: int, users: DataFrame | None = None) -> DataFrame:
        return rc.popular_fallback(self.users if users is None else users, self.popular, self.history, k)

    def content_lists(self, k: int, users: DataFrame | None = None) -> DataFrame:
        users = self.users if users is None else users
        return rc.content_fallback(users, self.history, self.profiles.join(users, "user_id", "left_semi"),
                                   self.units, self.popular, k)

    def hybrid_lists(self, k: int, users: DataFrame | None = None) -> DataFrame:
        return materialize(rc.hybrid_fallback(materialize(self.content_lists(2 * k, users)), self.popular,
                                              materialize(self.popular_lists(k, users)), k))

    def recommendations(self, k: int) -> DataFrame:
        """Model lists for trainable users with factors, hybrid lists for the others; each user is scored once.

        A user left with no rows by either gets popular products.
        """
        modelled = materialize(self.users.join(self.trainable, "user_id", "left_semi")
                               .join(self.user_f, "user_id", "left_semi"))
        others = materialize(self.users.join(modelled, "user_id", "left_anti"))
        cf = self.cf_lists(k, modelled).withColumn("method", F.lit("cf"))
        lists = cf.unionByName(self.hybrid_lists(k, others))
        left = materialize(self.users.join(lists, "user_id", "left_anti"))
        popular = self.popular_lists(k, left).withColumn("method", F.lit("popularity"))
        return materialize(rc.with_catalog_fields(lists.unionByName(popular), self.items))

    def signals(self, k: int = 50, recs: DataFrame | None = None) -> DataFrame:
        recs = self.recommendations(k) if recs is None else recs
        return rc.candidate_signals(recs.select("user_id", "rank", "product_id", "score", "method"),
                                    self.profiles, self.units, self.items)

    def reranked(self, k: int) -> DataFrame:
        """The best ``k`` of 5k candidates by the hybrid score, with the fields of ``recommendations``."""
        recs = self.recommendations(5 * k)
        best = rc.hybrid_rerank(self.signals(recs=recs), k).select(
            "user_id", "rank", "product_id", F.col("final_score").alias("score"))
        return best.join(recs.drop("rank", "score"), ["user_id", "product_id"]).select(*recs.columns)


def top_k_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    return s.cf_lists(k)


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    by_factors = rc.similar_items(s.item_f, k, "features").withColumn("metric", F.lit("factors"))
    by_text = rc.similar_items(s.units.select("product_id", F.col("unit").alias("features")), k,
                               "features").withColumn("metric", F.lit("text"))
    cols = ["metric", "product_id", "rank", "similar_id", "score"]
    return by_factors.select(*cols).unionByName(by_text.select(*cols))


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).popular_lists(10)


def content_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).content_lists(10)


def hybrid_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return ServingInputs(spark, data_dir).hybrid_lists(10)


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 10,
                        out_dir: str | None = None, rerank: bool = False) -> DataFrame:
    """Serve every user, reranked from 5k candidates if asked, and write the lists partitioned by method."""
    out = out_dir or work_dir(spark, "recommend_all_users")
    s = ServingInputs(spark, data_dir)
    recs = s.reranked(k) if rerank else s.recommendations(k)
    recs.write.mode("overwrite").partitionBy("method").parquet(f"{out}/lists")
    stored = spark.read.parquet(f"{out}/lists")
    return stored.select("user_id", "rank", "product_id", "score", "method", "product_name", "brand",
                         "price", "avg_star")


def filter_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    recs = s.recommendations(50).select("user_id", "rank", "product_id", "score")
    return rc.filter_recs(recs, s.items)


def boost_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    return rc.boost(s.recommendations(50).select("user_id", "rank", "product_id", "score"), s.items)


def preference_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    prefs = rc.infer_preferences(s.history, s.items)
    recs = s.recommendations(50).select("user_id", "rank", "product_id", "score")
    return rc.boost_preferences(recs, s.items, prefs)


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    lists = s.cf_lists(50).cache()
    out = None
    for mode in ("fixed", "minmax", "robust"):
        n = rc.normalize_scores(lists, mode)
        out = n if out is None else out.unionByName(n)
    return out


def hybrid_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.hybrid_rerank(ServingInputs(spark, data_dir).signals(50))


def diversity_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    return rc.diversity_penalty(rc.hybrid_rerank(s.signals(50)), s.units)


def local_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.local_rerank(ServingInputs(spark, data_dir).signals(50))


def cap_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    recs = s.recommendations(50).select("user_id", "rank", "product_id", "brand")
    return rc.cap_per_group(recs, s.items)


def content_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    cands = s.recommendations(50).select("user_id", "product_id")
    return rc.content_score(cands, s.history, s.profiles, s.units, s.items)


def ensemble_scores(spark: SparkSession, data_dir: str, mode: str = "adaptive") -> DataFrame:
    s = ServingInputs(spark, data_dir)
    sizes = s.history.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_history"))
    return rc.ensemble(s.signals(50), sizes, mode)


def mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ServingInputs(spark, data_dir)
    lists = s.cf_lists(50)
    scaled = rc.normalize_scores(lists, "minmax").select(
        "user_id", "product_id", F.col("norm_score").alias("score"))
    return rc.mmr(scaled, s.units)
