"""Offline evaluation jobs: ranking metrics, baselines, list metrics and significance tests.

The deployed model's lists come from the factor table; the truth is each
user's held-out positives of the prepared split. All models are scored on the
same users.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import catalog as cat
from petalrec.operators import evaluation as ev
from petalrec.operators import prep
from petalrec.operators import recommend as rc
from petalrec.operators import significance as sg
from petalrec.plans import catalog as pc
from petalrec.plans import reviews as rv
from petalrec.session import checkpoint_root, materialize, work_dir
from petalrec.sources.tables import read_table

BASELINE_KINDS = ("popular", "text_mean", "text_max")


class EvalInputs:
    """Prepared split, truth, histories and the deployed model's lists."""

    def __init__(self, spark: SparkSession, data_dir: str, list_length: int = 20):
        self.spark, self.data_dir = spark, data_dir
        checkpoint_root(spark)
        self.prepared = materialize(rv.prepared(spark, data_dir))
        self.train = self.prepared.filter(F.col("split") == "train")
        self.truth = self.prepared.filter((F.col("split") == "test") & (F.col("is_positive") == 1)).select(
            "user_id", "product_id")
        self.seen = self.train.select("user_id", "product_id")
        self.train_users = self.train.select("user_id").distinct()
        self.catalog_ids = read_table(spark, data_dir, "catalog_products").select("product_id")
        self.units = materialize(pc.unit_vectors(spark, data_dir))
        users, items = rc.factor_sides(read_table(spark, data_dir, "model_factors"))
        self.lists = materialize(rc.top_k(users, items, self.seen, list_length))

    def per_user(self) -> DataFrame:
        return ev.evaluate(self.lists, self.truth)

    def baseline(self, kind: str, k: int = 20) -> DataFrame:
        if kind == "popular":
            return ev.popular_baseline(self.train_users, self.seen, self.catalog_ids, k)
        if kind in ("text_mean", "text_max"):
            return ev.text_baseline(self.seen, self.units, kind.split("_")[1], k)
        if kind == "random":
            return ev.random_baseline(self.train_users, self.seen, self.catalog_ids, k)
        raise ValueError(kind)

    def model_values(self) -> DataFrame:
        """Long table (model, user_id, k, metric, value) for 'deployed' and the baselines."""
        tables = [materialize(ev.evaluate(self.lists, self.truth).withColumn("model", F.lit("deployed")))]
        for kind in BASELINE_KINDS:
            b = materialize(self.baseline(kind))
            tables.append(materialize(ev.evaluate(b, self.truth).withColumn("model", F.lit(kind))))
        wide = tables[0]
        for t in tables[1:]:
            wide = wide.unionByName(t)
        return materialize(wide.unpivot(["model", "user_id", "k"], ev.METRICS, "metric", "value"))


def evaluate_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return EvalInputs(spark, data_dir).per_user()


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min and max of each metric over users, per k."""
    return ev.summarize(EvalInputs(spark, data_dir).per_user())


def baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    e = EvalInputs(spark, data_dir)
    out = None
    for kind in BASELINE_KINDS:
        b = e.baseline(kind).select(F.lit(kind).alias("kind"), "user_id", "rank", "product_id")
        out = b if out is None else out.unionByName(b)
    return out


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return EvalInputs(spark, data_dir).baseline("random")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.plans.recommend import ServingInputs
    lists = ServingInputs(spark, data_dir).recommendations(20)
    return ev.coverage(lists, read_table(spark, data_dir, "catalog_products").select("product_id"))


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.plans.recommend import ServingInputs
    s = ServingInputs(spark, data_dir)
    return ev.diversity(s.cf_lists(10), s.units)


def novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.plans.recommend import ServingInputs
    s = ServingInputs(spark, data_dir)
    pop = prep.item_popularity(rv.train_rows(spark, data_dir))
    return ev.novelty(s.cf_lists(10), pop)


def profile_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.plans.recommend import ServingInputs
    s = ServingInputs(spark, data_dir)
    train = rv.prepared_train(spark, data_dir).select("user_id", "product_id")
    prof = cat.user_profiles(train, s.units, "mean")
    return ev.alignment(s.cf_lists(10), prof, s.units)


def cold_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.plans.recommend import ServingInputs
    lists = ServingInputs(spark, data_dir).recommendations(10)
    return ev.cold_coverage(lists, read_table(spark, data_dir, "catalog_products").select("product_id"),
                            rv.prepared_train(spark, data_dir))


def serendipity(spark: SparkSession, data_dir: str) -> DataFrame:
    e = EvalInputs(spark, data_dir)
    return ev.serendipity(e.lists, e.truth, e.baseline("popular"), 10)


def stratified_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    e = EvalInputs(spark, data_dir)
    activity = e.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    return ev.stratify(e.per_user(), activity)


def rerank_comparison(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Quality and coverage of the served lists before and after hybrid reranking, per activity bin.

    Lists are made from training rows alone, and only for users with held-out products.
    """
    from petalrec.plans.recommend import ServingInputs
    prepared = materialize(rv.prepared(spark, data_dir))
    train = prepared.filter(F.col("split") == "train")
    truth = prepared.filter((F.col("split") == "test") & (F.col("is_positive") == 1)).select("user_id", "product_id")
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    s = ServingInputs(spark, data_dir, train, prepared.filter("is_trainable_user").select("user_id").distinct(), truth)
    n_catalog = read_table(spark, data_dir, "catalog_products").count()
    stages = [ev.binned_quality(lists, truth, activity, n_catalog, k).withColumn("stage", F.lit(stage))
              for stage, lists in (("before", s.recommendations(k)), ("after", materialize(s.reranked(k))))]
    return stages[0].unionByName(stages[1]).select("bin", "stage", "users", "recall", "ndcg", "coverage")


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model table, also exported as CSV and JSON."""
    e = EvalInputs(spark, data_dir)
    values = e.model_values()
    per_user = values.groupBy("model", "user_id", "k").pivot("metric", ev.METRICS).agg(F.first("value"))
    table = ev.compare_models(per_user)
    out = out_dir or work_dir(spark, "compare_models")
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/csv")
    table.coalesce(1).write.mode("overwrite").json(f"{out}/json")
    return spark.read.schema(table.schema).json(f"{out}/json")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return EvalInputs(spark, data_dir).model_values()


def paired_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = sg.pair(_values(spark, data_dir), "deployed", "popular", ["recall", "ndcg"], 10)
    return sg.paired_t(pairs)


def wilcoxon_test(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = sg.pair(_values(spark, data_dir), "deployed", "popular", ["recall", "ndcg"], 10)
    return sg.wilcoxon(pairs)


def effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = sg.pair(_values(spark, data_dir), "deployed", "popular", ["recall", "ndcg"], 10)
    return sg.effect_sizes(pairs)


def mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.mean_interval(_values(spark, data_dir), ["model", "metric", "k"])


def compare_many(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _values(spark, data_dir)
    rows = None
    for model in ("deployed",) + tuple(k for k in BASELINE_KINDS if k != "popular"):
        pairs = sg.pair(values, model, "popular", ["ndcg"], 10)
        t = sg.paired_t(pairs, "greater").select(F.lit(model).alias("model"), "p_value")
        d = sg.effect_sizes(pairs).filter(F.col("kind") == "paired").select(F.col("value").alias("cohens_d"))
        r = t.crossJoin(d)
        rows = r if rows is None else rows.unionByName(r)
    rows = materialize(rows)
    out = None
    for corr in ("holm", "bonferroni"):
        c = sg.multiple_comparison(rows, corr).select("model", "correction", "p_value", "adjusted_p",
                                                       "cohens_d", "significant")
        out = c if out is None else out.unionByName(c)
    return out


def bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _values(spark, data_dir).filter(F.col("k") == 10)
    return sg.bootstrap(values, ["model", "metric"])


def permutation_test(spark: SparkSession, data_dir: str, n_permutations: int = 10000) -> DataFrame:
    values = _values(spark, data_dir).filter((F.col("k") == 10) & (F.col("metric") == "ndcg"))
    a = values.filter(F.col("model") == "deployed")
    b = values.filter(F.col("model") == "popular")
    return sg.permutation_test(a, b, n_permutations)


def model_table_json(table: DataFrame) -> str:
    """The comparison table as a JSON document (small: models × metrics × k rows)."""
    return json.dumps([r.asDict() for r in table.collect()])
