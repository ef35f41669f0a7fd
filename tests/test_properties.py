"""Properties of the preparation, serving and sampling jobs on the smallest shop tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petalrec.plans import recommend, reviews, training


def test_temporal_split_has_no_leakage(spark, small_dir):
    audit = {r["check"]: r["value"] for r in reviews.split_audit(spark, small_dir).collect()}
    assert audit["leaking_users"] == 0
    split = reviews.leave_one_out_split(spark, small_dir)
    per_user = split.groupBy("user_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("cmt_date"))).alias("last_train"),
        F.min(F.when(F.col("split").isin("val", "test"), F.col("cmt_date"))).alias("first_hold"))
    assert per_user.filter(F.col("last_train") >= F.col("first_hold")).count() == 0


def test_recommendations_never_repeat_a_seen_product(spark, small_dir):
    recs = recommend.top_k_recommendations(spark, small_dir)
    seen = reviews.user_histories(spark, small_dir)
    assert recs.count() > 0
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    dup = recs.groupBy("user_id", "product_id").count().filter("count > 1")
    assert dup.count() == 0


@pytest.mark.parametrize("job", [training.sample_triplets, training.contrast_negatives,
                                 training.popular_negatives, training.mixed_triplets])
def test_sampled_negatives_are_never_the_users_positives(spark, small_dir, job):
    trip = job(spark, small_dir)
    pos = reviews.positive_pairs(spark, small_dir).select("user_id", F.col("product_id").alias("neg_id"))
    assert trip.count() > 0
    assert trip.filter(F.col("neg_id").isNull()).count() == 0
    assert trip.join(pos, ["user_id", "neg_id"]).count() == 0


def test_sample_triplets_draws_five_rows_per_positive(spark, small_dir):
    trip = training.sample_triplets(spark, small_dir)
    pos = reviews.positive_pairs(spark, small_dir)
    assert trip.count() == 5 * pos.count()
    assert trip.select("user_id", "pos_id", "draw").distinct().count() == trip.count()


def test_same_result_after_repartition(spark, small_dir):
    a = reviews.dedup_reviews(spark, small_dir)
    b = a.repartition(5)
    cols = ["user_id", "product_id", "rating", "cmt_date"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()
