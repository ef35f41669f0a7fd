"""Cases at the edge of an operator's input: empty periods, nulls, negative cosines, many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from petalrec.operators.common import global_rank
from petalrec.operators.drift import rating_drift
from petalrec.operators.recommend import diversity_penalty, normalize_scores
from petalrec.operators.text import review_tokens


def test_ranks_of_a_large_table_are_dense(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    got = global_rank(rows, [F.col("key")]).agg(F.countDistinct("rank").alias("n"), F.max("rank").alias("top")).first()
    assert (got.n, got.top) == (1_000_000, 1_000_000)


def test_rating_drift_with_an_empty_period(spark):
    old = spark.createDataFrame([(4.0,), (5.0,)], "rating double")
    got = rating_drift(old, old.limit(0)).first()
    assert got.d_stat is None and got.p_value is None and got.drift is False


def test_highest_cosine_can_be_negative(spark):
    recs = spark.createDataFrame([(1, 1, 10, 0.9), (1, 2, 11, 0.8)],
                                 "user_id long, rank int, product_id long, final_score double")
    units = spark.createDataFrame([(10, [1.0, 0.0]), (11, [-1.0, 0.0])], "product_id long, unit array<double>")
    got = {r.product_id: r.max_sim for r in diversity_penalty(recs, units).collect()}
    assert got == {10: 0.0, 11: -1.0}


def test_null_score_stays_null(spark):
    recs = spark.createDataFrame([(1, 1, 10, None), (1, 2, 11, 0.75)],
                                 "user_id long, rank int, product_id long, score double")
    got = {r.product_id: r.norm_score for r in normalize_scores(recs, "fixed").collect()}
    assert got == {10: None, 11: 0.5}


def test_tokens_lose_all_edge_punctuation(spark):
    reviews = spark.createDataFrame([("“đẹp” tốt… ok!",)], "comment string")
    assert review_tokens(reviews).first().tokens == ["đẹp", "tốt", "ok"]
