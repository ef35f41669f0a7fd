"""The quality classifier on held-out labels and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalrec.llm import quality_model


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_model.document_scores(spark, folder).filter("held_out")
    shares = {r.quality: (r.n, r.predicted) for r in scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
              .groupBy("quality").agg(F.count("*").alias("n"), F.avg("predicted").alias("predicted")).collect()}
    assert shares[0][0] > 100 and shares[0][1] < 0.1
    assert shares[1][0] > 500 and shares[1][1] > 0.99


def test_every_row_gets_a_score(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = quality_model.document_scores(spark, odd_dir)
    assert got.count() == docs.count()
    assert got.filter("score is null or not score between 0 and 1 or predicted <> int(score >= 0.3)").isEmpty()


def test_odd_texts_and_one_sided_labels(spark):
    rows = [(1, 1, "good text"), (2, 1, None), (2, 1, None), (None, 1, ""), (3, 1, "long word " * 50_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "key long, label int, text string, features string")
    docs = table.select(F.col("key").alias("doc_id"), "text", F.lit("x").alias("score"))
    only_good = quality_model.train(table)
    assert {round(r.score, 6) for r in quality_model.score_texts(docs, only_good).collect()} == {round(6 / 7, 6)}
    nothing = quality_model.train(table.limit(0))
    assert [r.score for r in quality_model.score_texts(docs, nothing).collect()] == [0.5] * 5
    assert quality_model.score_texts(docs.limit(0), only_good).count() == 0


def test_repetition_reads_alike():
    features = lambda text: set(quality_model.features_of(text, {}).tolist())
    same = features("this " * 9) & features("other " * 9)
    assert same and not same & features("this other text")
    assert same & features("This. " * 9)


def test_dual_descent_reaches_the_least_loss():
    rng = np.random.default_rng(5)
    features = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(60)]
    signs = np.where([1 in f or 2 in f for f in features], 1.0, -1.0)
    ratios, costs = rng.normal(size=12), np.full(60, 0.5)
    x = np.zeros((60, 12))
    for row, f in zip(x, features):
        row[f] = ratios[f] / 2

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + (costs * np.maximum(0, 1 - signs * (x @ w))).sum()

    best = quality_model.descend_duals(features, signs, ratios, costs)
    w, step = np.zeros(12), 0.05
    for k in range(20_000):
        w -= step / (1 + k / 50) * (w - x.T @ (costs * signs * (signs * (x @ w) < 1)))
    assert loss(best) == pytest.approx(loss(w), rel=0.01)


def test_features_survive_packing():
    for features in ([], [0, 65_535, 65_536, 200_000, quality_model.BUCKETS - 1], [131_072]):
        assert quality_model.unpack(quality_model.pack(np.array(features, dtype=np.int64))).tolist() == features


def test_every_labelled_text_is_fitted(spark, monkeypatch):
    rows = [(i, i % 2, f"{'fine' if i % 2 else 'poor'} words number {i}") for i in range(400)]
    table = spark.createDataFrame(rows, "key long, label int, text string")
    fitted = spark.sparkContext.accumulator(0)
    fit = quality_model.fit_block

    def counted(features, good, ratios):
        fitted.add(len(features))
        assert len(features) < 200
        return fit(features, good, ratios)

    monkeypatch.setattr(quality_model, "BLOCK", 100)
    monkeypatch.setattr(quality_model, "fit_block", counted)
    model = quality_model.train(table)
    assert fitted.value == len(rows)
    scores = {r.doc_id: r.score for r in quality_model.score_texts(table.withColumnRenamed("key", "doc_id"), model).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, label, _ in rows)
