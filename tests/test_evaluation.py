"""Ranking metrics on a hand-worked case."""

from __future__ import annotations

import math

import pytest

from petalrec.operators.evaluation import evaluate


def test_metrics_hand_worked(spark):
    # User 1: list a b c d, truth {b, d, z}; user 2: truth {q} with no list; user 3: no truth.
    lists = spark.createDataFrame(
        [(1, 1, 11), (1, 2, 12), (1, 3, 13), (1, 4, 14), (3, 1, 11)],
        "user_id long, rank int, product_id long")
    truth = spark.createDataFrame([(1, 12), (1, 14), (1, 99), (2, 50)], "user_id long, product_id long")
    got = {(r["user_id"], r["k"]): r for r in evaluate(lists, truth, ks=(2, 10)).collect()}
    assert set(got) == {(1, 2), (1, 10), (2, 2), (2, 10)}
    u = got[(1, 10)]
    # k' = 4, hits at ranks 2 and 4, G = 3.
    assert u["recall"] == pytest.approx(2 / 3)
    assert u["recall_capped"] == pytest.approx(2 / 3)
    assert u["precision"] == pytest.approx(2 / 4)
    dcg = 1 / math.log2(3) + 1 / math.log2(5)
    idcg = 1 + 1 / math.log2(3) + 1 / math.log2(4)
    assert u["ndcg"] == pytest.approx(dcg / idcg)
    assert u["ap"] == pytest.approx((1 / 2 + 2 / 4) / 3)
    assert u["hit"] == 1 and u["mrr"] == pytest.approx(0.5)
    u2 = got[(1, 2)]
    assert u2["recall"] == pytest.approx(1 / 3)
    assert u2["recall_capped"] == pytest.approx(1 / 2)
    assert u2["precision"] == pytest.approx(1 / 2)
    assert u2["ndcg"] == pytest.approx((1 / math.log2(3)) / (1 + 1 / math.log2(3)))
    assert u2["mrr"] == pytest.approx(0.5)
    empty = got[(2, 10)]
    assert empty["recall"] == 0 and empty["precision"] == 0 and empty["hit"] == 0 and empty["mrr"] == 0
