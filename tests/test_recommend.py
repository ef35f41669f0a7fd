"""List operators: brand cap, score normalisation and alert cooldown."""

from __future__ import annotations

import datetime as dt

import pytest

from petalrec.operators.monitoring import cooldown
from petalrec.operators.recommend import cap_per_group, normalize_scores


def test_cap_per_brand_moves_extras_to_the_end_and_drops_none(spark):
    recs = spark.createDataFrame([(1, r, 100 + r, 1.0 / r) for r in range(1, 8)],
                                 "user_id long, rank int, product_id long, score double")
    brands = ["A", "A", "A", "A", "B", "A", "no_brand"]
    items = spark.createDataFrame([(100 + r, b) for r, b in zip(range(1, 8), brands)],
                                  "product_id long, brand string")
    out = cap_per_group(recs, items).orderBy("rank").collect()
    assert [r["product_id"] for r in out] == [101, 102, 103, 105, 107, 104, 106]
    assert [r["rank"] for r in out] == list(range(1, 8))
    assert [r["moved"] for r in out] == [False] * 5 + [True, True]


def test_normalize_scores_modes(spark):
    recs = spark.createDataFrame([(1, 1, 10, 3.0), (1, 2, 11, 1.0), (1, 3, 12, 2.0), (2, 1, 10, 5.0)],
                                 "user_id long, rank int, product_id long, score double")
    mm = {(r["user_id"], r["product_id"]): r["norm_score"] for r in normalize_scores(recs, "minmax").collect()}
    assert mm[(1, 10)] == pytest.approx(1.0) and mm[(1, 11)] == pytest.approx(0.0)
    assert mm[(1, 12)] == pytest.approx(0.5)
    fixed = {(r["user_id"], r["product_id"]): r["norm_score"]
             for r in normalize_scores(recs, "fixed", 0.0, 4.0).collect()}
    assert fixed[(1, 10)] == pytest.approx(0.75) and fixed[(2, 10)] == pytest.approx(1.0)


def test_alert_cooldown_keeps_alerts_more_than_30_minutes_apart(spark):
    t0 = dt.datetime(2025, 1, 1, 0, 0)
    times = [0, 10, 30, 31, 60, 62]
    alerts = spark.createDataFrame([("slow", t0 + dt.timedelta(minutes=m), float(m)) for m in times]
                                   + [("errors", t0, 1.0)],
                                   "rule string, alert_at timestamp, value double")
    kept = cooldown(alerts).collect()
    slow = sorted(r["value"] for r in kept if r["rule"] == "slow")
    assert slow == [0.0, 31.0, 62.0]
    assert [r["value"] for r in kept if r["rule"] == "errors"] == [1.0]
