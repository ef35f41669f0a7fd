"""Serving with and without reranking, on the small tables."""

from __future__ import annotations

from petalrec.plans import evaluation
from petalrec.plans.recommend import ServingInputs


def test_every_user_is_served_and_reranking_keeps_the_user_and_method(spark, small_dir):
    s = ServingInputs(spark, small_dir)
    plain, better = s.recommendations(5).collect(), s.reranked(5).collect()
    everyone = {r.user_id for r in s.users.collect()}
    trainable = {r.user_id for r in s.trainable.join(s.user_f, "user_id").collect()}
    for rows in (plain, better):
        assert {r.user_id for r in rows} == everyone
        assert len({(r.user_id, r.rank) for r in rows}) == len({(r.user_id, r.product_id) for r in rows}) == len(rows)
        assert max(r.rank for r in rows) == 5
        assert {r.user_id for r in rows if r.method == "cf"} <= trainable
    assert {(r.user_id, r.method) for r in plain} == {(r.user_id, r.method) for r in better}
    seen = {(r.user_id, r.product_id) for r in s.history.collect()}
    assert not seen & {(r.user_id, r.product_id) for r in plain + better}


def test_the_comparison_has_all_bins_and_the_same_users_in_both_stages(spark, small_dir):
    rows = evaluation.rerank_comparison(spark, small_dir).collect()
    users = {(r.bin, r.stage): r.users for r in rows}
    bins = {r.bin for r in rows}
    assert len(bins) == 4 and len(rows) == 8 and sum(users.values()) > 0
    assert all(users[b, "before"] == users[b, "after"] for b in bins)
    assert all(0 <= v <= 1 for r in rows for v in (r.recall, r.ndcg, r.coverage))
