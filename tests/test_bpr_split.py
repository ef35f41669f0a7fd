"""What BPR learns from, beside the rows held out to judge it."""

from __future__ import annotations

from petalrec.plans.training import TrainingInputs, bpr_weights


def test_no_held_out_positive_is_learned(spark, small_dir):
    inputs = TrainingInputs(spark, small_dir, validation=True)
    learned = {(r.user_id, r.pos_id) for r in bpr_weights(inputs).collect()}
    held_out = {(r.user_id, r.product_id) for split in ("val", "test") for r in inputs.truth(split).collect()}
    assert learned and held_out and not learned & held_out
