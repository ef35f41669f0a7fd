"""CSV deliveries, versioned tables, and the jobs that keep them."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from petalrec.operators import monitoring as ops
from petalrec.plans import exports as jobs
from petalrec.plans import monitoring, reviews
from petalrec.sources import exports

REVIEWS = "data_reviews_purchase.csv"
# Made-up exports with the quirks of the real ones.
COMMENT = 'two lines,\r\nand a "quote" \\ \n'
FILES = {
    REVIEWS: "\ufeffreview_id,user_id,product_id,rating,cmt_date,comment,extra\r\n"
             '1,10,20,5,2024-01-01,"two lines,\r\nand a ""quote"" \\ \n",x\r\n2,11,20, 4 ,2024-01-02\r\n',
    "data_product.csv": '"product_name","product_id"\n"Soap","20"',
    "data_product_attribute.csv": "product_id,skin_type\n20,\n\n",
}


def deliveries(spark, *rows):
    return spark.createDataFrame([(i, d, name, datetime(2024, 1, day), text) for i, (d, day, name, text) in enumerate(rows)],
                                 "file_id long, delivery_id long, file_name string, received_at timestamp, content string")


def test_fields_survive_exactly(spark, tmp_path):
    rows = exports.read_deliveries(deliveries(spark, *[(1, 1, n, t) for n, t in FILES.items()])).collect()
    got = {(r.export, r.review_id): r for r in rows}
    assert len(rows) == 4 and all(r.missing is None for r in rows)
    assert got["reviews", "1"].comment == COMMENT
    assert (got["reviews", "2"].rating, got["reviews", "2"].comment) == (" 4 ", None)
    assert (got["products", None].product_id, got["products", None].product_name) == ("20", "Soap")
    assert got["attributes", None].skin_type is None
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    alone = exports.read_delivery(spark, str(tmp_path)).collect()
    assert sorted(map(str, alone)) == sorted(str(r).replace("delivery_id=1", "delivery_id=0").replace(", missing=None", "")
                                             for r in rows)


def test_incomplete_deliveries_are_named(spark, tmp_path):
    text = FILES[REVIEWS].replace("rating", "stars")
    files = deliveries(spark, (1, 1, REVIEWS, text), (1, 1, "data_product.csv", FILES["data_product.csv"]),
                       (2, 1, "other.csv", "a"), (3, 1, REVIEWS, None))
    got = {r.delivery_id: (r.export, r.missing) for r in exports.read_deliveries(files).collect()}
    assert got[1] == (None, f"data_product_attribute.csv,{REVIEWS}:rating")
    assert got[2] == (None, ",".join(sorted(FILES)))
    assert got[3][1].endswith(f"{REVIEWS}:cmt_date,{REVIEWS}:product_id,{REVIEWS}:rating,{REVIEWS}:user_id")
    assert exports.read_deliveries(files.limit(0)).count() == 0
    (tmp_path / REVIEWS).write_text(FILES[REVIEWS])
    with pytest.raises(ValueError, match="lacks data_product.csv,data_product_attribute.csv"):
        exports.read_delivery(spark, str(tmp_path))


def test_a_replayed_update_changes_nothing(spark, small_dir, tmp_path):
    once = {tuple(r) for r in monitoring.incremental_update(spark, small_dir, str(tmp_path)).collect()}
    assert once == {tuple(r) for r in monitoring.incremental_update(spark, small_dir, str(tmp_path)).collect()}
    assert len({r[:2] for r in once}) == len(once)


def test_conversion_equals_all_pairs(spark):
    rng, start = random.Random(4), datetime(2025, 1, 1)
    moment = lambda: start + timedelta(hours=rng.randrange(24 * 20), minutes=rng.choice([0, 0, 30]))
    asked = [(rng.choice([1, 2, 3, None]), moment(), rng.random() < 0.5) for _ in range(200)]
    bought = [(rng.choice([1, 2]), moment()) for _ in range(8)]
    week = timedelta(days=7)
    bought += [(3, asked[0][1]), (3, asked[1][1] + week)]
    want = {}
    for user, at, fallback in asked:
        if user:
            counts = want.setdefault((at.date(), fallback), [0, 0])
            counts[0] += 1
            counts[1] += any(u == user and at <= t < at + week for u, t in bought)
    got = ops.conversion(spark.createDataFrame(asked, "user_id long, timestamp timestamp, fallback boolean"),
                         spark.createDataFrame(bought * 2, "user_id long, bought_at timestamp"))
    assert {(r.day, r.fallback): [r.requests, r.converted] for r in got.collect()} == want
