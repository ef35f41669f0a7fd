"""Spelling corrections with a dictionary that is sent whole and with one that is joined."""

from __future__ import annotations

from petalrec.operators import text


def test_both_ways_agree_and_no_map_is_searched_per_token(spark):
    comments = ["Sonn 7k  rat dep", "w1 w2 ww w1999", "150ml w3", " ", "", None, "nothing here"]
    reviews = spark.createDataFrame([(i, 1, None, c) for i, c in enumerate(comments)],
                                    "user_id long, product_id long, cmt_date timestamp, comment string")
    # "w2" is dropped; amounts stay although they are listed.
    fixes = spark.createDataFrame([("sonn", "son"), ("7k", "x"), ("150ml", "x"), ("w2", None)]
                                  + [(f"w{i}", f"v{i}") for i in range(3, 2000)] + [("w1", "v1")],
                                  "token string, correction string")
    whole, joined = (text.apply_corrections(reviews, fixes, most) for most in (10_000, 0))
    rows = {r.user_id: tuple(r)[3:] for r in whole.collect()}
    assert rows == {0: ("son 7k rat dep", 1, 0), 1: ("v1 ww v1999", 2, 1), 2: ("150ml v3", 1, 0), 3: ("", 0, 0),
                    4: ("", 0, 0), 5: (None, 0, 0), 6: ("nothing here", 0, 0)}
    assert rows == {r.user_id: tuple(r)[3:] for r in joined.collect()}
    assert "map_from_entries" not in whole._jdf.queryExecution().toString()
