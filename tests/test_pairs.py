"""Pairs of products that users share, and pairs of tokens that are one word."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from petalrec.operators.prep import cooccurrence
from petalrec.operators.text import rejoin_split_words, split_word_fixes


def test_cooccurrence_equals_all_pairs_of_each_user(spark):
    # User 1 has far more products than a block holds; some rows repeat or lack an id.
    rows = [(1, p) for p in range(40)] + [(2, p) for p in range(0, 40, 7)] + [(3, 5), (3, 5), (None, 1), (4, None)]
    owned: dict[int, set[int]] = {}
    for user, product in rows:
        if user is not None and product is not None:
            owned.setdefault(user, set()).add(product)
    want = Counter(pair for products in owned.values() for pair in combinations(sorted(products), 2))
    got = cooccurrence(spark.createDataFrame(rows, "user_id long, product_id long"), block=6).collect()
    assert len(got) == len(want) and {(r.product_a, r.product_b): r.users for r in got} == want


def test_a_split_word_is_joined_once_from_left_to_right(spark):
    comments = ["Rất mị n da", "x a b c", "a b a b", "a b c b c", "7 k a", "", None, "b", "a, b"]
    rows = spark.createDataFrame(list(enumerate(comments)), "product_id int, comment string")
    pairs = spark.createDataFrame([("mị", "n"), ("a", "b"), ("b", "c")], "first string, second string")
    got = {r.product_id: (r.corrected_comment, r.rejoined) for r in rejoin_split_words(rows, pairs).collect()}
    assert [got[i] for i in range(len(comments))] == [
        ("rất mịn da", 1), ("x ab c", 1), ("ab ab", 2), ("ab c bc", 2), ("7 k a", 0), ("", 0), (None, 0), ("b", 0),
        ("a, b", 0)]


def test_only_pairs_that_are_more_often_one_word_count_as_split(spark):
    # Made-up comments: "mịn" is a word that was cut five times, "da ok" two words.
    comments = ["mị n"] * 5 + ["mịn"] * 6 + ["da ok"] * 9 + ["daok"]
    rows = spark.createDataFrame([(c,) for c in comments], "comment string")
    assert [(r.first, r.second) for r in split_word_fixes(rows).select("first", "second").collect()] == [("mị", "n")]
