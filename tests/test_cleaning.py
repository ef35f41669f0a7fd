"""Typing, validation, deduplication and the order-independent fingerprint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from petalrec.operators import cleaning

RAW_SCHEMA = ("user_id string, product_id string, rating string, cmt_date string, "
              "comment string, processed_comment string")


def test_validate_reviews_outcomes(spark):
    # Made-up export rows, one per validation path.
    rows = [
        ("101", "7", "5", "2023-04-01 10:00:00", "tốt", None),            # accepted
        (" 102 ", "7", " 4.0", "01/02/2023", "ok", "ok"),                 # accepted, padded
        ("abc", "7", "5", "2023-04-01", "x", None),                       # type_error (id)
        ("103", "7", "five", "2023-04-01", "x", None),                    # type_error (rating)
        ("", "7", "5", "2023-04-01", "x", None),                          # missing_value
        ("104", "7", "3", "N/A", "x", None),                              # missing_time
        ("105", "7", "6", "2023-04-01", "x", None),                       # rating_range
        ("106", "7", "0", "2023-04-01", "x", None),                       # rating_range
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = [r["reject_reason"] for r in cleaning.validate_reviews(df).collect()]
    assert sorted(got) == sorted(["accepted", "accepted", "type_error", "type_error",
                                  "missing_value", "missing_time", "rating_range", "rating_range"])
    acc = cleaning.accepted_reviews(cleaning.validate_reviews(df)).orderBy("user_id").collect()
    assert [r["user_id"] for r in acc] == [101, 102]
    assert acc[1]["rating"] == 4.0
    assert acc[1]["cmt_date"] == dt.datetime(2023, 2, 1)


def test_validation_report_lists_every_outcome(spark):
    df = spark.createDataFrame([("1", "2", "5", "2023-01-01", None, None)], RAW_SCHEMA)
    rep = {r["outcome"]: (r["rows"], r["share"])
           for r in cleaning.validation_report(cleaning.validate_reviews(df)).collect()}
    assert set(rep) == set(cleaning.OUTCOMES)
    assert rep["accepted"] == (1, 1.0)
    assert rep["type_error"][0] == 0


def test_dedup_latest_prefers_time_then_rating(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    rows = [
        (1, 10, 5.0, t1, "old", None),
        (1, 10, 2.0, t2, "new low", None),
        (1, 10, 4.0, t2, "new high", None),
        (2, 10, 3.0, t1, "same", None),
        (2, 10, 3.0, t1, "same", None),   # exact repeat
    ]
    df = spark.createDataFrame(rows, "user_id long, product_id long, rating double, "
                                     "cmt_date timestamp, comment string, processed_comment string")
    got = {(r["user_id"], r["product_id"]): r for r in cleaning.dedup_latest(df).collect()}
    assert len(got) == 2
    assert got[(1, 10)]["rating"] == 4.0 and got[(1, 10)]["comment"] == "new high"
    assert got[(2, 10)]["comment"] == "same"


def test_fingerprint_ignores_row_order_and_sees_changes(spark):
    df = spark.range(0, 500).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("product_id"),
                                    (F.col("id") % 5 + 1).cast("double").alias("rating"))
    cols = ["user_id", "product_id", "rating"]
    a = cleaning.fingerprint(df, cols).first()
    b = cleaning.fingerprint(df.repartition(7).orderBy(F.rand(3)), cols).first()
    assert a == b and a["rows"] == 500
    changed = df.withColumn("rating", F.when(F.col("user_id") == 3, 1.0).otherwise(F.col("rating")))
    assert cleaning.fingerprint(changed, cols).first()["digest"] != a["digest"]
