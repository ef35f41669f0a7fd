"""The review preparation reads the export once and runs as code that Java compiles."""

import re

import pytest
from pyspark.sql import functions as F

from petalrec.operators import cleaning, text
from petalrec.plans import reviews as rv

# Java interprets longer methods for good, which is many times slower.
LARGEST_COMPILED_METHOD = 8000


@pytest.fixture
def raw(spark):
    """Made-up export rows, one per outcome and time format."""
    return spark.createDataFrame([
        ("1", " 2 ", "5", "2024-01-02 03:04:05", "great love :red_heart_dark_skin_tone: ", None),
        ("1", "3.0", "4.5", "02/01/2024", "aaaa aaaa", None),
        ("1", "4", "1", "02/01/2024 03:04", "\t", "fake"),
        ("x", "", "5", "2024-01-02", None, None),
        ("1", "", "9", "2024-01-02", None, None),
        ("1", "2", "9", "soon", None, None),
        ("1", "2", "9", "02-01-2024", None, None),
    ], "user_id string, product_id string, rating string, cmt_date string, comment string, processed_comment string")


def largest_method(df, capsys) -> int:
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        df.explain("codegen")
        return max((int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)), default=0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_cleaning_is_compiled(raw, capsys):
    assert largest_method(cleaning.accepted_reviews(cleaning.validate_reviews(raw)), capsys) < LARGEST_COMPILED_METHOD


def test_first_reason_wins(raw):
    found = [r.reject_reason for r in cleaning.validate_reviews(raw).collect()]
    assert found == ["accepted"] * 3 + ["type_error", "missing_value", "missing_time", "rating_range"]


def test_comment_scores_are_compiled(raw, capsys):
    clean = cleaning.accepted_reviews(cleaning.validate_reviews(raw)).localCheckpoint()
    assert largest_method(text.confidence(clean, rv.AS_OF), capsys) < LARGEST_COMPILED_METHOD


def test_keywords_and_emoji_names_are_counted(raw):
    rows = text.emoji_signal(text.keyword_sentiment(raw)).select("keyword_hits", "pos", "neg").collect()
    assert [tuple(r) for r in rows] == [(2, 1, 0)] + [(0, 0, 0)] * 6


def test_the_export_is_parsed_once(spark, small_dir):
    prepared = rv.prepared(spark, small_dir)
    assert "FileScan" not in prepared._jdf.queryExecution().toString()
    assert prepared.filter(F.col("split") == "train").count() > 0
