"""Jobs over the review export: cleaning, text scoring, labels, splits, training tables.

Each job takes ``(spark, data_dir)``, reads the shop's tables from ``data_dir``
with declared schemas and returns a DataFrame. The chain is lazy; Spark plans
each job as one query, pruning columns and pushing filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import cleaning, prep, text
from petalrec.session import materialize, work_dir
from petalrec.sources.tables import read_table
from petalrec.sources.versions import VersionedTables

AS_OF = "2025-01-01 00:00:00"


# ---------------------------------------------------------------------------
# Shared chain

def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_rows")


def validated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_reviews(raw_reviews(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.accepted_reviews(validated_reviews(spark, data_dir))


def deduped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_latest(clean_reviews(spark, data_dir))


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reviews with comment quality and confidence."""
    return text.confidence(deduped_reviews(spark, data_dir), AS_OF)


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.label(scored_reviews(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out split of every deduplicated, scored, labelled review."""
    return prep.leave_one_out(labelled_reviews(spark, data_dir))


def split_from_reviews(clean: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The same split as ``temporal_split``, from already validated reviews."""
    return prep.leave_one_out(label_reviews(clean, as_of))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(spark, data_dir).filter(F.col("split") == "train")


LABELLED_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "comment_quality",
                    "confidence_score", "is_positive", "is_hard_negative"]
PREPARED_COLUMNS = LABELLED_COLUMNS + ["is_trainable_user", "split"]


def prepare_from_reviews(reviews: DataFrame, as_of: str = AS_OF, validation: bool = False) -> DataFrame:
    """The whole preparation chain on clean reviews (user, product, rating, time, comments).

    With ``validation``, each user's second-to-last positive is held out as 'val'.
    """
    # The steps below read the labelled rows many times; they are parsed and scored once.
    labelled = label_reviews(reviews, as_of).select(*LABELLED_COLUMNS)
    return prepare_from_labelled(materialize(labelled), validation=validation)


def label_reviews(reviews: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Deduplicate clean reviews, score their text and confidence, and label them."""
    return text.label(text.confidence(cleaning.dedup_latest(reviews), as_of))


def prepare_from_labelled(labelled: DataFrame, validation: bool = False) -> DataFrame:
    """Segment, filter items and split already labelled reviews into the training table."""
    segmented = prep.with_segments(labelled)
    filtered = prep.filter_items(segmented).drop("rounds")
    split = prep.leave_one_out(filtered, validation=validation)
    # Users whose rows were all held out or dropped keep nothing.
    with_train = split.filter(F.col("split") == "train").select("user_id").distinct()
    return split.join(with_train, "user_id", "left_semi").select(*PREPARED_COLUMNS)


def prepared(spark: SparkSession, data_dir: str, validation: bool = False) -> DataFrame:
    return prepare_from_reviews(clean_reviews(spark, data_dir), validation=validation)


def prepared_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).filter(F.col("split") == "train")


# ---------------------------------------------------------------------------
# Cleaning jobs

def load_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the export once, write accepted rows and the quarantine, return accepted rows."""
    out = out_dir or work_dir(spark, "load_reviews")
    validated = validated_reviews(spark, data_dir)
    validated.write.mode("overwrite").partitionBy("reject_reason").parquet(f"{out}/validated")
    stored = spark.read.parquet(f"{out}/validated")
    return stored.filter(F.col("reject_reason") == "accepted").select(*cleaning.REVIEW_COLUMNS)


def quarantined_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows a ``load_reviews`` run set aside, with their reason."""
    return spark.read.parquet(f"{out_dir}/validated").filter(F.col("reject_reason") != "accepted")


def review_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validation_report(validated_reviews(spark, data_dir))


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped_reviews(spark, data_dir)


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quality_report(raw_reviews(spark, data_dir), clean_reviews(spark, data_dir))


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.detect_outliers(deduped_reviews(spark, data_dir))


def review_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fingerprint(clean_reviews(spark, data_dir),
                                ["user_id", "product_id", "rating", "cmt_date"])


# ---------------------------------------------------------------------------
# Text jobs

def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return (text.keyword_sentiment(clean_reviews(spark, data_dir))
            .select("user_id", "product_id", "cmt_date", "keyword_hits", "sentiment_score"))


def emoji_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return (text.emoji_signal(deduped_reviews(spark, data_dir))
            .select("user_id", "product_id", "pos", "neg", "neutral", "delta"))


def comment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return (text.comment_quality(deduped_reviews(spark, data_dir), AS_OF)
            .select("user_id", "product_id", "comment_quality", "is_suspicious_review"))


def confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_reviews(spark, data_dir).select(
        "user_id", "product_id", "rating", "cmt_date", "comment_quality", "confidence_score",
        "is_suspicious_review")


def interaction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.label(deduped_reviews(spark, data_dir)).select(
        "user_id", "product_id", "rating", "is_positive", "is_hard_negative")


def quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.quality_stats(scored_reviews(spark, data_dir))


def confidence_profile(spark: SparkSession, data_dir: str, by: str = "rating") -> DataFrame:
    return text.confidence_profile(scored_reviews(spark, data_dir), by)


def confidence_profile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both groupings of the confidence profile, by rating value and by band."""
    scored = scored_reviews(spark, data_dir).select("rating", "confidence_score").cache()
    return text.confidence_profile(scored, "rating").unionByName(text.confidence_profile(scored, "band"))


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.expand_lexicon(read_table(spark, data_dir, "spelling_fixes"))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.vocabulary(clean_reviews(spark, data_dir))


def split_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.mine_split_words(clean_reviews(spark, data_dir))


def rejoin_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with wrongly split words written as one again."""
    reviews = materialize(clean_reviews(spark, data_dir))
    return text.rejoin_split_words(reviews, text.split_word_fixes(reviews)).select(
        "user_id", "product_id", "cmt_date", "corrected_comment", "rejoined")


def user_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who reviewed both products, per pair of products."""
    return prep.cooccurrence(deduped_reviews(spark, data_dir))


def apply_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.apply_corrections(clean_reviews(spark, data_dir),
                                  read_table(spark, data_dir, "spelling_fixes"))


def model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.model_sentiment(deduped_reviews(spark, data_dir))


# ---------------------------------------------------------------------------
# Segments, splits and training tables

def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = text.label(deduped_reviews(spark, data_dir))
    return prep.segment_users(labelled)


def filter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = text.label(deduped_reviews(spark, data_dir))
    return prep.filter_items(prep.with_segments(labelled)).select(
        "user_id", "product_id", "rating", "is_positive", "rounds")


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deduped_reviews(spark, data_dir).select("user_id", "product_id").cache()
    return prep.dense_ids(d, "user_id", "user").unionByName(prep.dense_ids(d, "product_id", "item"))


def leave_one_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = text.label(deduped_reviews(spark, data_dir))
    return prep.leave_one_out(labelled).select("user_id", "product_id", "cmt_date", "rating",
                                               "split", "holdout_type")


def eval_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = text.label(deduped_reviews(spark, data_dir))
    return prep.eval_negatives(prep.leave_one_out(labelled))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = text.label(deduped_reviews(spark, data_dir))
    return prep.split_audit(prep.leave_one_out(labelled))


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.random_holdout(deduped_reviews(spark, data_dir)).select("user_id", "product_id", "split")


def interaction_matrix(spark: SparkSession, data_dir: str, kind: str = "confidence") -> DataFrame:
    return prep.interaction_matrix(train_rows(spark, data_dir), kind)


def interaction_matrix_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix in all five value kinds."""
    train = train_rows(spark, data_dir).select("user_id", "product_id", "confidence_score",
                                               "is_positive").cache()
    out = None
    for kind in prep.MATRIX_KINDS:
        m = prep.interaction_matrix(train, kind)
        out = m if out is None else out.unionByName(m)
    return out


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.matrix_profile(prep.interaction_matrix(train_rows(spark, data_dir), "confidence"))


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.positive_pairs(train_rows(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.hard_negatives(temporal_split(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.item_popularity(train_rows(spark, data_dir),
                                read_table(spark, data_dir, "catalog_products"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.user_histories(deduped_reviews(spark, data_dir))


def check_invariants_of(prepared_rows: DataFrame, matrix_source: DataFrame,
                        segments: DataFrame, split: DataFrame) -> DataFrame:
    """Violation counts, one row per rule; a correct run gives 0 everywhere."""
    p = prepared_rows
    q, c, r = F.col("comment_quality"), F.col("confidence_score"), F.col("rating")
    seg = segments.select("user_id", F.col("is_trainable_user").alias("__seg"))
    pj = p.join(seg, "user_id", "left")
    row_rules = pj.agg(
        F.count_if((q < 0) | (q > 1)).alias("quality_range"),
        F.count_if((c < 1) | (c > 6)).alias("confidence_range"),
        F.count_if(F.abs(c - r - q) > 1e-6).alias("confidence_sum"),
        F.count_if((F.col("is_positive") == 1) & (F.col("is_hard_negative") == 1)).alias("label_both"),
        F.count_if((F.col("is_positive") != (r >= 4).cast("int"))
                   | (F.col("is_hard_negative") != (r <= 3).cast("int"))).alias("label_rule"),
        F.count_if(F.col("__seg").isNull() | (F.col("is_trainable_user") != F.col("__seg")))
        .alias("segment_rule"))
    cells = (matrix_source.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("matrix_cell")))
    leak = (prep.split_audit(split).filter(F.col("check") == "leaking_users")
            .select(F.col("value").alias("split_leak")))
    wide = row_rules.crossJoin(cells).crossJoin(leak)
    rules = ["quality_range", "confidence_range", "confidence_sum", "label_both", "label_rule",
             "segment_rule", "matrix_cell", "split_leak"]
    return (wide.select(*[F.col(x).cast("bigint").alias(x) for x in rules])
            .unpivot([], rules, "rule", "violations"))


def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_reviews(spark, data_dir)
    labelled = text.label(text.confidence(cleaning.dedup_latest(clean), AS_OF))
    segments = prep.segment_users(labelled)
    split = prep.leave_one_out(labelled)
    return check_invariants_of(prepare_from_reviews(clean), split.filter(F.col("split") == "train"),
                               segments, split)


def prepare_training_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole preparation, store and check its tables, and return the stored interactions."""
    store = VersionedTables(spark, out_dir or work_dir(spark, "prepare_training_data"))
    return publish_training_tables(store, clean_reviews(spark, data_dir), read_table(spark, data_dir, "catalog_products"))


def publish_training_tables(store: VersionedTables, clean: DataFrame, catalog: DataFrame | None = None,
                            key: str | None = None, further: dict[str, DataFrame] | None = None) -> DataFrame:
    """Make the training tables of clean reviews the current version of ``store``.

    Tables: interactions (partitioned by split), id_maps, popularity, hard_negatives, manifest
    (row counts, fingerprint of the input) and any ``further`` ones. They are read back and
    checked before readers see them; broken invariants raise an error and leave the old version.
    """
    draft = store.draft()
    labelled = materialize(label_reviews(clean))
    rows = materialize(prepare_from_labelled(labelled))
    stored = draft.write("interactions", rows, "split")
    train = stored.filter(F.col("split") == "train")
    draft.write("id_maps", prep.dense_ids(stored, "user_id", "user").unionByName(prep.dense_ids(stored, "product_id", "item")))
    draft.write("popularity", prep.item_popularity(train, catalog))
    draft.write("hard_negatives", prep.hard_negatives(stored))
    for name, table in (further or {}).items():
        draft.write(name, table)
    counts = stored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    digest = cleaning.fingerprint(labelled, ["user_id", "product_id", "rating", "cmt_date"]).select(
        F.col("rows").alias("input_rows"), F.col("digest").alias("input_digest"))
    manifest = draft.write("manifest", counts.crossJoin(F.broadcast(digest)))
    written = manifest.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if written != (expected := rows.count()):
        raise ValueError(f"{written} of {expected} interactions were written")
    checks = check_invariants_of(stored, train, prep.segment_users(labelled),
                                 stored.withColumn("holdout_type", F.lit(None).cast("string")))
    broken = {r["rule"]: r["violations"] for r in checks.filter("violations > 0").collect()}
    if broken:
        raise ValueError(f"prepared tables break invariants: {broken}")
    draft.publish(key)
    return stored


# Reference SQL (DuckDB dialect, tables registered as views under their names) that
# states what the review jobs return; the tests compare them.

# Every raw row, typed, with its validation outcome (the first failing rule).
VALIDATED_REVIEWS_SQL = r"""
WITH trimmed AS (
    SELECT regexp_replace(user_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS u,
           regexp_replace(product_id, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS p,
           regexp_replace(rating, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS r,
           regexp_replace(cmt_date, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS t,
           comment, processed_comment
    FROM review_rows
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(u, '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(u, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS uid,
        CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(p, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS pid,
        CASE WHEN regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(r AS DOUBLE) END AS rt,
        coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%d/%m/%Y'),
                 try_strptime(t, '%Y-%m-%d'), try_strptime(t, '%d-%m-%Y'),
                 try_strptime(t, '%Y-%m-%dT%H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M')) AS ts
    FROM trimmed
)
SELECT CASE
         WHEN (coalesce(u, '') <> '' AND uid IS NULL) OR (coalesce(p, '') <> '' AND pid IS NULL)
              OR (coalesce(r, '') <> '' AND rt IS NULL) THEN 'type_error'
         WHEN coalesce(u, '') = '' OR coalesce(p, '') = '' OR coalesce(r, '') = '' THEN 'missing_value'
         WHEN ts IS NULL THEN 'missing_time'
         WHEN rt < 1 OR rt > 5 THEN 'rating_range'
         ELSE 'accepted' END AS outcome,
       uid AS user_id, pid AS product_id, rt AS rating, ts AS cmt_date, comment, processed_comment
FROM parsed
"""

LOAD_REVIEWS_SQL = f"""
SELECT user_id, product_id, rating, cmt_date, comment, processed_comment
FROM ({VALIDATED_REVIEWS_SQL}) WHERE outcome = 'accepted'
"""

REVIEW_VALIDATION_REPORT_SQL = f"""
WITH outcomes(outcome) AS (
    VALUES ('accepted'), ('type_error'), ('missing_value'), ('missing_time'), ('rating_range')
), counted AS (
    SELECT outcome, count(*) AS n FROM ({VALIDATED_REVIEWS_SQL}) GROUP BY outcome
)
SELECT o.outcome, coalesce(c.n, 0) AS rows,
       coalesce(c.n, 0) / (SELECT count(*) FROM review_rows) AS share
FROM outcomes o LEFT JOIN counted c USING (outcome)
"""

REVIEW_QUALITY_REPORT_SQL = f"""
WITH total AS (SELECT count(*) AS n FROM review_rows),
nulls AS (
    SELECT 'nulls' AS kind, name, count
    FROM (SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                 count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                 count(*) FILTER (WHERE rating IS NULL) AS rating,
                 count(*) FILTER (WHERE cmt_date IS NULL) AS cmt_date,
                 count(*) FILTER (WHERE comment IS NULL) AS comment,
                 count(*) FILTER (WHERE processed_comment IS NULL) AS processed_comment
          FROM review_rows)
    UNPIVOT (count FOR name IN (user_id, product_id, rating, cmt_date, comment, processed_comment))
), accepted AS (
    SELECT rating FROM ({VALIDATED_REVIEWS_SQL}) WHERE outcome = 'accepted'
)
SELECT kind, name, count, count / (SELECT n FROM total) AS share FROM nulls
UNION ALL
SELECT 'rating', printf('%.1f', rating), count(*), count(*) / (SELECT count(*) FROM accepted)
FROM accepted GROUP BY rating
"""

# One row per (user, product): the latest review, on a time tie the highest rating.
# Only columns that this rule fixes are kept (on a full tie the comment may come from
# either row).
DEDUPED_KEYS_SQL = f"""
SELECT user_id, product_id, rating, cmt_date
FROM ({LOAD_REVIEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY cmt_date DESC, rating DESC) = 1
"""

INTERACTION_LABELS_SQL = f"""
SELECT user_id, product_id, rating,
       CAST(rating >= 4 AS INTEGER) AS is_positive, CAST(rating <= 3 AS INTEGER) AS is_hard_negative
FROM ({DEDUPED_KEYS_SQL})
"""

SEGMENT_USERS_SQL = f"""
SELECT user_id, count(*) AS n, count(*) FILTER (WHERE is_positive = 1) AS n_pos,
       count(*) >= 2 AND count(*) FILTER (WHERE is_positive = 1) >= 1 AS is_trainable_user,
       CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE is_positive = 1) >= 1
            THEN 'trainable' ELSE 'cold_start' END AS segment
FROM ({INTERACTION_LABELS_SQL})
GROUP BY user_id
"""

DENSE_IDS_SQL = f"""
SELECT 'user' AS kind, user_id AS id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM ({DEDUPED_KEYS_SQL}))
UNION ALL
SELECT 'item', product_id, CAST(dense_rank() OVER (ORDER BY product_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT product_id FROM ({DEDUPED_KEYS_SQL}))
"""

USER_HISTORIES_SQL = f"""
SELECT user_id, product_id, cmt_date AS last_at FROM ({DEDUPED_KEYS_SQL})
"""

OUTLIER_FLAGS_SQL = f"""
WITH d AS ({DEDUPED_KEYS_SQL}), total AS (SELECT count(*) AS n FROM d)
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS id, count(*) AS count,
       count(*) / (SELECT n FROM total) AS share
FROM d GROUP BY user_id HAVING count(*) > 500
UNION ALL
SELECT 'item', CAST(product_id AS VARCHAR), count(*), count(*) / (SELECT n FROM total)
FROM d GROUP BY product_id HAVING count(*) < 3
UNION ALL
SELECT 'rating', CAST(rating AS VARCHAR), count(*), count(*) / (SELECT n FROM total)
FROM d GROUP BY rating HAVING count(*) / (SELECT n FROM total) > 0.9
"""
