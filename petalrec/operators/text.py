"""Review text scoring: keyword sentiment, emoji signal, fake-review heuristics,
confidence and labels, plus the spelling-dictionary table work.

Scores are built from built-in column expressions so they run inside
whole-stage codegen; only Unicode normalisation and a caller's model scorer
cross into Python, in Arrow batches.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from petalrec.functions.parse import is_blank, trim_ws
from petalrec.session import materialize, ship_package
from petalrec.functions.text import (NEGATIVE_KEYWORDS, POSITIVE_KEYWORDS, distinct_char_ratio,
                                     emoji_counts, emoji_delta, keyword_hits, word_count)

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _ts_lit(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def sentiment_from_hits(text: Column, hits: Column) -> Column:
    """Keyword score: blank 0.5; 0, 1, 2 hits give 0.3, 0.5, 0.7; then 0.8 + 0.05 per extra hit, at most 1."""
    return (F.when(is_blank(text), F.lit(0.5))
            .when(hits == 0, F.lit(0.3))
            .when(hits == 1, F.lit(0.5))
            .when(hits == 2, F.lit(0.7))
            .otherwise(F.least(F.lit(0.8) + F.lit(0.05) * (hits - 3), F.lit(1.0))))


def keyword_sentiment(reviews: DataFrame, lexicon: list[str] | None = None) -> DataFrame:
    """Add ``keyword_hits`` and ``sentiment_score`` from processed_comment, else comment."""
    lex = lexicon if lexicon is not None else POSITIVE_KEYWORDS
    text = F.coalesce(F.col("processed_comment"), F.col("comment"))
    hits = keyword_hits(F.lower(text), lex)
    return (reviews.withColumn("keyword_hits", F.when(is_blank(text), 0).otherwise(hits).cast("int"))
            .withColumn("sentiment_score", sentiment_from_hits(text, F.col("keyword_hits"))))


def emoji_signal(reviews: DataFrame, text_col: str = "comment", **lexicons) -> DataFrame:
    """Add pos, neg, neutral emoji-name counts and the quality ``delta``."""
    counts = emoji_counts(F.col(text_col), **lexicons)
    return (reviews.withColumn("__e", counts)
            .withColumn("pos", F.col("__e.pos")).withColumn("neg", F.col("__e.neg"))
            .withColumn("neutral", F.col("__e.neutral")).drop("__e")
            .withColumn("delta", emoji_delta(F.col("pos"), F.col("neg"))))


def adjust_quality(reviews: DataFrame, base_col: str = "sentiment_score",
                   as_of: dt.datetime | str = DEFAULT_AS_OF,
                   positive: list[str] | None = None, negative: list[str] | None = None,
                   pos_threshold: float = 4.0, neg_threshold: float = 3.0) -> DataFrame:
    """Fake-review heuristics on a base score; adds ``comment_quality`` and ``is_suspicious_review``.

    Steps, in order: a length bonus or a short-and-glowing penalty; keyword
    bonus and penalty; rating-text mismatch; age decay; low character variety;
    then the emoji delta and a final clip to [0, 1]. Blank text keeps the base
    score, unflagged.
    """
    pos_l = positive if positive is not None else POSITIVE_KEYWORDS
    neg_l = negative if negative is not None else NEGATIVE_KEYWORDS
    rating = F.col("rating")
    high_ctx = rating.isNull() | (rating >= pos_threshold)
    s0 = F.least(F.greatest(F.col(base_col).cast("double"), F.lit(0.0)), F.lit(1.0))

    # Each fact about the text is a column of its own, so that it is computed once per review.
    low = F.col("__low")
    e = emoji_counts(F.col("comment"))
    df = (reviews.withColumn("__low", F.lower(trim_ws(F.col("comment"))))
          .withColumns({"__blank": low.isNull() | (low == ""), "__w": word_count(low),
                        "__p": keyword_hits(low, pos_l), "__q": keyword_hits(low, neg_l),
                        "__repetitive": distinct_char_ratio(low) < 0.35,
                        "__emoji": emoji_delta(e["pos"], e["neg"])}))
    w = F.col("__w")
    long_bonus = F.least(F.lit(0.02) + F.lit(0.002) * (w - 25), F.lit(0.06))
    short_flag = (w < 25) & (w <= 4) & high_ctx
    s1 = F.when(w >= 25, s0 + long_bonus).when(short_flag, s0 - 0.08).otherwise(s0)
    df = (df.withColumn("__s", s1 + F.least(F.lit(0.05), F.lit(0.015) * F.col("__p"))
                        - F.least(F.lit(0.08), F.lit(0.02) * F.col("__q")))
          .withColumn("__flag", short_flag))
    s = F.col("__s")
    mismatch_hi = rating.isNotNull() & (rating >= pos_threshold) & (s < 0.3)
    mismatch_lo = rating.isNotNull() & (rating <= neg_threshold) & (s > 0.7)
    df = (df.withColumn("__flag", F.col("__flag") | mismatch_hi | mismatch_lo)
          .withColumn("__s", F.when(mismatch_hi, s * 0.88).when(mismatch_lo, s * 0.928).otherwise(s)))
    days = F.floor((F.unix_micros(_ts_lit(as_of)) - F.unix_micros(F.col("cmt_date"))) / 86400e6)
    days = F.greatest(days, F.lit(0))
    df = df.withColumn("__s", F.when(F.col("cmt_date").isNotNull() & (days > 0),
                                     F.col("__s") * (F.lit(0.65) + F.lit(0.35) * F.exp(-days / 365.0)))
                       .otherwise(F.col("__s")))
    df = (df.withColumn("__flag", F.col("__flag") | F.col("__repetitive"))
          .withColumn("__s", F.when(F.col("__repetitive"), F.col("__s") * 0.88).otherwise(F.col("__s")))
          .withColumn("__s", F.col("__s") + F.col("__emoji")))
    final = F.least(F.greatest(F.col("__s"), F.lit(0.0)), F.lit(1.0))
    return (df.withColumn("comment_quality", F.when(F.col("__blank"), s0).otherwise(final))
            .withColumn("is_suspicious_review", F.when(F.col("__blank"), F.lit(False))
                        .otherwise(F.col("__flag")))
            .drop("__s", "__flag", "__blank", "__low", "__w", "__p", "__q", "__repetitive", "__emoji"))


def comment_quality(reviews: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                    positive: list[str] | None = None,
                    negative: list[str] | None = None) -> DataFrame:
    """Keyword score followed by the heuristics: the quality of every review."""
    scored = keyword_sentiment(reviews, positive)
    return adjust_quality(scored, "sentiment_score", as_of, positive, negative).drop(
        "keyword_hits", "sentiment_score")


def confidence(reviews: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
               positive: list[str] | None = None, negative: list[str] | None = None) -> DataFrame:
    """Attach ``comment_quality`` and ``confidence_score = rating + comment_quality``.

    Without a comment column the quality is the neutral 0.5.
    """
    if "comment" not in reviews.columns:
        out = reviews.withColumn("comment_quality", F.lit(0.5)).withColumn(
            "is_suspicious_review", F.lit(False))
    else:
        if "processed_comment" not in reviews.columns:
            reviews = reviews.withColumn("processed_comment", F.lit(None).cast("string"))
        out = comment_quality(reviews, as_of, positive, negative)
    return out.withColumn("confidence_score", F.col("rating") + F.col("comment_quality"))


def label(reviews: DataFrame, pos: float = 4.0, neg: float = 3.0) -> DataFrame:
    """is_positive (rating ≥ pos) and is_hard_negative (rating ≤ neg); in between is neither."""
    return (reviews.withColumn("is_positive", (F.col("rating") >= pos).cast("int"))
            .withColumn("is_hard_negative", (F.col("rating") <= neg).cast("int")))


def quality_stats(scored: DataFrame) -> DataFrame:
    """Comment coverage, quality buckets and moments, quartiles, confidence p01/p99 (one row)."""
    q, c = F.col("comment_quality"), F.col("confidence_score")
    has_comment = ~is_blank(F.col("comment"))
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(has_comment).cast("bigint").alias("with_comment"),
        (F.count_if(has_comment) / F.count(F.lit(1))).alias("coverage"),
        F.count_if(q == 0).cast("bigint").alias("q_zero"),
        F.count_if((q > 0) & (q <= 0.2)).cast("bigint").alias("q_low"),
        F.count_if((q > 0.2) & (q <= 0.5)).cast("bigint").alias("q_mid"),
        F.count_if(q > 0.5).cast("bigint").alias("q_high"),
        F.avg(q).alias("quality_mean"), F.stddev_samp(q).alias("quality_std"),
        F.min(q).alias("quality_min"), F.max(q).alias("quality_max"),
        F.percentile(q, F.lit(0.25)).alias("quality_q25"),
        F.percentile(q, F.lit(0.5)).alias("quality_q50"),
        F.percentile(q, F.lit(0.75)).alias("quality_q75"),
        F.percentile(c, F.lit(0.01)).alias("confidence_p01"),
        F.percentile(c, F.lit(0.99)).alias("confidence_p99"))


def confidence_profile(scored: DataFrame, by: str = "rating") -> DataFrame:
    """Count, share, moments and median of confidence per rating value or per band."""
    c = F.col("confidence_score")
    if by == "rating":
        grp = F.format_string("%.1f", F.col("rating"))
    elif by == "band":
        grp = F.when(c < 4, "below_4").when(c < 5, "4_to_5").otherwise("5_plus")
    else:
        raise ValueError(f"unknown grouping {by!r}")
    total = scored.agg(F.count(F.lit(1)).alias("__n"))
    g = scored.groupBy(grp.alias("grp")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(c).alias("mean"),
        F.stddev_pop(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
        F.percentile(c, F.lit(0.5)).alias("median"))
    return (g.crossJoin(F.broadcast(total))
            .select(F.lit(by).alias("by"), "grp", "rows", (F.col("rows") / F.col("__n")).alias("share"),
                    "mean", "std", "min", "max", "median"))


def expand_lexicon(fixes: DataFrame, positive_roots: list[str] | None = None,
                   negative_roots: list[str] | None = None) -> DataFrame:
    """Roots plus misspellings whose lower-cased correction contains a root of that polarity."""
    spark = fixes.sparkSession
    pos = positive_roots if positive_roots is not None else POSITIVE_KEYWORDS
    neg = negative_roots if negative_roots is not None else NEGATIVE_KEYWORDS
    roots = spark.createDataFrame([("positive", r) for r in pos] + [("negative", r) for r in neg],
                                  "polarity string, root string")
    fx = fixes.filter(F.col("correction").isNotNull()).select("token", F.lower("correction").alias("lc"))
    # The root table is a fixed lexicon (tens of rows), so broadcasting it is bounded.
    added = (fx.join(F.broadcast(roots), F.instr(fx.lc, roots.root) > 0)
             .select("polarity", F.col("token").alias("keyword"), F.lit(True).alias("from_fixes")))
    base = roots.select("polarity", F.col("root").alias("keyword"), F.lit(False).alias("from_fixes"))
    return (base.unionByName(added).groupBy("polarity", "keyword")
            .agg(F.min("from_fixes").alias("from_fixes")))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation of a text column, in Arrow batches."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


_PUNCT_EDGES = r"^[\p{P}\p{Punct}]+|[\p{P}\p{Punct}]+$"


def review_tokens(reviews: DataFrame, text_col: str = "comment") -> DataFrame:
    """Add ``tokens``: lower-cased NFC text split on white space, edge punctuation stripped."""
    ship_package(reviews.sparkSession)
    low = F.lower(nfc(F.col(text_col)))
    toks = F.split(trim_ws(low), r"\s+")
    toks = F.when(is_blank(F.col(text_col)), F.array().cast("array<string>")).otherwise(toks)
    return reviews.withColumn("tokens", F.transform(toks, lambda t: F.regexp_replace(t, _PUNCT_EDGES, "")))


def vocabulary(reviews: DataFrame, whitelist: list[str] | None = None,
               review_threshold: int = 10) -> DataFrame:
    """Token uses over all comments, minus whitelisted and non-word tokens."""
    wl = whitelist if whitelist is not None else POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS
    tok = F.col("token")
    keep = ((tok != "") & ~tok.isin(wl) & ~F.instr(tok, "_").cast("boolean")
            & ~tok.rlike(r"^[0-9]+$") & ~tok.rlike(r"(.)\1\1")
            & (F.length(tok) >= 2) & (F.length(tok) <= 30))
    return (review_tokens(reviews.select("comment")).select(F.explode("tokens").alias("token"))
            .filter(keep).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
            .withColumn("needs_review", F.col("uses") > review_threshold))


def mine_split_words(reviews: DataFrame, min_count: int = 5, short: int = 2) -> DataFrame:
    """Frequent adjacent (word, short fragment) pairs of letters-only tokens."""
    t = review_tokens(reviews.select("comment")).select("tokens")
    n = F.size("tokens")
    pairs = F.when(n >= 2, F.zip_with(F.slice("tokens", 1, n - 1), F.slice("tokens", 2, n - 1),
                                      lambda a, b: F.struct(a.alias("first"), b.alias("second"))))
    letters = r"^\p{L}+$"
    p = t.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    cond = ((F.col("first").rlike(letters)) & (F.col("second").rlike(letters))
            & ((F.length("first") <= short) | (F.length("second") <= short)))
    return (p.filter(cond).groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") >= min_count)
            .select("first", "second", F.concat("first", "second").alias("joined"), "count"))


def split_word_fixes(reviews: DataFrame, min_count: int = 5, short: int = 2) -> DataFrame:
    """The mined pairs that are one word cut in two: written as one word, they are more frequent.

    Without this most pairs would be two short words that merely often follow each other.
    """
    words = review_tokens(reviews.select("comment")).select(F.explode("tokens").alias("joined"))
    uses = words.groupBy("joined").agg(F.count(F.lit(1)).alias("uses"))
    return mine_split_words(reviews, min_count, short).join(uses, "joined").filter(F.col("uses") > F.col("count"))


def rejoin_split_words(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Write each (first, second) of ``pairs`` as one word wherever the two tokens stand side by side.

    Comments are read from left to right and a token is joined once at most: of "a b c" with the
    pairs (a, b) and (b, c), "ab c" is made. Amounts such as "7 k" are no pair of letters and stay.
    Adds ``corrected_comment`` (lower-cased, single spaces; null stays null) and ``rejoined``.
    """
    tokens = F.when(is_blank(F.col("comment")), F.array().cast("array<string>")).otherwise(
        F.split(trim_ws(F.lower(F.col("comment"))), r"\s+"))
    # Stored, as the ids must be the same in both branches below.
    rows = materialize(reviews.withColumn("__t", tokens).withColumn("__row", F.monotonically_increasing_id()))
    n = F.size("__t")
    found = (rows.filter(n > 1).select("__row", "__t", F.explode(F.sequence(F.lit(1), n - 1)).alias("at"))
             .select("__row", "at", F.col("__t")[F.col("at") - 1].alias("first"), F.col("__t")[F.col("at")].alias("second"))
             .join(pairs.select("first", "second").distinct(), ["first", "second"], "left_semi")
             .groupBy("__row").agg(F.sort_array(F.collect_list("at")).alias("__at")))
    chosen = F.aggregate("__at", F.array().cast("array<int>"), lambda done, at: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)) == at - 1), done).otherwise(F.array_append(done, at)))
    out = rows.join(found, "__row", "left").withColumn("__at", F.coalesce(chosen, F.array().cast("array<int>")))
    joined = F.transform("__t", lambda t, i: F.when(F.array_contains("__at", i + 1), F.concat(t, F.get("__t", i + 1)))
                         .when(~F.array_contains("__at", i), t))
    return out.withColumn("corrected_comment", F.when(F.col("comment").isNotNull(), F.array_join(joined, " "))).withColumn(
        "rejoined", F.size("__at")).drop("__row", "__t", "__at")


def correction_dictionary(fixes: DataFrame) -> DataFrame:
    """One correction per token: the smallest non-null correction, null only if all are null."""
    return fixes.groupBy("token").agg(F.min("correction").alias("correction"))


# A dictionary up to this many entries is sent whole to every executor.
MAX_MAP_DICTIONARY = 200_000


def look_up(tokens: Column, dictionary: DataFrame) -> Column:
    """The correction of each token of an array: null if it is not in the dictionary, NUL if it has none there.

    Spark reads a map value from its start for every key, and copies it into every row it is joined
    to, so with one the time per review would grow with the dictionary. A hash table's does not.
    """
    spark = dictionary.sparkSession
    ship_package(spark)
    known = spark.sparkContext.broadcast(
        {token: "\u0000" if fix is None else fix for token, fix in dictionary.select("token", "correction").collect()})

    @pandas_udf("array<string>")
    def found(batch: pd.Series) -> pd.Series:
        return batch.map(lambda tokens: [known.value.get(t) for t in tokens])

    return found(tokens)


def apply_corrections(reviews: DataFrame, fixes: DataFrame,
                      max_map_entries: int = MAX_MAP_DICTIONARY) -> DataFrame:
    """Rewrite each lower-cased comment token by token with the dictionary.

    Tokens mapped to null are dropped; amounts such as ``7k`` or ``150ml`` are
    never replaced. The dictionary is counted first: when it is within
    ``max_map_entries`` it is shipped as one hash table; otherwise the tokens
    are exploded and joined to it by key, and reassembled in order.
    """
    d = correction_dictionary(fixes)
    n_entries = d.count()
    toks = F.split(trim_ws(F.lower(F.col("comment"))), r"\s+")
    toks = F.when(is_blank(F.col("comment")), F.array().cast("array<string>")).otherwise(toks)
    amount = r"^[0-9]+\p{L}+$"
    if n_entries <= max_map_entries:
        df = reviews.withColumn("__t", toks).withColumn("__f", look_up(F.col("__t"), d))
        df = df.withColumn("__l", F.zip_with("__t", "__f", lambda t, fix: F.struct(
            t.alias("tok"), F.when(~t.rlike(amount), fix).alias("fix"))))
        new_tokens = F.transform(F.filter("__l", lambda x: F.coalesce(x["fix"], F.lit("")) != "\u0000"),
                                 lambda x: F.coalesce(x["fix"], x["tok"]))
        replaced = F.size(F.filter("__l", lambda x: x["fix"].isNotNull() & (x["fix"] != "\u0000")))
        dropped = F.size(F.filter("__l", lambda x: x["fix"] == "\u0000"))
        out = df.select("user_id", "product_id", "cmt_date",
                        F.when(F.col("comment").isNull(), F.lit(None).cast("string"))
                        .otherwise(F.array_join(new_tokens, " ")).alias("corrected_comment"),
                        replaced.cast("int").alias("replaced"), dropped.cast("int").alias("dropped"))
        return out
    rid = reviews.withColumn("__rid", F.monotonically_increasing_id()).checkpoint()
    ex = rid.select("__rid", F.posexplode(toks).alias("pos", "tok"))
    known = ex.join(d.select(F.col("token").alias("tok"), "correction", F.lit(True).alias("__known")),
                    "tok", "left")
    fixed = known.select(
        "__rid", "pos", "tok",
        F.when(F.col("__known").isNull() | F.col("tok").rlike(amount), F.lit("keep"))
        .when(F.col("correction").isNull(), F.lit("drop")).otherwise(F.lit("fix")).alias("act"),
        "correction")
    agg = fixed.groupBy("__rid").agg(
        F.array_sort(F.collect_list(F.when(F.col("act") != "drop", F.struct(
            "pos", F.when(F.col("act") == "fix", F.col("correction")).otherwise(F.col("tok")).alias("w")))))
        .alias("ws"),
        F.count_if(F.col("act") == "fix").cast("int").alias("replaced"),
        F.count_if(F.col("act") == "drop").cast("int").alias("dropped"))
    out = rid.join(agg, "__rid", "left")
    return out.select("user_id", "product_id", "cmt_date",
                      F.when(F.col("comment").isNull(), F.lit(None).cast("string"))
                      .otherwise(F.array_join(F.transform(F.coalesce("ws", F.array()), lambda x: x["w"]), " "))
                      .alias("corrected_comment"),
                      F.coalesce("replaced", F.lit(0)).alias("replaced"),
                      F.coalesce("dropped", F.lit(0)).alias("dropped"))


# ---------------------------------------------------------------------------
# Model-based sentiment: a caller-supplied scorer run in Arrow batches.

Scorer = Callable[[list[str]], np.ndarray]


def lexicon_scorer(positive: list[str] | None = None,
                   negative: list[str] | None = None) -> Scorer:
    """An offline stand-in three-class scorer (negative, neutral, positive).

    It turns keyword counts into logits and a softmax. It exists so the job can
    run without model files; a real deployment passes a pretrained model's scorer.
    """
    pos = [k.lower() for k in (positive or POSITIVE_KEYWORDS)]
    neg = [k.lower() for k in (negative or NEGATIVE_KEYWORDS)]

    def score(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, t in enumerate(texts):
            low = t.lower()
            p = sum(1 for k in pos if k in low)
            n = sum(1 for k in neg if k in low)
            logits = np.array([1.2 * n, 0.5, 1.2 * p])
            e = np.exp(logits - logits.max())
            out[i] = e / e.sum()
        return out

    return score


def model_sentiment(reviews: DataFrame, scorer_factory: Callable[[], Scorer] | None = None,
                    batch_size: int = 64, text_col: str = "comment") -> DataFrame:
    """Positive-class probability of a three-class model as ``base_score``.

    The scorer is built once per task (``scorer_factory``) and fed batches of
    ``batch_size`` texts; blank text, or a batch that fails, scores 0.5.
    """
    ship_package(reviews.sparkSession)
    factory = scorer_factory or lexicon_scorer
    keys = [c for c in ("user_id", "product_id", "cmt_date") if c in reviews.columns]
    src = reviews.select(*keys, F.col(text_col).alias("__text"))
    out_schema = src.drop("__text").schema.add("base_score", "double")

    def run(batches):
        scorer = factory()
        for pdf in batches:
            texts = pdf["__text"].fillna("").astype(str).str.strip().tolist()
            scores = np.full(len(texts), 0.5)
            for start in range(0, len(texts), batch_size):
                idx = [i for i in range(start, min(start + batch_size, len(texts))) if texts[i]]
                if not idx:
                    continue
                try:
                    probs = np.asarray(scorer([texts[i] for i in idx]), dtype=float)
                    scores[idx] = probs[:, 2]
                except Exception:
                    scores[idx] = 0.5
            res = pdf.drop(columns=["__text"])
            res["base_score"] = scores
            yield res

    return src.mapInPandas(run, schema=out_schema)


def text_hash(col: Column) -> Column:
    """Hash of a comment, so a cached score is reused only for the same text."""
    return F.sha2(F.coalesce(col, F.lit("\u0000")), 256)


def reuse_scores(reviews: DataFrame, cache: DataFrame,
                 lexicon: list[str] | None = None) -> DataFrame:
    """Reuse cached base scores; recompute rows whose cache entry is missing, stale or 0.5."""
    r = reviews.withColumn("__h", text_hash(F.col("comment")))
    c = cache.select("user_id", "product_id", F.col("text_hash").alias("__ch"),
                     F.col("base_score").alias("__cs"))
    j = r.join(c, ["user_id", "product_id"], "left")
    hit = (F.col("__ch") == F.col("__h")) & F.col("__cs").isNotNull() & (F.col("__cs") != 0.5)
    j = j.withColumn("rescored", ~F.coalesce(hit, F.lit(False)))
    # Only the missing rows pay for scoring; the expression is evaluated under the branch.
    fresh = keyword_sentiment(j, lexicon)
    return fresh.select("user_id", "product_id",
                        F.when(F.col("rescored"), F.col("sentiment_score")).otherwise(F.col("__cs"))
                        .alias("base_score"), "rescored")
