"""Quality rules from public tokenisers: text that a vocabulary fits badly is rejected.

Wide bands per script hold for any text. Narrow ones per language are learnt from documents
that people labelled as good, since how well a vocabulary fits differs between languages.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, read_documents
from petalrec.session import materialize, ship_package, work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

# Accepted range per script: characters per token, highest byte-fallback share, and
# lowest token entropy as a share of what a text of that many tokens could reach.
BANDS = {
    "latin": (1.2, 12.0, 0.10, 0.45),
    "cyrillic": (1.0, 12.0, 0.10, 0.45),
    "other": (0.3, 12.0, 0.60, 0.40),
}
# What the bands of a language limit, in both vocabularies.
MEASURES = ("chars_per_token", "collision_entropy", "ranks_chars_per_token", "ranks_collision_entropy")
# The fewest labelled documents of a language that set its bands.
LEAST_SAMPLE = 30
# A band spans the middle 98 % of a measure, and on either side this share of that width.
MARGIN = 0.5
# Split pattern of the byte-level vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Code points of the two named scripts' letters, and where other scripts' letters begin.
LATIN = ((0x41, 0x250), (0x1E00, 0x1F00))
CYRILLIC = ((0x400, 0x530),)
OTHER = ((0x250, 0x400), (0x530, 0x1E00), (0x1F00, 0x2000), (0x2C00, 0xFB00))


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=2)
def _ranks(path: str):
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def script_of(text: str) -> str:
    """The script of at least half of the letters, by counts over the whole text."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    latin, cyrillic, other = (sum(int(((points >= a) & (points < b)).sum()) for a, b in ranges)
                              for ranges in (LATIN, CYRILLIC, OTHER))
    letters = latin + cyrillic + other
    if 2 * latin >= letters:
        return "latin"
    return "cyrillic" if 2 * cyrillic >= letters else "other"


def repeated_words(words: list[str]) -> int:
    """Words that lie in a 3-word window found at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[str, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    _, pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)
    _, index, counts = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True,
                                 return_counts=True)
    hit = counts[index] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(hit)] |= hit
    return int(covered.sum())


def collision_entropy(counts: np.ndarray) -> float | None:
    """Bits that say how rarely two tokens of a text are equal; hardly depends on its length."""
    n = int(counts.sum())
    if n < 2:
        return None
    # One equal pair is assumed, so that a text without any has a finite value.
    return math.log2(n * (n - 1) / max(int((counts * (counts - 1)).sum()), 2))


def measure(text: str, vocabulary: str) -> tuple[float | None, float, float, float | None]:
    """Characters per token, byte-fallback share, relative token entropy and collision entropy."""
    model, is_byte = _vocabulary(vocabulary)
    ids = np.array(model.encode(text, num_threads=1), dtype=np.int64)
    if not len(ids):
        return None, 0.0, 0.0, None
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    share = counts / len(ids)
    entropy = float(-(share * np.log2(share)).sum())
    # A text cannot show more than its length allows, nor natural text more than about 10 bits.
    reach = min(math.log2(len(ids)), 10.0) or 1.0
    return len(text) / len(ids), float(is_byte[ids].mean()), entropy / reach, collision_entropy(counts)


def measure_ranks(text: str, ranks: str) -> tuple[float | None, float | None]:
    """Characters per token and collision entropy in a byte-level vocabulary."""
    ids = np.array(_ranks(ranks).encode_ordinary(text), dtype=np.int64)
    return (len(text) / len(ids), collision_entropy(np.bincount(ids))) if len(ids) else (None, None)


def judge(text: str | None, lang: str | None, vocabulary: str, ranks: str | None, bands: dict = BANDS) -> tuple:
    """The columns of ``score_quality`` after doc_id, for one text and without the bands of its language."""
    text = text or ""
    words = WORD.findall(text)
    n, repeats = len(words), repeated_words(words)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    failed = n < 50 or 100 * repeats > 50 * n
    per_token, fallback, entropy, collisions = measure(text, vocabulary)
    in_ranks = measure_ranks(text, ranks) if ranks else (None, None)
    script = script_of(text)
    low, high, most_bytes, least_entropy = bands[script]
    fits = (per_token is not None and low <= per_token <= high
            and fallback <= most_bytes and entropy >= least_entropy)
    return (n, sum(map(len, words)), len(SYMBOL.findall(text)), dup_lines, repeats, failed, not failed and fits,
            lang, script, per_token, fallback, entropy, collisions, *in_ranks)


def lang_of(docs: DataFrame) -> Column:
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")


def in_bands(languages: dict[str, list[tuple[float, float]]]) -> Column:
    """Whether MEASURES lie in the bands of the row's lang; true without a value or without bands."""
    fits = F.lit(True)
    for lang, ranges in languages.items():
        for name, (low, high) in zip(MEASURES, ranges):
            fits &= ~F.col("lang").eqNullSafe(lang) | F.coalesce(F.col(name).between(low, high), F.lit(True))
    return fits


def score_quality(docs: DataFrame, vocabulary: str, ranks: str | None = None,
                  languages: dict[str, list[tuple[float, float]]] | None = None, bands: dict = BANDS) -> DataFrame:
    """Word counts, tokeniser measures and the verdict for every document.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback and ``ranks``
    that of a byte-level vocabulary, both on every executor; without the second its
    measures are null. ``languages`` has the bands of ``learn_bands``; a text whose
    ``lang`` is not among them is held to those of its script alone. A null or empty text
    has zero counts and is rejected, as is any text under 50 words or with more than half
    of its words in repeated 3-word windows. Repeated rows each get a row.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(None if pd.isna(doc_id) else int(doc_id), *judge(text, lang, vocabulary, ranks, bands))
                    for doc_id, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"])]
            yield pd.DataFrame(rows, columns=[
                "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "lang", "script", "chars_per_token", "byte_share", "token_entropy", *MEASURES[1:]],
            ).astype({"doc_id": "Int64"} | dict.fromkeys(MEASURES, "float64"))

    scored = map_rows(docs.select("doc_id", "text", lang_of(docs)), score,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                      "n_repeat_words long, base_failed boolean, kept boolean, lang string, script string, "
                      "chars_per_token double, byte_share double, token_entropy double, "
                      "collision_entropy double, ranks_chars_per_token double, ranks_collision_entropy double")
    return scored.withColumn("kept", F.col("kept") & in_bands(languages)) if languages else scored


def bands_of(scored: DataFrame, labels: DataFrame) -> dict[str, list[tuple[float, float]]]:
    """Accepted range of each of MEASURES by language, from all scored documents labelled as good.

    Those that the word rules reject do not count, and one row counts per doc_id. A language
    with fewer than LEAST_SAMPLE of them gets no bands.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    rows = (scored.join(good, "doc_id").groupBy("doc_id").agg(F.min(F.struct("lang", "base_failed", *MEASURES)).alias("row"))
            .select("row.*").filter("not base_failed and lang is not null"))
    # Rounded, so that a language has a bounded number of distinct values to count.
    limits = [F.percentile(F.round(name, 4), F.array(F.lit(0.01), F.lit(0.99))).alias(name) for name in MEASURES]
    learnt = {}
    for row in rows.groupBy("lang").agg(F.count("*").alias("n"), *limits).filter(F.col("n") >= LEAST_SAMPLE).collect():
        learnt[row["lang"]] = [(low - MARGIN * (high - low), high + MARGIN * (high - low))
                               for low, high in (row[name] or (-math.inf, math.inf) for name in MEASURES)]
    return learnt


def learn_bands(docs: DataFrame, labels: DataFrame, vocabulary: str, ranks: str) -> dict[str, list[tuple[float, float]]]:
    """``bands_of`` for documents that are not scored yet."""
    return bands_of(score_quality(docs.join(labels, "doc_id", "left_semi"), vocabulary, ranks), labels)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score_quality`` with both default vocabularies and the bands that the labels give."""
    scored = materialize(score_quality(docs, default_vocabulary(), default_ranks()))
    return scored.withColumn("kept", F.col("kept") & in_bands(bands_of(scored, labels)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, whole and unchanged.

    Each row is judged where it stands, so null and repeated ids do no harm. Rows are stored
    with what was measured, so that no text is encoded twice.
    """
    vocabulary, ranks = default_vocabulary(), default_ranks()
    ship_package(docs.sparkSession)

    @F.pandas_udf("base_failed boolean, kept boolean, " + ", ".join(f"{name} double" for name in MEASURES))
    def judged(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [judge(text, lang, vocabulary, ranks) for text, lang in zip(texts, langs)]
        return pd.DataFrame([(*r[5:7], r[9], *r[12:]) for r in rows], columns=["base_failed", "kept", *MEASURES]).astype(
            {"base_failed": bool, "kept": bool} | dict.fromkeys(MEASURES, "float64"))

    path = f"{work_dir(docs.sparkSession, 'quality_rules')}/judged"
    docs.select(F.struct("*").alias("row"), lang_of(docs).alias("lang"), judged("text", lang_of(docs)).alias("judged")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path).select("row", "lang", "judged.*")
    languages = bands_of(rows.select("row.doc_id", "lang", "base_failed", *MEASURES), labels)
    return rows.filter(F.col("kept") & in_bands(languages)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the keep or reject decision for each document."""
    return judge_documents(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"))
