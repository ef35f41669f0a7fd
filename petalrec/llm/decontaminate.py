"""Benchmark decontamination with spaced seeds, in DataFrame functions only.

A seed hashes some words of a window and ignores the others, so a passage still meets its
source after words were exchanged. Seeds that a document shares with a benchmark item
give an alignment of the two; the words around it are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import let, lower_ascii, read_documents
from petalrec.session import materialize

# 1 marks the words of a window that a seed reads.
MASKS = ("11101011", "110010111")
# Items too short for a mask are found by one seed over all their words, so only as exact copies.
# With fewer words than this an equal passage is chance, not a copy.
LEAST_WORDS = 4
# An overlap is a stretch of WINDOW aligned words (the whole item if that is shorter) with
# at least SHARE of them equal.
WINDOW, SHARE = 15, 0.75
# Seeds of a benchmark up to this many rows (24 bytes each) are broadcast; more are joined by hash.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (letters and digits) of a text."""
    words = F.filter(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(words: Column, masks=MASKS) -> Column:
    """All seeds of a word array as (seed, at); the masks are told apart."""
    def of(mask: str, number: int) -> Column:
        read = [i for i, bit in enumerate(mask) if bit == "1"]
        return let(words, lambda w: F.when(F.size(w) >= len(mask), F.transform(
            F.sequence(F.lit(0), F.size(w) - len(mask)),
            lambda i: F.struct(F.xxhash64(F.lit(number), *[w[i + k] for k in read]).alias("seed"), i.alias("at")))))
    return F.flatten(F.filter(F.array(*[of(m, int(m, 2) if m not in MASKS else MASKS.index(m)) for m in masks]),
                              lambda a: a.isNotNull()))


def overlap(doc: Column, item: Column, shift: Column) -> Column:
    """Most equal words in any window of the item laid over the document at ``shift``."""
    same = F.transform(item, lambda w, i: F.when((i + shift >= 0) & (i + shift < F.size(doc)),
                                                 (F.get(doc, i + shift) == w).cast("int")).otherwise(0))
    return let(same, lambda s: F.array_max(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(s) - WINDOW, F.lit(0))),
        lambda i: F.aggregate(F.slice(s, i + 1, WINDOW), F.lit(0), lambda a, b: a + b))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per pair.

    Columns: doc_id, item_id (the smallest among equal items), n_same (equal words in the
    best window) and at (the document's word where the item would start). Null or empty
    texts and items under LEAST_WORDS words overlap with nothing; repeated rows count once.
    """
    items = materialize(benchmark.select("item_id", word_hashes(F.col("text")).alias("item"))
                        .groupBy("item").agg(F.min("item_id").alias("item_id")))
    item_seeds = items.select("item_id", F.inline(seeds(F.col("item")))).withColumnRenamed("at", "item_at")
    # The lengths of short items, a handful of numbers; documents get such seeds only for these.
    size = F.size("item")
    short = sorted(r["n"] for r in items.filter((size >= LEAST_WORDS) & (size < min(map(len, MASKS)))).select(
        size.alias("n")).distinct().collect())
    for n in short:
        item_seeds = item_seeds.unionByName(items.filter(size == n).select(
            "item_id", F.inline(seeds(F.col("item"), ["1" * n]))).withColumnRenamed("at", "item_at"))
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    hits = materialize(words.select("doc_id", F.inline(seeds(F.col("words"), [*MASKS, *("1" * n for n in short)]))).join(item_seeds, "seed")
                       .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    need = F.ceil(F.least(F.size("item"), F.lit(WINDOW)) * SHARE)
    return (hits.join(items, "item_id").join(words, "doc_id")
            .withColumn("n_same", overlap(F.col("words"), F.col("item"), F.col("shift")))
            .filter(F.col("n_same") >= need)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_same", "shift")).alias("best"))
            .select("doc_id", "item_id", F.col("best.n_same").cast("long").alias("n_same"),
                    F.col("best.shift").cast("long").alias("at")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat which benchmark items."""
    return find_overlaps(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
