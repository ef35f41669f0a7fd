"""A text quality classifier: naive Bayes support vectors over word n-grams.

Each hashed n-gram that a text holds is scaled by the log of how much more common it is in
good than in bad texts. A linear model with hinge loss is then fitted on the scaled
indicators by dual coordinate descent, block by block, and its margin is turned into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, read_documents
from petalrec.session import materialize, ship_package, work_dir

# Words, and marks one by one, so that a text is also known by how it uses marks.
TOKEN = re.compile(r"\w+|[^\w\s]")
BUCKETS = 1 << 18
# Labelled texts that one task fits a linear model on.
BLOCK = 10_000
# Added to every count, penalty on errors, passes over a block.
SMOOTHING, COST, PASSES = 1.0, 1.0, 20
# Of a block, one text in FOLD is left out of the fit and sets the probabilities.
FOLD = 5
_MIX = 0x9E3779B97F4A7C15


@dataclass
class Model:
    """Weight of every bucket in the log odds of a good text, and their offset."""
    weights: np.ndarray
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = float(self.weights[features].sum()) / max(len(features), 1) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(margin + self.offset, -50, 50))))


def features_of(text: str | None, codes: dict[str, int]) -> np.ndarray:
    """Buckets of the distinct words and word pairs of a whole text; ``codes`` remembers words."""
    words = TOKEN.findall((text or "").lower())
    if not words:
        return np.empty(0, dtype=np.int64)
    if len(codes) > 500_000:
        codes.clear()
    for word in set(words).difference(codes):
        codes[word] = (zlib.crc32(word.encode("utf-8", "replace")) + 1) * _MIX & 0xFFFFFFFFFFFFFFFF
    code = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    # Words that only repeat the one or two before them are all read as the same sign, so that
    # repetition counts whatever is repeated.
    once, twice = code[1:] == code[:-1], (code[3:] == code[1:-2]) & (code[2:-1] == code[:-3])
    code[1:][once] = 1
    code[3:][twice] = 1
    pairs = (code[:-1] ^ code[1:] >> np.uint64(7)) * np.uint64(_MIX)
    hit = np.zeros(BUCKETS, dtype=bool)
    hit[np.concatenate([code, pairs]) >> np.uint64(46)] = True
    return np.flatnonzero(hit)


def pack(features: np.ndarray) -> bytes:
    """Sorted buckets as the gaps between them: the upper bytes are mostly alike and compressed, the lowest are not."""
    gaps = np.diff(features, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    return zlib.compress(gaps[:, 1:3].T.tobytes(), 1) + gaps[:, 0].tobytes()


def unpack(data: bytes) -> np.ndarray:
    reader = zlib.decompressobj()
    upper = np.frombuffer(reader.decompress(data), dtype=np.uint8).reshape(2, -1).astype(np.int64)
    return np.cumsum(np.frombuffer(reader.unused_data, dtype=np.uint8) + (upper[0] << 8) + (upper[1] << 16))


def packed_features(text: str) -> Column:
    """The packed buckets of a text column."""
    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes: dict[str, int] = {}
        for texts in batches:
            yield pd.Series([pack(features_of(t, codes)) for t in texts], dtype=object)

    return run(text)


def count_ratios(labelled: DataFrame) -> np.ndarray:
    """Log of each bucket's share among good texts over its share among bad ones.

    Every task adds up its texts; what reaches the driver is one row per bucket at most.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for label, features in zip(batch["label"], batch["features"]):
                counts[label, unpack(features)] += 1
        some = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": some, "bad": counts[0, some], "good": counts[1, some]})

    rows = (map_rows(labelled.select("label", "features"), run, "bucket int, bad long, good long")
            .groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    counts = np.full((2, BUCKETS), SMOOTHING)
    counts[0, rows["bucket"]] += rows["bad"]
    counts[1, rows["bucket"]] += rows["good"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def descend_duals(features: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights that minimise half their square plus the cost of all hinge losses.

    Each text has one dual variable between 0 and its cost. They are taken in a new order in
    every pass, and each is set to its best value while the others stay.
    """
    rng = np.random.default_rng(20240229)
    values = [ratios[f] / max(len(f), 1) ** 0.5 for f in features]
    squares = np.array([v @ v for v in values])
    weights, duals = np.zeros(len(ratios)), np.zeros(len(signs))
    for _ in range(PASSES):
        moved = 0.0
        for i in rng.permutation(len(signs)):
            if squares[i] == 0:
                continue
            slope = signs[i] * (weights[features[i]] @ values[i]) - 1
            dual = min(max(duals[i] - slope / squares[i], 0.0), costs[i])
            if dual != duals[i]:
                weights[features[i]] += (dual - duals[i]) * signs[i] * values[i]
                moved = max(moved, abs(dual - duals[i]))
                duals[i] = dual
        if moved < 1e-3:
            break
    return weights


def fit_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through margins and labels, by Newton steps."""
    # Targets short of 0 and 1 keep the curve finite when the classes are fully apart.
    n = good.sum(), (~good).sum()
    target = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x = np.column_stack([margins, np.ones_like(margins)])
    line = np.array([0.0, np.log((n[0] + 1) / (n[1] + 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (target - p) - 1e-6 * line)
        # Long steps overshoot on a flat part of the curve.
        line += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit_block(features: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of every bucket in the log odds of a good text, and their offset, from one block of texts.

    Both classes weigh the same. Without texts of both classes only the offset says how many are good.
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return np.zeros(BUCKETS), float(np.log(share / (1 - share)))
    fit = np.arange(len(good)) % FOLD != 0
    if len(set(good[fit])) < 2 or len(set(good[~fit])) < 2:
        fit = np.ones(len(good), dtype=bool)
    costs = np.where(good, COST * fit.sum() / (2 * max(good[fit].sum(), 1)), COST * fit.sum() / (2 * max((~good[fit]).sum(), 1)))
    chosen = np.flatnonzero(fit)
    weights = ratios * descend_duals([features[i] for i in chosen], np.where(good, 1.0, -1.0)[chosen], ratios, costs[chosen])
    apart = np.flatnonzero(~fit) if not fit.all() else chosen
    margins = np.array([weights[features[i]].sum() / max(len(features[i]), 1) ** 0.5 for i in apart])
    slope, offset = fit_line(margins, good[apart])
    return slope * weights, offset


def fit_rows(rows: DataFrame) -> Model:
    """The model of all rows of key, label (0 or 1) and packed features.

    Rows are dealt by a hash into blocks of about BLOCK, each block is fitted in a task, and the
    log odds that the blocks give are averaged. What reaches the driver is one row per bucket.
    """
    blocks = max(1, round(rows.count() / BLOCK))
    ratios = rows.sparkSession.sparkContext.broadcast(count_ratios(rows))

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["place", "label"])
        weights, offset = fit_block([unpack(f) for f in block["features"]], block["label"].to_numpy() == 1, ratios.value)
        some = np.flatnonzero(weights)
        # The offset takes the place after the last bucket.
        return pd.DataFrame({"bucket": np.append(some, BUCKETS), "weight": np.append(weights[some], offset)})

    place = F.xxhash64("key", "features")
    fitted = (rows.select("label", "features", place.alias("place"), F.pmod(place, F.lit(blocks)).alias("block"))
              .groupBy("block").applyInPandas(fit, "bucket int, weight double")
              .groupBy("bucket").agg((F.sum("weight") / blocks).alias("weight")).toPandas())
    weights = np.zeros(BUCKETS + 1)
    weights[fitted["bucket"]] = fitted["weight"]
    return Model(weights[:-1].astype(np.float32), float(weights[-1]))


def train(labelled: DataFrame) -> Model:
    """Fit the model on all rows of key, label (0 or 1) and text; without rows every text gets one half."""
    ship_package(labelled.sparkSession)
    return fit_rows(materialize(labelled.select("key", "label", packed_features("text").alias("features"))))


def score_features(rows: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of rows of doc_id and packed features."""
    # One weight per bucket: a megabyte, whatever the corpus.
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "score": [shared.value.score(unpack(f)) for f in batch["features"]]})

    return map_rows(rows.select("doc_id", "features"), run, "doc_id long, score double")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of every row; an empty text has its own constant score."""
    ship_package(docs.sparkSession)
    return score_features(docs.select("doc_id", packed_features("text").alias("features")), model)


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are kept for testing; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of each document, learnt from the labelled documents that are not held out.

    Labels that are null, or that differ for one document, are not used. Repeated rows each
    get a row, null and empty texts a score too.
    """
    ship_package(spark)
    folder = work_dir(spark, "quality_model")
    # Texts are read once; their packed features take about half the room.
    read_documents(spark, data_dir).select("doc_id", packed_features("text").alias("features")).write.parquet(f"{folder}/features")
    docs = spark.read.parquet(f"{folder}/features")
    labels = (read_documents(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).filter("label = other"))
    # Labels grow with the documents, so they are not broadcast.
    (docs.filter(~held_out(F.col("doc_id"))).join(labels.hint("merge"), "doc_id")
     .select(F.col("doc_id").alias("key"), F.col("label").cast("int").alias("label"), "features").write.parquet(f"{folder}/labelled"))
    return score_features(docs, fit_rows(spark.read.parquet(f"{folder}/labelled"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
