"""Catalogue enrichment, product text, tags, and product vector operators."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalrec.functions.hashing import uniform
from petalrec.functions.parse import is_blank, trim_ws
from petalrec.functions.vectors import norm, unit
from petalrec.session import ship_package

CURRENT_VERSION = "enc-2024-11"
PREVIOUS_VERSION = "enc-2024-06"

# Free-text skin type → standard tag: substrings of the lower-cased text, in this order.
SKIN_TAG_MAP = [
    ("dầu", "oily"), ("oily", "oily"),
    ("khô", "dry"), ("dry", "dry"),
    ("hỗn hợp", "combination"), ("combination", "combination"),
    ("nhạy cảm", "sensitive"), ("sensitive", "sensitive"),
    ("thường", "normal"), ("normal", "normal"),
    ("mọi loại", "all_types"), ("all", "all_types"),
]

# Labels of the six fields of a product's text, and the placeholder for a blank field.
TEXT_FIELDS = [("Tên: ", "product_name"), ("Thương hiệu: ", "brand"), ("Loại: ", "type"),
               ("Thành phần: ", "ingredient"), ("Công dụng: ", "feature"),
               ("Mô tả: ", "processed_description")]
TEXT_SEPARATOR = " [SEP] "
UNKNOWN_TEXT = "không rõ"


def normalize_name(c: Column) -> Column:
    """Lower-case, collapse white-space runs to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def enrich_catalog(products: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join the attribute sheet to the catalogue and fill blanks.

    Attribute rows are first reduced to one per normalised name (lowest
    product_id, nulls last). If any attribute id matches a catalogue id the join
    is on product_id, else on the normalised name. The join must not multiply
    catalogue rows; the job fails if it does.
    """
    a = attributes.withColumn("__name", normalize_name(F.col("product_name")))
    best = F.min(F.struct(F.col("product_id").isNull().alias("__nullid"), "product_id",
                          "brand", "ingredient", "feature", "skin_type")).alias("b")
    per_name = a.groupBy("__name").agg(best).select(
        "__name", F.col("b.product_id").alias("a_id"), F.col("b.brand").alias("a_brand"),
        F.col("b.ingredient").alias("ingredient"), F.col("b.feature").alias("feature"),
        F.col("b.skin_type").alias("skin_type"))
    p = products.withColumn("__name", normalize_name(F.col("product_name")))
    overlap = per_name.join(p.select(F.col("product_id").alias("a_id")), "a_id", "left_semi").limit(1).count() > 0
    if overlap:
        per_id = (per_name.filter(F.col("a_id").isNotNull())
                  .groupBy("a_id").agg(F.min(F.struct("__name", "a_brand", "ingredient", "feature",
                                                      "skin_type")).alias("b"))
                  .select(F.col("a_id").alias("product_id"), "b.a_brand", "b.ingredient", "b.feature",
                          "b.skin_type"))
        joined = p.join(per_id, "product_id", "left")
    else:
        joined = p.join(per_name.drop("a_id"), "__name", "left")
    brand = (F.when(~is_blank(F.col("brand")), F.col("brand"))
             .when(~is_blank(F.col("a_brand")), F.col("a_brand")).otherwise(F.lit("no_brand")))

    def blank_to_empty(c: str) -> Column:
        return F.when(is_blank(F.col(c)), F.lit("")).otherwise(F.col(c))

    out = joined.select(
        "product_id", "product_name", brand.alias("brand"), "type", "price", "avg_star",
        "num_sold_time", blank_to_empty("ingredient").alias("ingredient"),
        blank_to_empty("feature").alias("feature"), blank_to_empty("skin_type").alias("skin_type"),
        F.log1p(F.coalesce(F.col("num_sold_time"), F.lit(0)).cast("double")).alias("popularity_score"),
        "processed_description")
    return out


def check_no_fanout(enriched: DataFrame, products: DataFrame) -> None:
    """Raise when the enrichment join produced more rows than the catalogue has."""
    n_out, n_in = enriched.count(), products.count()
    if n_out != n_in:
        raise ValueError(f"catalogue join changed the row count: {n_in} -> {n_out}")


def standardize_tags(df: DataFrame, col: str = "skin_type", out: str = "skin_tags",
                     mapping: list[tuple[str, str]] | None = None,
                     default: str = "all_types") -> DataFrame:
    """Sorted distinct tags from substring matches of the lower-cased text; none → [default]."""
    mp = mapping if mapping is not None else SKIN_TAG_MAP
    low = F.lower(F.coalesce(F.col(col), F.lit("")))
    hits = F.array_compact(F.array(*[F.when(F.instr(low, s) > 0, F.lit(t)) for s, t in mp]))
    tags = F.array_sort(F.array_distinct(hits))
    return df.withColumn(out, F.when(F.size(tags) == 0, F.array(F.lit(default))).otherwise(tags))


def compose_text(df: DataFrame, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Labelled fields joined by ' [SEP] '; a blank value becomes the placeholder."""
    fl = fields if fields is not None else TEXT_FIELDS
    parts = [F.concat(F.lit(label), F.when(is_blank(F.col(c)), F.lit(UNKNOWN_TEXT))
                      .otherwise(trim_ws(F.col(c)))) for label, c in fl]
    return df.withColumn("text", F.concat_ws(TEXT_SEPARATOR, *parts))


# ---------------------------------------------------------------------------
# Vectors

def vectors_of(vectors: DataFrame, version: str = CURRENT_VERSION) -> DataFrame:
    """One encoder version's vectors, repeated rows collapsed (they are copies)."""
    return (vectors.filter(F.col("model_version") == version)
            .dropDuplicates(["product_id"]).select("product_id", "embedding"))


def l2_normalize(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    """(product_id, unit, norm): unit length in double; zero vectors stay zero."""
    n = norm(F.col(vec))
    return vectors.select("product_id", unit(F.col(vec), n).alias("unit"), n.alias("norm"))


def user_profiles(history: DataFrame, units: DataFrame, strategy: str = "mean",
                  weight: str = "confidence_score") -> DataFrame:
    """Mean, confidence-weighted mean or element-wise max of a user's product vectors.

    Vectors are exploded by position and aggregated per (user, position), so a
    user's history is combined map-side; only ``dim`` values per user are
    reassembled. Products without a vector are skipped.
    """
    cols = ["user_id", "product_id"] + ([weight] if strategy == "weighted" else [])
    j = history.select(*cols).join(units.select("product_id", "unit"), "product_id")
    e = j.select("user_id", "product_id", *(cols[2:]), F.posexplode("unit").alias("pos", "v"))
    if strategy == "mean":
        agg = F.avg("v")
    elif strategy == "weighted":
        agg = F.sum(F.col("v") * F.col(weight)) / F.sum(weight)
    elif strategy == "max":
        agg = F.max("v")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    per_pos = e.groupBy("user_id", "pos").agg(agg.alias("v"), F.count(F.lit(1)).alias("__n"))
    prof = per_pos.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("__a"),
        F.max("__n").cast("int").alias("n_items"))
    return prof.select("user_id", F.lit(strategy).alias("strategy"),
                       F.transform("__a", lambda x: x["v"].cast("double")).alias("profile"), "n_items")


def vector_diagnostics(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    """Per-dimension spread and stability, plus a summary row (dim = −1) over row norms."""
    e = vectors.select(F.posexplode(vec).alias("dim", "x")).withColumn("x", F.col("x").cast("double"))
    stab = lambda m, s: F.when(m == 0, F.lit(0.0)).otherwise(1.0 / (1.0 + s / F.abs(m)))
    per_dim = (e.groupBy("dim").agg(F.min("x").alias("min"), F.max("x").alias("max"),
                                    F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
               .withColumn("stability", stab(F.col("mean"), F.col("std")))
               .withColumn("tiny_share", F.lit(None).cast("double")))
    norms = vectors.select(norm(F.col(vec)).alias("n"))
    tiny = e.agg((F.count_if(F.abs("x") < 1e-6) / F.count(F.lit(1))).alias("tiny_share"))
    summary = (norms.agg(F.min("n").alias("min"), F.max("n").alias("max"), F.avg("n").alias("mean"),
                         F.stddev_pop("n").alias("std"))
               .withColumn("stability", stab(F.col("mean"), F.col("std")))
               .crossJoin(tiny).withColumn("dim", F.lit(-1)))
    cols = ["dim", "min", "max", "mean", "std", "stability", "tiny_share"]
    return per_dim.select(F.col("dim").cast("int"), *cols[1:]).unionByName(
        summary.select(F.col("dim").cast("int"), *cols[1:]))


def _partial_gram(batches, vec_col: str, dim: int):
    g = np.zeros((dim, dim))
    s = np.zeros(dim)
    n = 0
    for pdf in batches:
        if pdf.empty:
            continue
        x = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[vec_col]])
        g += x.T @ x
        s += x.sum(axis=0)
        n += len(x)
    yield pd.DataFrame({"gram": [g.ravel().tolist()], "colsum": [s.tolist()], "n": [n]})


def project_vectors(vectors: DataFrame, dim: int = 16, method: str = "svd",
                    vec: str = "embedding") -> DataFrame:
    """Project vectors on their top ``dim`` right singular vectors (SVD) or principal axes (PCA).

    Each partition emits its partial Gram matrix XᵀX and column sums (d × d,
    independent of the row count); these are summed, the small d × d eigenproblem
    is solved on the driver, and the d × dim projection is applied per row.
    ``explained`` is the share of the (centred, for PCA) squared norm captured.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    d = len(vectors.select(vec).first()[0])
    schema = "gram array<double>, colsum array<double>, n long"
    parts = vectors.select(vec).mapInPandas(lambda it: _partial_gram(it, vec, d), schema).collect()
    g = sum(np.asarray(r["gram"]).reshape(d, d) for r in parts)
    s = sum(np.asarray(r["colsum"]) for r in parts)
    n = sum(r["n"] for r in parts)
    mean = s / max(n, 1)
    if method == "pca":
        g = g - n * np.outer(mean, mean)
    elif method != "svd":
        raise ValueError(f"unknown method {method!r}")
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    k = min(dim, d)
    total = float(np.clip(evals, 0, None).sum())
    explained = float(np.clip(evals[:k], 0, None).sum() / total) if total > 0 else 0.0
    basis = evecs[:, :k]
    center = mean if method == "pca" else np.zeros(d)
    comps = [F.lit(float(v)) for v in basis.ravel()]
    x = F.transform(vec, lambda v: v.cast("double"))
    xc = F.zip_with(x, F.array(*[F.lit(float(c)) for c in center]), lambda a, b: a - b)
    coords = F.array(*[
        F.aggregate(F.zip_with(xc, F.array(*[comps[i * k + j] for i in range(d)]), lambda a, b: a * b),
                    F.lit(0.0), lambda acc, y: acc + y)
        for j in range(k)])
    return vectors.select("product_id", coords.alias("coords"), F.lit(explained).alias("explained"))


def _normal(seed: int, *keys) -> Column:
    """Standard normal draw from two seeded uniforms (Box–Muller)."""
    u1 = F.greatest(uniform(seed, *keys, F.lit(1)), F.lit(1e-300))
    u2 = uniform(seed, *keys, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def align_vectors(catalog: DataFrame, vectors: DataFrame, min_coverage: float = 0.05,
                  noise_scale: float = 0.1, clip: float = 10.0, seed: int = 42,
                  vec: str = "embedding") -> DataFrame:
    """One vector per catalogue product; gaps filled from N(mean, 0.1·std) per dimension.

    Coverage below ``min_coverage`` raises. The per-dimension moments are one
    row per dimension, so the broadcast is bounded by the vector length.
    """
    ids = catalog.select("product_id").distinct()
    matched = ids.join(vectors.select("product_id", vec), "product_id")
    n_cat, n_match = ids.count(), matched.count()
    coverage = n_match / n_cat if n_cat else 0.0
    if coverage < min_coverage:
        raise ValueError(f"vector coverage {coverage:.4f} is below {min_coverage}")
    moments = (matched.select(F.posexplode(vec).alias("dim", "x"))
               .groupBy("dim").agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd")))
    mom = moments.agg(F.array_sort(F.collect_list(F.struct("dim", "mu", "sd"))).alias("m"))
    missing = ids.join(matched.select("product_id"), "product_id", "left_anti")
    filled = (missing.crossJoin(F.broadcast(mom))
              .select("product_id", F.transform("m", lambda s: F.least(F.greatest(
                  s["mu"] + noise_scale * s["sd"] * _normal(seed, F.col("product_id"), s["dim"]),
                  F.lit(-clip)), F.lit(clip))).alias("vector"), F.lit(True).alias("filled")))
    kept = matched.select("product_id", F.transform(vec, lambda x: x.cast("double")).alias("vector"),
                          F.lit(False).alias("filled"))
    return kept.unionByName(filled).withColumn("coverage", F.lit(coverage))


# ---------------------------------------------------------------------------
# Text encoder

Encoder = Callable[[list[str]], np.ndarray]


def hashed_token_encoder(dim: int = 32, max_tokens: int | None = None) -> Encoder:
    """An offline stand-in sentence encoder: the mean of hashed token vectors.

    Each token gets a fixed pseudo-random vector seeded by its hash; a text is
    the mean of its token vectors. It lets the encoding job run without model
    files; a deployment passes a pretrained encoder factory instead.
    """
    cache: dict[str, np.ndarray] = {}

    def token_vec(tok: str) -> np.ndarray:
        v = cache.get(tok)
        if v is None:
            seed = int.from_bytes(hashlib.md5(tok.encode("utf-8")).digest()[:8], "little")
            v = np.random.default_rng(seed).standard_normal(dim)
            cache[tok] = v
        return v

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim))
        for i, t in enumerate(texts):
            toks = t.lower().split()
            if max_tokens:
                toks = toks[:max_tokens]
            if toks:
                out[i] = np.mean([token_vec(x) for x in toks], axis=0)
        return out

    return encode


def embed_text(df: DataFrame, key: str, text_col: str = "text",
               encoder_factory: Callable[[], Encoder] | None = None,
               batch_size: int = 32) -> DataFrame:
    """(key, embedding) for each distinct text, encoded in batches inside tasks.

    The encoder is built once per task and fed ``batch_size`` texts at a time.
    """
    spark = df.sparkSession
    ship_package(spark)
    factory = encoder_factory or hashed_token_encoder
    src = df.select(F.col(key), F.coalesce(F.col(text_col), F.lit("")).alias("__t"))
    schema = T.StructType([df.schema[key], T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def run(batches):
        enc = factory()
        for pdf in batches:
            texts = pdf["__t"].tolist()
            vecs = []
            for start in range(0, len(texts), batch_size):
                vecs.extend(np.asarray(enc(texts[start:start + batch_size]), dtype=np.float32))
            yield pd.DataFrame({key: pdf[key], "embedding": [v.tolist() for v in vecs]})

    return src.mapInPandas(run, schema)
