"""Jobs over the catalogue, the attribute sheet and product vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import catalog as cat
from petalrec.plans import reviews as rv
from petalrec.sources.tables import read_table


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue joined to attributes, with standard skin tags."""
    e = cat.enrich_catalog(read_table(spark, data_dir, "catalog_products"),
                           read_table(spark, data_dir, "product_attributes"))
    return cat.standardize_tags(e)


ENRICHED_COLUMNS = ["product_id", "product_name", "brand", "type", "price", "avg_star",
                    "num_sold_time", "ingredient", "feature", "skin_type", "popularity_score"]


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "catalog_products")
    out = cat.enrich_catalog(products, read_table(spark, data_dir, "product_attributes"))
    cat.check_no_fanout(out, products)
    return out.select(*ENRICHED_COLUMNS)


def skin_type_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir).select("product_id", "skin_tags")


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.compose_text(enriched(spark, data_dir)).select("product_id", "text")


def embed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.embed_text(product_text(spark, data_dir), "product_id")


def vectors(spark: SparkSession, data_dir: str, version: str = cat.CURRENT_VERSION) -> DataFrame:
    return cat.vectors_of(read_table(spark, data_dir, "product_vectors"), version)


def unit_vectors(spark: SparkSession, data_dir: str, version: str = cat.CURRENT_VERSION) -> DataFrame:
    return cat.l2_normalize(vectors(spark, data_dir, version))


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_vectors(spark, data_dir)


def profiles(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """User profiles from every deduplicated review (weights: confidence)."""
    hist = rv.scored_reviews(spark, data_dir).select("user_id", "product_id", "confidence_score")
    return cat.user_profiles(hist, unit_vectors(spark, data_dir), strategy)


def user_profiles_from(history: DataFrame, units: DataFrame, strategy: str = "mean") -> DataFrame:
    """Profiles of the users in ``history`` (user_id, product_id[, confidence_score])."""
    return cat.user_profiles(history, units, strategy)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = rv.scored_reviews(spark, data_dir).select("user_id", "product_id", "confidence_score").cache()
    units = unit_vectors(spark, data_dir).cache()
    out = None
    for s in ("mean", "weighted", "max"):
        p = cat.user_profiles(hist, units, s)
        out = p if out is None else out.unionByName(p)
    return out


def project_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.project_vectors(vectors(spark, data_dir), 16, "svd")


def align_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.align_vectors(read_table(spark, data_dir, "catalog_products"), vectors(spark, data_dir))


def vector_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.vector_diagnostics(vectors(spark, data_dir))


def vectors_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched catalogue restricted to products with a current vector."""
    return enriched(spark, data_dir).join(vectors(spark, data_dir).select("product_id"), "product_id",
                                          "left_semi")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    from petalrec.operators.search import facets
    return facets(vectors_with_catalog(spark, data_dir))


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_products").agg(F.count(F.lit(1)).alias("n"))
