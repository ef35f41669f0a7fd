"""Declared schemas of the shop's input tables and a reader that applies them.

Reading with a declared schema keeps a job's types stable whatever the files
carry and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I, _B, _TS = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                           T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw review export: every field arrives as text and is parsed by the cleaning step.
    "review_rows": _schema(("user_id", _S), ("product_id", _S), ("rating", _S),
                           ("cmt_date", _S), ("comment", _S), ("processed_comment", _S)),
    "catalog_products": _schema(("product_id", _L), ("product_name", _S), ("brand", _S),
                                ("type", _S), ("price", _D), ("avg_star", _D),
                                ("num_sold_time", _L), ("processed_description", _S)),
    "product_attributes": _schema(("product_id", _L), ("product_name", _S), ("brand", _S),
                                  ("ingredient", _S), ("feature", _S), ("skin_type", _S)),
    "product_vectors": _schema(("product_id", _L), ("model_version", _S),
                               ("embedding", T.ArrayType(T.FloatType()))),
    "model_factors": _schema(("id", _L), ("side", _S), ("model_id", _S),
                             ("features", T.ArrayType(T.FloatType()))),
    "staged_events": _schema(("interaction_id", _S), ("user_id", _L), ("product_id", _L),
                             ("rating", _D), ("comment", _S), ("timestamp", _S),
                             ("interaction_type", _S), ("quantity", _I), ("ingested_at", _TS)),
    "request_log": _schema(("id", _L), ("timestamp", _TS), ("user_id", _L), ("topk", _I),
                           ("exclude_seen", _B), ("filter_params", _S), ("latency_ms", _D),
                           ("num_recommendations", _I), ("fallback", _B),
                           ("fallback_method", _S), ("rerank_enabled", _B), ("error", _S),
                           ("model_id", _S)),
    "search_queries": _schema(("query_id", _L), ("query", _S), ("topk", _I), ("brand", _S),
                              ("category", _S), ("min_price", _D), ("max_price", _D),
                              ("rerank", _B)),
    "training_runs": _schema(("run_id", _S), ("model_type", _S), ("started_at", _TS),
                             ("completed_at", _TS), ("status", _S), ("hyperparameters", _S),
                             ("recall_at_10", _D), ("ndcg_at_10", _D), ("coverage", _D),
                             ("training_time_seconds", _D)),
    "run_iterations": _schema(("run_id", _S), ("iteration", _I), ("timestamp", _TS),
                              ("loss", _D), ("validation_recall", _D), ("validation_ndcg", _D),
                              ("wall_time_seconds", _D)),
    "export_files": _schema(("file_id", _L), ("delivery_id", _L), ("file_name", _S), ("received_at", _TS),
                            ("content", _S)),
    "spelling_fixes": _schema(("token", _S), ("correction", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        # A table stored as one file: stream the folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
