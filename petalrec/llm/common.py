"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.session import ship_package


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def map_rows(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
             schema: str) -> DataFrame:
    """``mapInPandas`` with the library shipped to the executors."""
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)


def row_key(text: str = "text") -> list[Column]:
    """Two hashes of a row's doc_id and text, together unique in practice, also for null ids."""
    return [F.xxhash64("doc_id", text).alias("key"), F.hash(text, "doc_id").alias("check")]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """row (a struct of all columns), key and check, so that no column name can clash."""
    return docs.select(F.struct("*").alias("row"), *row_key())


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One text table, stored as a Parquet file or folder below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def open_shared(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a shared folder, given as a plain path or a URI."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
