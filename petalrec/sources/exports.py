"""The shop's CSV deliveries: three export files that must all be there, with their columns.

A quoted field may hold line breaks, so a file cannot be split at them; each file is one row
and is parsed where it lies. Deliveries are checked by their header lines first.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.session import ship_package

# Name of each file, what it exports, and the columns that it must have.
EXPORTS = {
    "data_reviews_purchase.csv": ("reviews", ("user_id", "product_id", "rating", "cmt_date")),
    "data_product.csv": ("products", ("product_id", "product_name")),
    "data_product_attribute.csv": ("attributes", ("product_id",)),
}
FIELDS = ["review_id", "user_id", "product_id", "rating", "cmt_date", "comment", "product_name", "brand", "type",
          "price", "ingredient", "feature", "skin_type"]
# Records that a task holds at once.
BATCH_RECORDS = 5_000


def lines(content: str) -> Iterator[str]:
    """The lines of a text with their ends; only CR and LF end a line."""
    start = 0
    while start < len(content):
        end = content.find("\n", start) + 1 or len(content)
        yield content[start:end]
        start = end


def records(content: str | None) -> Iterator[list[str]]:
    """The records of a CSV text, the header first; fields keep their exact text."""
    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(lines((content or "").removeprefix("\ufeff"))):
        if record:
            yield record


def delivery_gaps(files: DataFrame) -> DataFrame:
    """delivery_id and missing: the absent files and columns of each delivery, null if it is complete."""
    ship_package(files.sparkSession)

    @F.pandas_udf("array<string>")
    def absent_columns(names: pd.Series, contents: pd.Series) -> pd.Series:
        out = []
        for name, content in zip(names, contents):
            # Spark may also pass rows that the filter below drops.
            needed = EXPORTS[name][1] if name in EXPORTS else ()
            header = next(records(content), []) if needed else []
            out.append([f"{name}:{column}" for column in needed if column not in header])
        return pd.Series(out)

    known = F.col("file_name").isin(*EXPORTS)
    found = files.select("delivery_id", F.when(known, F.col("file_name")).alias("file_name"),
                         F.when(known, absent_columns("file_name", "content")).alias("columns"))
    # The sets hold at most the names in EXPORTS.
    gaps = found.groupBy("delivery_id").agg(F.collect_set("file_name").alias("files"),
                                            F.flatten(F.collect_set("columns")).alias("columns"))
    missing = F.array_sort(F.array_union(F.array_except(F.array(*map(F.lit, EXPORTS)), "files"), "columns"))
    return gaps.select("delivery_id", F.when(F.size(missing) > 0, F.array_join(missing, ",")).alias("missing"))


def parse_files(files: DataFrame, carry: str = "") -> DataFrame:
    """delivery_id, export and FIELDS for every record of the known files.

    ``carry`` names further columns of ``files`` to repeat on each record, as ``, name type``.
    An empty or absent field is null; columns not in FIELDS are dropped.
    """
    ship_package(files.sparkSession)
    kept = ["delivery_id", *[part.split()[0] for part in carry.split(",") if part.strip()]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, (name, content) in enumerate(zip(batch["file_name"], batch["content"])):
                found = records(content)
                place = {column: at for at, column in reversed(list(enumerate(next(found, []))))}
                places = [place.get(field) for field in FIELDS]
                rows = []
                for record in found:
                    rows.append([record[at] or None if at is not None and at < len(record) else None for at in places])
                    if len(rows) == BATCH_RECORDS:
                        yield framed(batch, i, name, rows)
                        rows = []
                yield framed(batch, i, name, rows)

    def framed(batch: pd.DataFrame, i: int, name: str, rows: list) -> pd.DataFrame:
        given = batch.iloc[[i] * len(rows)][kept].reset_index(drop=True)
        return pd.concat([given, pd.DataFrame(rows, columns=FIELDS, dtype=object)], axis=1).assign(export=EXPORTS[name][0])

    return (files.filter(F.col("file_name").isin(*EXPORTS)).select(*kept, "file_name", "content")
            .mapInPandas(run, f"delivery_id long{carry}, export string, " + ", ".join(f"{f} string" for f in FIELDS)))


def complete_files(files: DataFrame, gaps: DataFrame) -> DataFrame:
    """The files of the deliveries that lack nothing."""
    return files.join(gaps.filter("missing is null").select("delivery_id"), "delivery_id", "left_semi")


def read_deliveries(files: DataFrame) -> DataFrame:
    """All records of complete deliveries, and one row that says what is missing for each other one.

    ``files`` has delivery_id, file_name and content (the whole text), one row per file. A name
    that occurs twice counts twice. Rows without a delivery_id belong to no delivery and are left out.
    """
    gaps = delivery_gaps(files.filter("delivery_id is not null"))
    parsed = parse_files(complete_files(files, gaps)).withColumn("missing", F.lit(None).cast("string"))
    return parsed.unionByName(gaps.filter("missing is not null"), allowMissingColumns=True)


def read_delivery(spark: SparkSession, folder: str, delivery_id: int = 0) -> DataFrame:
    """The records of one delivery, a folder of CSV files; an error names what it lacks."""
    files = (spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
             .select(F.lit(delivery_id).cast("long").alias("delivery_id"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("value").alias("content")))
    gap = delivery_gaps(files).first()
    missing = gap.missing if gap else ",".join(sorted(EXPORTS))
    if missing:
        raise ValueError(f"the delivery in {folder} lacks {missing}")
    return parse_files(files)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the record received last, and the deliveries that brought the review.

    ``reviews`` has received_at, delivery_id, brought (array of delivery ids) and the fields of a
    review. Merged rows have the same columns, so a new delivery is merged with them alone.
    """
    fields = ["user_id", "product_id", "rating", "cmt_date", "comment"]
    best = F.max(F.struct("received_at", "delivery_id", *fields)).alias("best")
    # As many ids as deliveries repeat one review.
    brought = F.array_sort(F.array_distinct(F.flatten(F.collect_set("brought")))).alias("brought")
    return reviews.groupBy("review_id").agg(best, brought).select("review_id", "best.*", "brought")
