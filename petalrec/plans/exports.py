"""Jobs over the shop's CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.session import materialize, work_dir
from petalrec.sources import exports
from petalrec.sources.tables import read_table
from petalrec.sources.versions import VersionedTables

REVIEW_COLUMNS = ["review_id", "user_id", "product_id", "rating", "cmt_date", "comment", "delivery_id"]


def read_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the complete deliveries, and what the others lack."""
    return exports.read_deliveries(read_table(spark, data_dir, "export_files")).select(
        "delivery_id", "export", *exports.FIELDS, "missing")


def merge_deliveries(store: VersionedTables, files: DataFrame) -> DataFrame:
    """Merge new deliveries into the stored reviews and return these; older files are not needed.

    Incomplete deliveries are left out, and records without a review_id go to the table
    ``quarantine`` of the new version. A delivery that was merged before changes nothing.
    """
    files = files.filter("delivery_id is not null")
    whole = exports.complete_files(files, exports.delivery_gaps(files)).filter("file_name = 'data_reviews_purchase.csv'")
    found = materialize(exports.parse_files(whole, ", received_at timestamp"))
    rows = found.filter("review_id is not null").withColumn("brought", F.array("delivery_id"))
    if store.current():
        rows = rows.unionByName(store.read("reviews"), allowMissingColumns=True)
    draft = store.draft()
    draft.write("reviews", exports.latest_reviews(rows))
    draft.write("quarantine", found.filter("review_id is null"))
    draft.publish()
    return store.read("reviews")


def merge_review_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current reviews over all deliveries, told apart by the shop's review ID."""
    store = VersionedTables(spark, out_dir or work_dir(spark, "merge_review_exports"))
    merged = merge_deliveries(store, read_table(spark, data_dir, "export_files"))
    return merged.select(*REVIEW_COLUMNS, F.size("brought").cast("long").alias("deliveries"))
