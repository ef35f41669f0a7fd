"""Distributed ranking helpers shared by the operators.

Spark has no cheap global ``row_number``: an unpartitioned window runs in one
task. These helpers rank with range partitioning plus per-partition offsets, and
pick exact per-group subsets without sending a hot group to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalrec.session import materialize


def _num_partitions(df: DataFrame, rows_per_partition: int, n_rows: int | None) -> int:
    spark = df.sparkSession
    default = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if n_rows is None:
        return max(1, default)
    return max(1, min(default * 4, -(-n_rows // rows_per_partition)))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                rows_per_partition: int = 2_000_000, n_rows: int | None = None) -> DataFrame:
    """Add a dense 1-based position ``name`` in the total order ``order`` (no ties in it).

    Rows are range-partitioned on the order, numbered inside each partition, and
    shifted by the row counts of the partitions before them. Only the tiny table of
    per-partition counts is global.
    """
    parts = _num_partitions(df, rows_per_partition, n_rows)
    # Stored once: range bounds are sampled anew each time the partitioning is computed, and
    # the ranks and the counts below must see the same partitions.
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()))
    local = ranged.withColumn("__local", F.row_number().over(
        Window.partitionBy("__part").orderBy(*order)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition, so the broadcast is bounded by the partition count.
    return (local.join(F.broadcast(offsets.select("__part", "__off")), "__part")
            .withColumn(name, (F.col("__off") + F.col("__local")).cast("int"))
            .drop("__part", "__local", "__off"))


def bottom_m_per_group(df: DataFrame, group: list[str], u: str, m: str,
                       buckets: int = 1024) -> DataFrame:
    """Flag (``__pick``) the ``m`` rows with the smallest ``u`` in each group, exactly.

    ``u`` holds distinct values in [0, 1) (a seeded hash) and ``m`` a per-group
    count. The value range is cut into buckets; bucket counts are aggregated
    map-side, the bucket holding the m-th value is found from the cumulative
    counts, and only rows of that one bucket are ranked. A group with a third of
    all rows is therefore ranked in ``buckets`` pieces, not in one task.
    """
    b = F.least(F.floor(F.col(u) * buckets).cast("int"), F.lit(buckets - 1))
    x = df.withColumn("__b", b)
    counts = x.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("__cum", F.sum("__c").over(w)).withColumn("__prev", F.col("__cum") - F.col("__c"))
    limits = x.select(*group, m).dropDuplicates(group)
    cum = cum.join(limits, group)
    boundary = (cum.filter((F.col("__prev") < F.col(m)) & (F.col("__cum") >= F.col(m)))
                .select(*group, F.col("__b").alias("__bb"), (F.col(m) - F.col("__prev")).alias("__need")))
    y = x.join(boundary, group, "left")
    in_boundary = F.col("__b") == F.col("__bb")
    ranked = y.withColumn("__r", F.when(in_boundary, F.row_number().over(
        Window.partitionBy(*group, "__b").orderBy(u))))
    pick = (F.col("__bb").isNotNull() & ((F.col("__b") < F.col("__bb"))
                                         | (in_boundary & (F.col("__r") <= F.col("__need")))))
    # Groups whose m covers every row have no boundary bucket only when m exceeds the count.
    all_rows = F.col("__bb").isNull() & (F.col(m) > 0)
    return ranked.withColumn("__pick", pick | all_rows).drop("__b", "__bb", "__need", "__r")
