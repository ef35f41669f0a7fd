"""A Merkle manifest of a text table: one root digest, and a short proof for every row.

The rows of each language form a tree whose nodes hash runs of eight digests, and the roots
of the languages form one more such tree. A row with its proof gives the root again; a row
that was changed does not. Levels are windows over numbered nodes: columns at fixed distances
before and behind a node hold its siblings, masked by its slot and the length of its run, and
the first node of each run hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalrec.llm.common import lower_ascii, read_documents
from petalrec.session import materialize

FAN_OUT = 8
# Neighbouring nodes that one window holds; a multiple of FAN_OUT, so no run is cut.
STRETCH = 512 * FAN_OUT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in front, so that no two rows give the same bytes; ``-`` for null."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf(row: dict[str, Column]) -> Column:
    return digest(*[field(row[name]) for name in FIELDS])


def number(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` (place in its tree from 0) and ``n`` (nodes of the tree).

    Rows are dealt by ranges of tree and order, so a large tree covers many tasks. Only the
    counts per tree and task are added up in one place.
    """
    ranged = materialize(nodes.repartitionByRange(*["tree", *order]).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id())
                         .withColumn("part", F.spark_partition_id()))
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("n"))
    return (ranged.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run`` and ``step``: the digests left and right of each node in its run."""
    stretch = Window.partitionBy("tree", F.floor(F.col("at") / STRETCH)).orderBy("at")
    slot = F.col("at") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("at") + slot)
    left = [F.when(slot >= k, F.lag("node", k).over(stretch)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("node", k).over(stretch)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"run": F.floor(F.col("at") / FAN_OUT),
                              "step": F.struct(F.concat_ws("", *left).alias("left"),
                                               F.concat_ws("", *right).alias("right"))})


def climb(leaves: DataFrame) -> list[DataFrame]:
    """All levels from the leaves up; each tree ends at the level where it has one node."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        first = siblings(levels[-1].filter("n > 1")).filter(F.col("at") % FAN_OUT == 0)
        levels.append(materialize(first.select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
                                               digest(F.col("node"), F.col("step.right")).alias("node"))))
        most = -(-most // FAN_OUT)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """tree and node: the last node of every tree."""
    ends = [level.filter("n = 1").select("tree", "node") for level in levels]
    top = ends[0]
    for more in ends[1:]:
        top = top.unionByName(more)
    return top


def descend(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves with the columns of ``ends`` for their tree, and the steps from leaf to root.

    ``ends`` has tree, path (the steps above the tree) and any further columns. Paths go from
    each level to the next one below, so a long path is sent once for eight nodes.
    """
    given = [c for c in ends.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        rows = level.filter("n = 1").join(ends, "tree")
        if above is not None:
            parents = above.select("tree", F.col("at").alias("run"), F.col("path").alias("rest"), *given)
            inner = siblings(level.filter("n > 1")).join(parents, ["tree", "run"])
            rows = rows.unionByName(inner.withColumn("path", F.concat(F.array("step"), "rest"))
                                    .drop("run", "step", "rest"))
        above = rows
    return above


def build_manifest(docs: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot (of its language), root, path and refolded for every row.

    ``path`` lists the digests left and right of the row's node at every level. ``refolded`` is
    the root as it follows from the path and the row, whose text is replaced by ``changed_text``
    where that is not null. Rows count in the order of doc_id, null first, then of their digest;
    repeated rows are leaves of their own. Null fields differ from empty ones, languages sort by
    bytes with null first, other columns do not count, and an empty table gives no rows.
    """
    row = {name: F.col(name) for name in FIELDS}
    changed = F.lit(None).cast("string")
    if changed_text is not None:
        changed = F.when(changed_text.isNotNull(), leaf(row | {"text": changed_text}))
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                         leaf(row).alias("node"), changed.alias("changed"))
    levels = climb(number(leaves, ["doc_id", "node"]))
    languages = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "node")
    upper = climb(number(languages, ["lang"]))
    steps = "array<struct<left:string,right:string>>"
    root = tops(upper).select("tree", F.col("node").alias("root"), F.array().cast(steps).alias("path"))
    ends = materialize(descend(upper, root).select(F.col("lang").alias("tree"), F.col("node").alias("subroot"), "root", "path"))
    refolded = F.aggregate("path", F.coalesce("changed", "node"), lambda node, step: digest(step["left"], node, step["right"]))
    return descend(levels, ends).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path",
                                        refolded.alias("refolded"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every third text was lower-cased.

    The copy stands for a damaged delivery: only rows that still give the root are verified.
    """
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    manifest = build_manifest(read_documents(spark, data_dir),
                              F.when(damaged & F.col("text").isNotNull(), lower_ascii(F.col("text"))))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", digest(proof).alias("proof_sha256"),
                           F.col("refolded").alias("folded_root"), (F.col("refolded") == F.col("root")).alias("verified"))
