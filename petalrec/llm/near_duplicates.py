"""Near-duplicate groups by b-bit MinHash over word shingles.

Documents with equal shingle sets form one class, so only different sets are compared.
Band keys of the MinHash minima bring candidates together, and the packed low bits of the
minima estimate their similarity by bit counts. Each class is first compared with the most
similar hub of its buckets. Classes that share a bucket and are still apart are then compared
with each other. Every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, read_documents
from petalrec.session import materialize

SHINGLE, PERCENT = 5, 75
# 32 bands of 4 minima miss a pair at similarity 0.75 about five times in a million.
BANDS, ROWS, BITS = 32, 4, 4
HASHES = BANDS * ROWS
# Estimates below this are left out; 0.75 lies over four standard errors above it.
LEAST_ESTIMATE = 0.58
# Shingles (8 bytes each) in one block of a group that is compared within itself; a short text
# counts as SHORT_TEXT of them.
BLOCK_SHINGLES, SHORT_TEXT = 3_000_000, 300
# Texts that are compared with one copy of their hub's text.
PARTNERS = 500
# Bits of the bitmap that tells which texts are needed: 8 MB at most.
MARKS = 1 << 26

_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    code = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        code = (code ^ codes[k:len(codes) - width + 1 + k]) * _MIX
        code ^= code >> np.uint64(29)
    return np.unique(code)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        np.minimum(least, (_FACTORS[:, None] * part[None, :]).min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> bytes:
    """The lowest bits of all minima, one bit plane after the other."""
    # The low bits of a product depend on few input bits, so mix them first.
    mixed = (least ^ (least >> np.uint64(32))) * _MIX >> np.uint64(40)
    return b"".join(np.packbits((mixed >> np.uint64(b) & np.uint64(1)).astype(np.uint8)).tobytes()
                    for b in range(BITS))


def signatures(packed: pd.Series) -> np.ndarray:
    """One row of 64-bit numbers per packed signature."""
    return np.frombuffer(b"".join(packed), dtype=np.uint64).reshape(len(packed), HASHES * BITS // 64)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for minima that agree by chance."""
    planes = (many ^ one).reshape(len(many), BITS, -1)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1, dtype=np.int64)
    chance = 2.0 ** -BITS
    return ((HASHES - differ) / HASHES - chance) / (1 - chance)


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), packed, bands."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                shingles = shingle_set(text)
                if not len(shingles):
                    # A key of its own: documents without words equal no other.
                    rows.append((doc_id, 0, f"empty {doc_id}".encode(), None, None))
                    continue
                least = minima(shingles)
                keys = [xxhash.xxh3_64_intdigest(least[b * ROWS:(b + 1) * ROWS].tobytes(), seed=b) - (1 << 63)
                        for b in range(BANDS)]
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), pack(least), keys))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "packed", "bands"]).astype(
                {"doc_id": "Int64"})

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, n_shingles long, set_key binary, packed binary, bands array<long>")


def stars(classes: DataFrame) -> DataFrame:
    """Every class of a shared bucket beside the bucket's hub, its smallest node.

    Columns hub, node, n_shingles, packed and similar (estimate to the hub), each pair of hub
    and node once. Two classes that share a bucket are both listed under its hub, so a bucket
    costs one row per member and not one per pair.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(similar=estimate(signatures(batch["hub_packed"]), signatures(batch["packed"]))).drop(
                columns="hub_packed")

    members = classes.select("node", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Only numbers travel here. The merge keeps the plan the same at every size.
    pairs = members.join(hubs.select("band", "hub").hint("merge"), "band").select("hub", "node").distinct()
    signed = classes.select("node", "n_shingles", "packed")
    both = pairs.join(signed.hint("merge"), "node").join(
        signed.select(F.col("node").alias("hub"), F.col("packed").alias("hub_packed")).hint("merge"), "hub")
    return map_rows(both.select("hub", "node", "n_shingles", "packed", "hub_packed"), run,
                    "hub long, node long, n_shingles long, packed binary, similar double")


def link_rest(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the parts into which the classes under one hub still fall.

    ``members`` has the columns of ``stars`` and component. Hubs whose classes hang together
    already are left out. The others' classes are dealt into blocks of BLOCK_SHINGLES, and each
    pair of blocks is one group: its size is bounded, and every pair of classes meets in one.
    """
    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[has_partner(rows)]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(join_parts(rows), columns=["a", "b"], dtype="int64")

    split = (members.groupBy("hub").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("hub") != F.col("node"), F.col("similar"))).alias("best"),
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(SHORT_TEXT))) / BLOCK_SHINGLES).cast("int").alias("blocks"))
        .filter((F.col("low") < F.col("high")) & ((F.col("n") > 2) | (F.col("best") >= LEAST_ESTIMATE))))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (members.join(split.select("hub", "blocks"), "hub").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "node", "component", "packed"))
    # Without this, all groups of a hub would be dealt to the task that holds the hub.
    group = ["hub", "one", "two"]
    # Signatures are small, so they go first; only classes with a likely partner bring their sets.
    dealt = materialize(dealt.repartition(*group).groupBy(*group).applyInPandas(pick, dealt.schema))
    sets = map_rows(one_text(docs, dealt.select("node")), sets_of, "node long, shingles binary")
    return dealt.join(sets, "node").repartition(*group).groupBy(*group).applyInPandas(run, "a long, b long")


def one_text(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of the given nodes, each once.

    A bitmap of hashed nodes, of at most MARKS bits, travels to the documents first. Most texts that
    nobody asked for are dropped where they are read, so a large corpus is not shuffled for a few.
    """
    nodes = materialize(nodes.distinct())

    def mark(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(MARKS))

    marks = nodes.select(mark("node").alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    at = F.bitmap_bit_position("mark").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("getbit", byte, at % 8) == 1
    texts = (docs.select(F.col("doc_id").alias("node"), "text").withColumn("mark", mark("node"))
             .withColumn("part", F.bitmap_bucket_number("mark")).join(F.broadcast(marks), "part").filter(marked)
             .select("node", "text").join(nodes, "node", "left_semi"))
    return texts.groupBy("node").agg(F.min("text").alias("text"))


def has_partner(rows: pd.DataFrame) -> np.ndarray:
    """Which classes of a group have an estimate high enough to one of another component."""
    packed = signatures(rows["packed"])
    _, part = np.unique(rows["component"].to_numpy(), return_inverse=True)
    found = np.zeros(len(rows), dtype=bool)
    for x in np.flatnonzero(part != np.bincount(part).argmax()):
        near = (part != part[x]) & (estimate(packed[x], packed) >= LEAST_ESTIMATE)
        found |= near
        found[x] |= near.any()
    return found


def join_parts(rows: pd.DataFrame) -> list[tuple[int, int]]:
    """Links that join different components of one group, compared on full sets.

    Estimates choose what is compared. Once two components are joined, no further pair of them
    is tried, so a group yields fewer links than it has components.
    """
    nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
    across = rows["one"].iloc[0] != rows["two"].iloc[0]
    packed = signatures(rows["packed"])
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    _, part = np.unique(rows["component"].to_numpy(), return_inverse=True)
    marked = np.zeros(len(codes), dtype=bool)
    links = []
    # Of two components at least one is not the largest, so only those are taken as probes.
    for x in np.flatnonzero(part != np.bincount(part).argmax()):
        near = estimate(packed[x], packed)
        open_ = near >= LEAST_ESTIMATE
        if across:
            open_ &= block != block[x]
        open_ &= 100 * np.minimum(sizes, sizes[x]) >= PERCENT * np.maximum(sizes, sizes[x])
        left = np.flatnonzero(open_ & (part != part[x]))
        left = left[np.argsort(-near[left], kind="stable")]
        marked[coded[x]] = True
        while len(left):
            some, left = left[:64], left[64:]
            starts = np.cumsum(sizes[some]) - sizes[some]
            both = np.add.reduceat(marked[np.concatenate([coded[y] for y in some])], starts, dtype=np.int64)
            for y in some[100 * both >= PERCENT * (sizes[some] + sizes[x] - both)]:
                if part[y] != part[x]:
                    links.append((int(nodes[x]), int(nodes[y])))
                    part[part == part[y]] = part[x]
            left = left[part[left] != part[x]]
        marked[coded[x]] = False
    return links


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``texts`` has node and text.

    Every ``b`` occurs once. Those with the same ``a`` are dealt into parts of about PARTNERS,
    and the text of ``a`` is sent once to each part, ahead of the others.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = np.empty(0, dtype=np.uint64)
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for i, (b, text) in enumerate(zip(batch["b"], batch["text"])):
                found = shingle_set(text)
                if pd.isna(b):
                    first = found
                    continue
                both = len(np.intersect1d(first, found, assume_unique=True))
                keep[i] = both > 0 and 100 * both >= PERCENT * (len(first) + len(found) - both)
            yield batch.loc[keep, ["a", "b"]].astype("int64")

    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts"))
    others = (pairs.join(sizes, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
              .withColumn("node", F.col("b")).select("node", "a", "b", "part"))
    firsts = sizes.select(F.col("a").alias("node"), "a", F.lit(None).cast("long").alias("b"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    placed = (texts.join(others.unionByName(firsts), "node").select("a", "b", "part", "text")
              .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()))
    return map_rows(placed, run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for all linked nodes.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to
    the larger neighbours, then to the smaller ones. Rounds grow with the logarithm of a
    component's size, and each round's links are checkpointed.
    """
    def mark(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    before = None
    while (now := mark(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a != b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b"))
        links = materialize(small.filter("a != b").distinct())
    # Every link now leads to the smallest node of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked when their distinct 5-word shingles (lower-cased A-Z) have a
    similarity of at least 0.75; component_id is the smallest doc_id reachable over links,
    and kept marks the document that stands for its group. A text without words is linked
    with nothing. Rows that share a doc_id are one document; a null doc_id is never kept.
    """
    signed = materialize(sign(docs))
    classes = materialize(signed.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("packed").alias("packed"), F.first("bands").alias("bands"))
        .filter("node is not null"))
    members = materialize(stars(classes.filter("packed is not null")))
    nearest = (members.filter((F.col("hub") != F.col("node")) & (F.col("similar") >= LEAST_ESTIMATE))
               .groupBy(F.col("node").alias("b")).agg(F.max_by("hub", F.struct("similar", "hub")).alias("a")))
    nearest = materialize(nearest)
    joined = components(confirm(nearest, one_text(docs, nearest.select(F.explode(F.array("a", "b")).alias("node")))))
    apart = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = components(joined.toDF("a", "b").union(link_rest(apart, docs)))
    labelled = classes.select("set_key", "node").join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return group_near_duplicates(read_documents(spark, data_dir))
