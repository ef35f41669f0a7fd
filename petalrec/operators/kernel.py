"""Blocked top-k scoring: the kernel behind recommendations, similar items and search.

All-pairs scores never become rows. Queries (users, products or search
queries) are hashed into query blocks and items into item blocks; each
(query block, item block) cell is one ``cogroup`` task that receives the query
vectors, the item vectors and the exclusion pairs falling in that cell, computes
the scores with NumPy in chunks, masks excluded or filtered pairs, and
emits only its local top k per query. A bounded window (at most k × item blocks
rows per query) merges the cells.

Exclusions are routed to the cell of their (query, item) pair, so a very active
user's history is split across item blocks instead of landing in one task, and
nothing is broadcast. Scores are rounded before ranking and ties break on the
item id ascending, so results are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalrec.functions.hashing import bucket
from petalrec.session import ship_package

MaskFn = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]

# Wide item blocks keep the rows that are merged per query few.
QUERY_BLOCK_ROWS = 32_768
ITEM_BLOCK_ROWS = 131_072
# Queries scored at once, the least items in a group of similar items, and the items scored at
# once, so that the scores stay in the processor's cache. Last, in how many groups of a strip a query
# may have candidates before its floor is raised.
_CHUNK, _GROUP, _STRIP, _FEW = 256, 32, 4096, 8


def _stack(col: pd.Series) -> np.ndarray:
    return np.vstack(col.to_numpy()).astype(np.float64)


def _similar_order(vectors: np.ndarray, least: int) -> np.ndarray:
    """Row numbers in groups of near vectors, one group per line, each of ``least`` rows or more.

    All groups are cut in two at the median of their widest direction until they are small enough.
    The groups have one size; row numbers from ``len(vectors)`` on are fill.
    """
    levels = max(0, int(math.log2(max(1, len(vectors) // least))))
    size = -(-len(vectors) // 2 ** levels)
    order = np.arange(size * 2 ** levels).reshape(1, -1)
    # Fill takes the place of a real row, so that it widens no group.
    points = vectors[order[0] % len(vectors)].astype(np.float32)
    for _ in range(levels):
        x = points[order]
        x -= x.mean(axis=1, keepdims=True)
        spread = x.transpose(0, 2, 1) @ x
        axis = spread[np.arange(len(x)), :, np.einsum("gii->gi", spread).argmax(axis=1)][:, :, None]
        for _ in range(4):
            axis = spread @ axis
            axis /= np.maximum(np.linalg.norm(axis, axis=1, keepdims=True), 1e-30)
        half = order.shape[1] // 2
        cut = np.argpartition((x @ axis)[:, :, 0], half, axis=1)
        order = np.take_along_axis(order, cut, axis=1).reshape(-1, half)
    return order


class _ItemGroups:
    """Items in groups of near vectors, for which a bound tells what their best score can be."""

    def __init__(self, vectors: np.ndarray):
        self.n = len(vectors)
        self.rows = _similar_order(vectors, _GROUP)
        self.vectors = vectors[self.rows % self.n].astype(np.float32)
        self.centres = self.vectors.mean(axis=1)
        self.radii = np.linalg.norm(self.vectors - self.centres[:, None], axis=2).max(axis=1)
        self.longest = float(np.linalg.norm(vectors, axis=1).max())

    def candidates(self, q: np.ndarray, k: int, slack: np.ndarray, banned: tuple[np.ndarray, np.ndarray],
                   allowed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """(query, item) pairs that hold the k best allowed items of every query, and few others.

        The most promising groups come first and give each query a floor for its k-th best score.
        Groups whose bound is below the floors of all queries are skipped.
        """
        size = self.rows.shape[1]
        single = q.astype(np.float32)
        bounds = self.centres @ single.T + self.radii[:, None] * np.linalg.norm(single, axis=1)
        waiting = np.argsort(-(bounds - bounds.max(axis=0)).max(axis=1), kind="stable")
        floor = np.full(len(q), -np.inf)
        top = np.full((len(q), k), -np.inf, dtype=np.float32)
        place = np.full(self.n, -1)
        step = max(1, _STRIP // size)
        found = []
        while len(waiting):
            now, waiting = waiting[:step], waiting[step:]
            items = self.rows[now].ravel()
            s = self.vectors[now].reshape(len(items), -1) @ single.T
            s[items >= self.n] = -np.inf
            real = np.flatnonzero(items < self.n)
            place[items[real]] = real
            at = place[banned[1]]
            s[at[at >= 0], banned[0][at >= 0]] = -np.inf
            place[items[real]] = -1
            if allowed is not None:
                s[real] = np.where(allowed[:, items[real]].T, s[real], -np.inf)
            grouped = s.reshape(len(now), size, len(q))
            best = grouped.max(axis=1)
            hits = ((best >= floor) & (best > -np.inf)).sum(axis=0)
            rising = np.flatnonzero((hits > _FEW) | (np.isneginf(floor) & (hits > 0)))
            if len(rising):
                seen = np.concatenate([top[rising], s.T[rising]], axis=1)
                top[rising] = np.partition(seen, -k, axis=1)[:, -k:]
                floor[rising] = np.maximum(floor[rising], top[rising].min(axis=1) - slack[rising])
                waiting = waiting[(bounds[waiting] >= floor - slack).any(axis=1)]
            group, r = np.nonzero((best >= floor) & (best > -np.inf))
            scores = grouped[group, :, r]
            pair, nth = np.nonzero((scores >= floor[r][:, None]) & (scores > -np.inf))
            found.append((r[pair], items[group[pair] * size + nth]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _cell_top_k(left: pd.DataFrame, right: pd.DataFrame, k: int, decimals: int | None,
                mask_fn: MaskFn | None, per_query_k: bool) -> pd.DataFrame:
    """The exact top k of each query among the items of one cell.

    Single-precision scores and bounds, each with room for rounding errors, find the few items
    that can be among the best. Only those are scored in double precision and ranked.
    """
    empty = pd.DataFrame({c: [] for c in ("qid", "iid", "score", "lrank")})
    queries = left[left["__kind"] == 0]
    if queries.empty or right.empty:
        return empty
    queries = queries.drop_duplicates("qid").reset_index(drop=True)
    items = right.drop_duplicates("iid").sort_values("iid", kind="stable").reset_index(drop=True)
    qv, iv = _stack(queries["qvec"]), _stack(items["ivec"])
    # A vector that is not finite has no score with any query.
    finite, known = np.isfinite(iv).all(axis=1), np.isfinite(qv).all(axis=1)
    items, iv = items[finite].reset_index(drop=True), iv[finite]
    queries, qv = queries[known].reset_index(drop=True), qv[known]
    if not len(iv) or not len(qv):
        return empty
    # Similar queries are scored together, since they can skip the same items.
    near = _similar_order(qv, _CHUNK // 2)
    near = near[near < len(qv)] if len(near) == 1 else np.concatenate([g[g < len(qv)] for g in near])
    queries, qv = queries.iloc[near].reset_index(drop=True), qv[near]
    qid, iid = queries["qid"].to_numpy(dtype=np.int64), items["iid"].to_numpy(dtype=np.int64)
    excl = left[left["__kind"] == 1]
    ex_rows = pd.Index(qid).get_indexer(excl["qid"].to_numpy(dtype=np.int64))
    ex_cols = pd.Index(iid).get_indexer(excl["xid"].to_numpy(dtype=np.int64))
    known = (ex_rows >= 0) & (ex_cols >= 0)
    order = np.argsort(ex_rows[known], kind="stable")
    ex_rows, ex_cols = ex_rows[known][order], ex_cols[known][order]
    ks = (queries["__k"].fillna(k).to_numpy(dtype=np.int64) if per_query_k
          else np.full(len(queries), k, dtype=np.int64))
    groups = _ItemGroups(iv)
    slack = (iv.shape[1] + 4) * 2.0 ** -22 * np.linalg.norm(qv, axis=1) * groups.longest
    slack += 0.0 if decimals is None else 10.0 ** -decimals
    found = []
    for start in range(0, len(queries), _CHUNK):
        stop = min(start + _CHUNK, len(queries))
        q = qv[start:stop]
        a, b = np.searchsorted(ex_rows, [start, stop])
        allowed = None if mask_fn is None else mask_fn(queries.iloc[start:stop].reset_index(drop=True), items)
        r, c = groups.candidates(q, k, slack[start:stop], (ex_rows[a:b] - start, ex_cols[a:b]), allowed)
        s = np.einsum("ij,ij->i", q[r], iv[c])
        if decimals is not None:
            s = np.round(s, decimals)
        order = np.lexsort((c, -s, r))
        s, r, c = s[order], r[order], c[order]
        rank = np.arange(1, len(r) + 1) - np.searchsorted(r, r)
        top = rank <= ks[start:stop][r]
        found.append(pd.DataFrame({"qid": qid[start + r[top]], "iid": iid[c[top]], "score": s[top],
                                   "lrank": rank[top].astype(np.int32)}))
    return pd.concat(found, ignore_index=True)


def top_k_scores(queries: DataFrame, items: DataFrame, k: int = 10, *,
                 query_key: str = "user_id", item_key: str = "product_id",
                 query_vec: str = "features", item_vec: str = "features",
                 exclude: DataFrame | None = None,
                 query_cols: list[str] | None = None, item_cols: list[str] | None = None,
                 mask_fn: MaskFn | None = None, k_col: str | None = None,
                 decimals: int | None = 6,
                 query_cells: str | None = None, item_cell: str | None = None,
                 query_block_rows: int = QUERY_BLOCK_ROWS,
                 item_block_rows: int = ITEM_BLOCK_ROWS) -> DataFrame:
    """Top ``k`` items per query by dot product of vectors.

    Returns (query_key, item_key, score, rank). ``exclude`` holds (query_key,
    item_key) pairs that may not be returned, removed before the cut, so a query
    gets min(k, allowed items) rows. ``mask_fn(queries_pdf, items_pdf)`` may
    return a boolean matrix of allowed pairs built from ``query_cols`` and
    ``item_cols`` (per-query filters). ``k_col`` names a per-query k, at most ``k``.
    Pass unit vectors to rank by cosine. With ``item_cell`` (an item's partition
    id) and ``query_cells`` (an array of cell ids per query), each query is only
    scored against the items of its cells: an inverted-file search.
    """
    spark = queries.sparkSession
    ship_package(spark)
    qcols, icols = list(query_cols or []), list(item_cols or [])
    n_q = queries.count()
    n_i = items.count()
    if n_q == 0 or n_i == 0:
        return spark.createDataFrame([], f"{query_key} bigint, {item_key} bigint, score double, rank int")
    par = spark.sparkContext.defaultParallelism
    cells = item_cell is not None
    b_i = 2 if cells else max(1, math.ceil(n_i / item_block_rows))
    b_q = max(1, math.ceil(n_q / query_block_rows), par // (1 if cells else b_i))
    q = queries.select(F.col(query_key).cast("long").alias("qid"),
                       F.col(query_vec).alias("qvec"),
                       *([F.col(k_col).cast("long").alias("__k")] if k_col else []), *qcols,
                       *([F.col(query_cells).alias("__cells")] if cells else []))
    ib = F.explode("__cells") if cells else F.explode(F.sequence(F.lit(0), F.lit(b_i - 1)))
    left = (q.withColumn("__qb", bucket("qid", b_q)).withColumn("__ib", ib)
            .withColumn("__kind", F.lit(0)).withColumn("xid", F.lit(None).cast("long")))
    if cells:
        left = left.drop("__cells")
    if exclude is not None and not cells:
        ex = exclude.select(F.col(query_key).cast("long").alias("qid"),
                            F.col(item_key).cast("long").alias("xid"))
        ex = (ex.withColumn("__qb", bucket("qid", b_q)).withColumn("__ib", bucket("xid", b_i))
              .withColumn("__kind", F.lit(1)))
        left = left.unionByName(ex, allowMissingColumns=True)
    it = items.select(F.col(item_key).cast("long").alias("iid"),
                      F.col(item_vec).alias("ivec"), *icols,
                      *([F.col(item_cell).cast("int").alias("__cell")] if cells else []))
    right = (it.withColumn("__ib", F.col("__cell") if cells else bucket("iid", b_i))
             .withColumn("__qb", F.explode(F.sequence(F.lit(0), F.lit(b_q - 1)))))
    schema = T.StructType([T.StructField("qid", T.LongType()), T.StructField("iid", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("lrank", T.IntegerType())])
    per_query_k = k_col is not None

    def cell(l_pdf: pd.DataFrame, r_pdf: pd.DataFrame) -> pd.DataFrame:
        return _cell_top_k(l_pdf, r_pdf, k, decimals, mask_fn, per_query_k)

    scored = (left.groupBy("__qb", "__ib").cogroup(right.groupBy("__qb", "__ib"))
              .applyInPandas(cell, schema))
    if b_i == 1:
        ranked = scored.withColumnRenamed("lrank", "rank")
    else:
        w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid").asc())
        ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        if k_col:
            ranked = ranked.join(q.select("qid", "__k"), "qid").filter(
                F.col("rank") <= F.coalesce("__k", F.lit(k))).drop("__k")
        ranked = ranked.drop("lrank")
    return ranked.select(F.col("qid").alias(query_key), F.col("iid").alias(item_key), "score",
                         F.col("rank").cast("int").alias("rank"))
