"""The blocked top-k kernel against a brute-force NumPy ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd

from petalrec.operators.kernel import _cell_top_k, top_k_scores


def _brute(qv, iv, qids, iids, excl, k):
    out = {}
    s = np.round(qv @ iv.T, 6)
    for a, q in enumerate(qids):
        cand = [(-s[a, b], i) for b, i in enumerate(iids) if (q, i) not in excl]
        cand.sort()
        out[q] = [i for _, i in cand[:k]]
    return out


def test_top_k_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(5)
    nq, ni, dim, k = 37, 53, 4, 6
    qv = rng.normal(size=(nq, dim))
    iv = rng.normal(size=(ni, dim))
    iv[10] = iv[11]  # an exact tie, broken by the smaller item id
    qids = list(range(1000, 1000 + nq))
    iids = list(range(5, 5 + ni))
    excl = {(q, i) for q in qids for i in iids if (q * 31 + i) % 9 == 0}
    queries = spark.createDataFrame([(q, qv[a].tolist()) for a, q in enumerate(qids)],
                                    "user_id long, features array<double>")
    items = spark.createDataFrame([(i, iv[b].tolist()) for b, i in enumerate(iids)],
                                  "product_id long, features array<double>")
    exclude = spark.createDataFrame(sorted(excl), "user_id long, product_id long")
    # Small blocks force several query and item blocks, so the merge across cells is exercised.
    res = top_k_scores(queries, items, k, exclude=exclude, query_block_rows=8, item_block_rows=16)
    got = {}
    for r in res.orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["product_id"])
    assert got == _brute(qv, iv, qids, iids, excl, k)
    ranks = res.groupBy("user_id").agg({"rank": "max"}).collect()
    assert all(r[1] == k for r in ranks)


def test_top_k_returns_fewer_when_few_items_are_allowed(spark):
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "user_id long, features array<double>")
    items = spark.createDataFrame([(7, [1.0, 0.0]), (8, [0.5, 0.0]), (9, [0.1, 0.0])],
                                  "product_id long, features array<double>")
    exclude = spark.createDataFrame([(1, 7), (1, 9)], "user_id long, product_id long")
    rows = top_k_scores(queries, items, 5, exclude=exclude).collect()
    assert [(r["product_id"], r["rank"]) for r in rows] == [(8, 1)]


def test_one_cell_ranks_exactly_among_many_items():
    rng = np.random.default_rng(11)
    qv, iv = rng.normal(size=(3, 8)), rng.normal(size=(5000, 8))
    iv[2500:] = iv[:2500]  # every score comes twice, and the smaller item id wins
    iv[7] = np.nan
    queries = pd.DataFrame({"qid": [1, 2, 3, 2], "qvec": [*qv, None], "__kind": [0, 0, 0, 1], "xid": [None, None, None, 20]})
    items = pd.DataFrame({"iid": range(5000), "ivec": list(iv)})
    got = _cell_top_k(queries, items, 40, 3, None, False)
    scores = np.round(qv @ iv.T, 3)
    scores[1, 20] = scores[:, 7] = -np.inf
    for q, rows in got.groupby("qid"):
        assert rows["iid"].tolist() == np.lexsort((np.arange(5000), -scores[q - 1]))[:40].tolist()
    assert got["lrank"].tolist() == [*range(1, 41)] * 3
