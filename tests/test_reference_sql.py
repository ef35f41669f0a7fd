"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from petalrec.plans import monitoring, reviews

REVIEW_COLUMNS = ["user_id", "product_id", "rating", "cmt_date", "comment", "processed_comment"]

CASES = [
    (reviews.load_reviews, reviews.LOAD_REVIEWS_SQL, ["review_rows"], REVIEW_COLUMNS),
    (reviews.review_validation_report, reviews.REVIEW_VALIDATION_REPORT_SQL, ["review_rows"], ["outcome"]),
    (reviews.review_quality_report, reviews.REVIEW_QUALITY_REPORT_SQL, ["review_rows"], ["kind", "name"]),
    (reviews.interaction_labels, reviews.INTERACTION_LABELS_SQL, ["review_rows"], ["user_id", "product_id"]),
    (reviews.segment_users, reviews.SEGMENT_USERS_SQL, ["review_rows"], ["user_id"]),
    (reviews.dense_ids, reviews.DENSE_IDS_SQL, ["review_rows"], ["kind", "id"]),
    (reviews.user_histories, reviews.USER_HISTORIES_SQL, ["review_rows"], ["user_id", "product_id"]),
    (reviews.outlier_flags, reviews.OUTLIER_FLAGS_SQL, ["review_rows"], ["kind", "id"]),
    (monitoring.request_stats, monitoring.REQUEST_STATS_SQL, ["request_log"], ["day"]),
    (monitoring.ingest_stats, monitoring.INGEST_STATS_SQL, ["staged_events"], ["day", "interaction_type"]),
    (monitoring.run_history, monitoring.RUN_HISTORY_SQL, ["training_runs", "run_iterations"], ["run_id"]),
    (monitoring.learning_curves, monitoring.LEARNING_CURVES_SQL, ["run_iterations"], ["run_id", "iteration"]),
]


def _duck(sql: str, data_dir: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).df()


def _canon(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object and len(out[c].dropna()) and hasattr(out[c].dropna().iloc[0], "year"):
            out[c] = pd.to_datetime(out[c])
    return out.sort_values(key, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tables,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, job, sql, tables, key):
    data_dir = os.path.join(data_root, folder)
    got = _canon(job(spark, data_dir).toPandas(), key)
    want = _canon(_duck(sql, data_dir, tables)[list(got.columns)], key)
    assert len(got) == len(want)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            pd.testing.assert_series_equal(g.astype(float), w.astype(float), check_names=False, rtol=1e-9)
        else:
            assert g.astype(str).tolist() == w.astype(str).tolist(), c
