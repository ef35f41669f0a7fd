"""The corpus pipeline keeps every row that it should, whatever ids and columns the rows have."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petalrec.llm import fertility

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, `check` string, found string, row string"


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Prose of the given tables under null, repeated and usual ids, and one text that occurs three times."""
    path = tmp_path_factory.mktemp("corpus")
    good = (spark.read.parquet(f"{small_dir}/documents.parquet").join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
            .filter("quality = 1 and n_chars > 800 and lang = 'en'").orderBy("doc_id").limit(8).collect())
    rng = random.Random(3)
    texts = [" ".join(rng.sample(r.text.replace("\n", " ").split(" "), 100)) for r in good]
    ids = [None, None, 5, 5, 6, 7, 8, 9]
    rows = list(zip(ids, texts)) + [(5, texts[3]), (50, texts[3]), (60, None), (61, ""), (62, "short")]
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "a", "b", "c", "d") for i, t in rows], SCHEMA).write.parquet(
        f"{path}/documents.parquet")
    item = " ".join(texts[7].split()[20:60])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def test_each_stage_keeps_its_rows(spark, folder):
    path, texts = folder
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == spark.read.parquet(f"{path}/documents.parquet").columns
        left[name] = docs.collect()
        assert all((r.key, r.check, r.found, r.row) == ("a", "b", "c", "d") for r in left[name])
    assert sorted(r.text for r in left["quality_rules"]) == sorted([*texts, texts[3], texts[3]])
    assert sorted(r.text for r in left["near_duplicates"]) == sorted(texts)
    assert sorted(r.text for r in left["decontamination"]) == sorted(texts[:7])
    assert len(left["personal_data"]) == 7


def test_the_whole_run(spark, folder):
    path, _ = folder
    out = corpus_pipeline.run(spark, path)
    assert out.count() == 7 and out.filter(F.col("doc_id").isNull()).count() == 2


def test_quality_stage_keeps_what_the_judge_keeps(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    judged = fertility.judge_documents(docs, labels).filter("kept").select("doc_id")
    kept = fertility.keep_good(docs, labels)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    assert sorted(judged.collect()) == sorted(kept.select("doc_id").collect())
    assert kept.exceptAll(docs).isEmpty()
