"""The Merkle manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from petalrec.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, at int, path string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text: str | None) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the digests left and right of its nodes."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    paths[i].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    """doc_id, leaf, subroot, root, proof and whether the changed copy still gives the root."""
    groups = defaultdict(list)
    for row in rows:
        groups[row.lang].append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for group in groups.values():
        group.sort(key=lambda x: x[:3])
    subtrees = {lang: tree([x[2] for x in groups[lang]]) for lang in langs}
    root, upper = tree([subtrees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for (_, _, node, row), path in zip(groups[lang], subtrees[lang][1]):
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
            damaged = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0
            changed = damaged and row.text is not None and lowered != row.text
            out.append((row.doc_id, node, subtrees[lang][0], root,
                        digest("".join(a + b for a, b in path + above)), not changed))
    return out


def check(spark, tmp_path, rows) -> None:
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified)
           for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(table.collect()), key=str)


def test_trees_of_every_shape(spark, tmp_path):
    # One, eight, nine and 73 leaves; null and empty fields; a repeated row; clashing column names.
    sizes = {"é": 1, "de": 8, "": 9, "en": 73, None: 3}
    rows = [(i, "s", lang, None if i % 5 else i, [None, "", "Text É", f"A{i}"][i % 4], "x", 7, "y")
            for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "s", "en", 1, "Same", "x", 7, "y")] * 2 + [(None, None, "en", None, "No id", "x", 7, "y")]
    check(spark, tmp_path, rows)


def test_runs_meet_across_windows_and_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "STRETCH", 16)
    check(spark, tmp_path, [(i, "s", "en", i, "T" * (i % 3) * (1 if i else 100_000), "x", 7, "y") for i in range(300)])


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "x", "", 1, "")], SCHEMA)
    assert manifest.build_manifest(one.limit(0)).count() == 0
    [row] = manifest.build_manifest(one, F.lit("changed")).collect()
    assert row.leaf == row.subroot == row.root != row.refolded and row.path == []
