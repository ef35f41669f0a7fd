"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from petalrec.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def variants(spark, counts: dict[str, int]) -> set[tuple]:
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, best string")
    return {tuple(r) for r in spelling.group_variants(table).collect()}


def test_all_pairs(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("aeté") for _ in range(rng.randint(5, 8))) for _ in range(500)}
    words |= {"q" * 40_000, "q" * 39_999 + "z", "q" * 39_999}
    counts = {w: rng.choice([3, 4, 6, 9, 20, 80]) for w in sorted(words)}
    assert variants(spark, counts) == expected(counts)


def test_blocks_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_LETTERS", 200)
    rng = random.Random(8)
    counts = {w: rng.choice([3, 7, 30]) for w in sorted({"".join(rng.choice("aet") for _ in range(6)) for _ in range(200)})}
    assert variants(spark, counts) == expected(counts)


def test_a_chain_leads_to_its_last_word(spark):
    counts = {"a" * k + "b" * (12 - k): 3 * 2 ** k for k in range(12)}
    got = variants(spark, counts)
    assert got == expected(counts) and {r[2] for r in got} == {"a" * 11 + "b"}


def test_words_of_texts(spark):
    texts = ["Straße straße STRASSE Ärger ärger ab", None, "", "Wörter, Wörter; wörter中words " * 300, "lang" * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts * 20)] + [(None, "Wörter words", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    want: Counter[str] = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == want
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
