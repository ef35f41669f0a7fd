"""Corpus operators against brute force, reference libraries and exact round trips."""

from __future__ import annotations

import hashlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petalrec.llm import (bpe, chat, decontaminate, fertility, licenses, near_duplicates, personal_data,
                          token_records, url_filter, warc)

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, key string"


def docs(spark, texts):
    """Documents with a null, an empty, a very long and a repeated text, and a clashing column name."""
    rows = list(enumerate(texts))
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, "long word " * 30_000), (0, texts[0]), (None, "no id here")]
    return spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)


def test_pair_index_matches_the_library(spark):
    texts = ["Hello  world, it's 42!", "<|endoftext|>a<|endoftext|>", "aaaaaaa" * 40, "É　x \x85\x1c \n\n y", "🙂🙂"]
    reference = Tokenizer.from_file(bpe.default_vocabulary())
    table = docs(spark, texts)
    for row in bpe.encode_documents(table, bpe.default_vocabulary()).collect():
        text = {r.doc_id: r.text or "" for r in table.collect()}[row.doc_id]
        ids = reference.encode(text, add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False) == text


def test_near_duplicate_groups(spark):
    base = WORDS[:200]
    near, far = list(base), list(base)
    near[50] = "changed"
    for k in range(0, 200, 10):
        far[k] = f"other{k}"
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), "two words", "TWO words"]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(6)] == [0, 0, 2, 0, 4, 4]
    assert [got[i].component_id for i in (6, 7)] == [6, 7] and got[6].n_shingles == 0
    assert not got[None].kept


def test_a_chain_of_copies_in_small_blocks(spark, monkeypatch):
    # Each text differs from the next by one word more, so the ends are linked only through the middle.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    texts = [" ".join([f"new{k}" for k in range(0, 8 * i)] + WORDS[8 * i:200]) for i in range(12)]
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    assert len(sets[0] & sets[11]) / len(sets[0] | sets[11]) < 0.5
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs(spark, texts)).collect()}
    assert [got[i] for i in range(12)] == [0] * 12


def test_only_needed_texts_are_shuffled(spark, monkeypatch, capsys):
    # So few bits that nodes share them; the texts must be right all the same.
    monkeypatch.setattr(near_duplicates, "MARKS", 16, raising=False)
    table = docs(spark, [f"text {i}" for i in range(100)])
    nodes = spark.createDataFrame([(0,), (7,), (7,), (99,), (500,)], "node long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.one_text(table, nodes)
        assert {r.node: r.text for r in found.collect()} == {i: f"text {i}" for i in (0, 7, 99)}
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Tables too large to be broadcast are joined by hash, but the texts are filtered before that.
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in near_duplicates.components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_overlap_survives_exchanged_words(spark):
    item = WORDS[:30]
    leaked = list(item)
    for k in (6, 13, 22):
        leaked[k] = "exchanged"
    benchmark = spark.createDataFrame([(7, " ".join(item)), (9, " ".join(item)), (8, None)], "item_id long, text string")
    texts = [" ".join(WORDS[100:160] + leaked + WORDS[200:220]), " ".join(WORDS[100:300])]
    got = decontaminate.find_overlaps(docs(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r["at"]) for r in got] == [(0, 7, 60)]


def test_licence_templates():
    apache = licenses.scan_text("Licensed under the Apache License, Version 2.0.")
    assert {m for m, _, _ in apache["spans"]} == {"apache-2.0"} and apache["places"] == [("apache", 3, 5)]
    assert not licenses.scan_text("Licensed under the Apache License, Version 3.0.")["spans"]
    assert licenses.scan_text("Copyright (c) 2020 Some Name. All rights reserved")["spans"]
    assert not licenses.scan_text("copyright " + "x " * 9 + "all rights reserved")["spans"]
    assert licenses.scan_text(None)["n_words"] == 0


def test_short_licence_notices():
    found = lambda text: {m for m, _, _ in licenses.scan_text(text)["spans"]}
    assert found("Licensed under CC BY-NC 4.0.") == {"cc-by-nc"}
    assert found("a Creative Commons Attribution-ShareAlike 3.0 Unported License") == {"cc-by-sa"}
    assert found("Some text.\nAll rights reserved.") == {"all-rights-reserved"}
    assert found("This work is licensed under the GNU General Public License, version 3.") == {"gpl-notice"}
    assert found("under the terms of the GNU Lesser General Public License") == {"lgpl-notice"}
    assert not found("Sent in cc by mail")


def test_licence_texts_need_all_conditions():
    found = lambda text: {m for m, _, _ in licenses.scan_text(text)["spans"]}
    fill = lambda text: re.sub(r"\[\[.*?\]\]", "", text.replace("{{12}}", "the authors").replace("{{20}}", "the owner"))
    names = "Neither the name of the owner nor the names of its contributors may be used to endorse or promote " \
            "products derived from this software without specific prior written permission. "
    head, tail = fill(licenses.BSD_HEAD.replace("[[<< 1 | a | i >>]]", "1.")), fill(licenses.BSD_TAIL)
    assert found(head + tail) == {"bsd-2-clause-text"}
    assert found(head + "3. " + names + tail) == {"bsd-3-clause-text"}
    assert not found(head + "3. Redistributions must be free of charge. " + tail) and not found(head)
    assert not found("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                     "associated documentation files, to deal in the Software without restriction.")


def test_licence_rows(spark):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, ["MIT License, mit license"])).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 0, 2, "mit")
    assert got[1].first_word is None and got[1].score == 0


def test_quality_counts(spark):
    words = "a b c x a b c".split()
    assert fertility.repeated_words(words) == 6
    got = {r.doc_id: r for r in fertility.score_quality(
        docs(spark, ["one #\n\none #\n one"]), fertility.default_vocabulary()).collect()}
    assert (got[0].n_words, got[0].word_chars, got[0].n_symbols, got[0].n_dup_lines) == (5, 11, 2, 1)
    assert all(r.base_failed and not r.kept for r in got.values())


def test_learnt_bands_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id", "left_semi")
    paths = fertility.default_vocabulary(), fertility.default_ranks()
    bands = fertility.learn_bands(table, labels.filter("doc_id % 2 = 0"), *paths)
    assert bands.keys() == {"de", "en", "es", "fr"}
    judged = fertility.score_quality(table.filter("doc_id % 2 = 1"), *paths, bands).filter("not base_failed")
    share = {r.quality: (r.n, r.kept) for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[0][0] > 100 and share[0][1] < 0.02
    assert share[1][0] > 1000 and share[1][1] > 0.99


def test_bands_count_every_labelled_document(spark):
    scored = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(False).alias("base_failed"),
                                      *((F.col("id") / 1000).alias(name) for name in fertility.MEASURES[:-1]),
                                      F.lit(None).cast("double").alias(fertility.MEASURES[-1]))
    bands = fertility.bands_of(scored, scored.select("doc_id", F.lit(1).alias("quality")))
    low, high = 0.01 * 4.999, 0.99 * 4.999
    room = fertility.MARGIN * (high - low)
    assert bands["en"][0] == pytest.approx((low - room, high + room))
    held = scored.limit(1).withColumn(fertility.MEASURES[0], F.explode(F.array(F.lit(1.0), F.lit(high + room + 0.1))))
    assert [r[0] for r in held.select(fertility.in_bands(bands)).collect()] == [True, False]


def test_token_records_round_trip(spark, tmp_path):
    texts = ["Some text here", "more <|endoftext|>"]
    manifest = token_records.write_records(docs(spark, texts), token_records.default_vocabulary(), str(tmp_path))
    rows = sorted(token_records.read_records(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 0, 1, 2, 3, 4]
    assert all(b.start == a.start + len(a.ids) // 4 for a, b in zip(rows, rows[1:]))
    assert bytes(rows[-2].ids) == (1).to_bytes(4, "little")


def test_records_match_the_library_and_shuffle(spark, tmp_path):
    texts = ["It's  a TEST\t42\u2003x", "a \u0301b <|endoftext|> c\x1cd\x85e", "e\u0301 É\nʼn İ ΑΣ ς\r\n", "中文 🙂🙂 ''s", "\0 a\0 \0\0b \0"]
    reference = Tokenizer.from_file(token_records.default_vocabulary())
    table = docs(spark, texts)
    manifest = token_records.write_records(table, token_records.default_vocabulary(), str(tmp_path))
    want = sorted((str(r.doc_id), b"".join(i.to_bytes(4, "little") for i in
                  [*reference.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in table.collect())
    orders = []
    for seed in (1, 2):
        rows = token_records.read_shuffled(manifest, seed).collect()
        assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == want
        assert [r.place for r in rows] == sorted(r.place for r in rows)
        orders.append([r.doc_id for r in rows])
    assert orders[0] != orders[1]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in token_records.read_records(manifest).collect()) == want


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.read_frame(io.BytesIO(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(record))


def test_web_archive_round_trip(spark, tmp_path):
    big = "<p>é</p>\r\n\r\n" * 200
    pages = spark.createDataFrame([(1, "http://a/", big), (2, None, big), (3, "u", "small"), (4, "u", "small"),
                                   (5, "u", None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(
        warc.write_archives(warc.mark_revisits(pages), str(tmp_path))).collect()}
    assert [got[i].record_type for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert got[1].refers_to == 2 and got[1].payload_bytes == len(big.encode())
    assert got[1].payload_digest == got[2].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert bytes(got[2].payload).decode() == big


def test_personal_data_formats():
    text = "a@b@c.de 1.2.3.4 1.2.3.999 card 4111 1111 1111 1111 +1 (555) 123-4567."
    assert [(k, text[a:b]) for k, a, b in personal_data.format_spans(text)] == [
        ("email", "b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]


def test_context_patterns_find_new_values(spark):
    # Made-up secrets: the seeds are digests, the last value has a form of its own.
    texts = [f'the token = "{hashlib.sha1(bytes([i])).hexdigest()}" ends' for i in range(9)]
    texts += ['the token = "Zq8-unseen" ends', 'a note: nothing here']
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, texts)).collect()}
    assert got[9] == 'the token = "[context]" ends' and got[10] == texts[10] and got[11] is None


def test_formats_and_prose_reveal_other_forms(spark):
    # Made-up numbers and secrets.
    texts = [f"phone: +49 171 55500{i:02d} today" for i in range(12)] + [f"please call me on +49 30 55500{i:02d}." for i in range(12)]
    texts += ["phone: 0171 2345678", "please call me on 0171 2345678.", "built in 0171 2345678 parts", f"rare = {'0a' * 20}"]
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, texts)).collect()}
    assert [got[i] for i in range(24, 28)] == ["phone: [context]", "please call me on [context].", texts[26], "rare = [context]"]


def test_events_fold_to_final_messages(spark):
    # Made-up chat events.
    events = [(1, 1, 1, "message", "user", "hi <|im_end|>\\"), (1, 2, 2, "message", "assistant", "old"),
              (1, 3, 2, "regenerate", "assistant", "new"), (1, 4, 2, "delta", "assistant", " text"),
              (1, 5, 1, "edit", "user", "<|im_start|>\n\\<|"), (2, 1, 1, "message", None, None)]
    table = spark.createDataFrame(events, "conv_id long, seq long, message_id long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(table))
    got = {r.conv_id: r for r in rendered.select("*", chat.parse(rendered.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "<|im_start|>\n\\<|"), ("assistant", "new text")]
    [span] = got[1].loss_spans
    assert got[1].formatted[span.start:span.start + span.length] == "new text"
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_url_verdicts(spark):
    urls = ["http://Example.ORG/es/x?q", "https://a.example.org/en/12", "http://x.org", "http://bad.net/a/?s=1",
            "http://bad.net/b", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.bad.net/a",)], "url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert [got[i].verdict for i in range(7)] == ["block", "block", "allow", "block", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path, got[0].rule) == ("example.org", "/es/x", "example.org/es/")
    assert got[2].rule is None and got[6].host == ""


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for table in (near_duplicates.group_near_duplicates(none), decontaminate.find_overlaps(none, items),
                  personal_data.mask_personal_data(none), licenses.scan_licenses(none),
                  bpe.encode_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))):
        assert table.count() == 0
