"""Short benchmark items, listed URLs with a query, and events of no kind."""

from __future__ import annotations

from petalrec.llm.chat import fold_events
from petalrec.llm.decontaminate import find_overlaps
from petalrec.llm.url_filter import judge_urls


def test_short_items_are_found_as_exact_copies(spark):
    docs = spark.createDataFrame([(1, "so: who wrote the first sonnet? nobody"), (2, "who wrote the last sonnet"),
                                  (3, "yes it is"), (4, "How far is the moon from here"), (5, None), (6, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, "Who wrote the first sonnet?"), (11, "yes"), (12, "how far is the moon"),
                                   (13, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_same, r.at) for r in find_overlaps(docs, items).collect()}
    assert found == {(1, 10, 5, 1), (4, 12, 5, 0)}


def test_a_listed_url_blocks_its_own_query_and_any_default_port(spark):
    urls = ["http://bad.net/view.php?id=1#top", "http://bad.net/view.php?id=7", "https://www.bad.net:443/a/",
            "http://bad.net:8080/a", "http://bad.net/a?x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("https://bad.net/view.php?id=1",), ("http://bad.net:80/a",), (None,)], "url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, listed).collect()}
    assert [verdicts[i] for i in range(len(urls))] == ["block", "allow", "block", "allow", "block", "allow"]


def test_an_event_of_no_kind_is_a_message(spark):
    # Made-up chat events.
    log = spark.createDataFrame([(1, 1, 1, None, "user", "hi"), (1, 2, 1, "delta", "user", " there")],
                                "conv_id long, seq long, message_id long, kind string, role string, text string")
    assert [r.text for r in fold_events(log).collect()] == ["hi there"]
