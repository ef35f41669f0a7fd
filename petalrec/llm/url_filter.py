"""URL filter: host and path rules, then a list of canonical URLs behind a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host and its subdomains, path prefix, verdict)
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# 64-bit blocks. The filter takes 16 bits a URL up to the most blocks (16 MB as rows);
# a longer list only lets more URLs through to the exact join.
BITS_PER_URL, MOST_BLOCKS, BITS_SET = 16, 1 << 19, 4


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_page(url: Column) -> Column:
    """Host without ``www.`` and default port, and path without closing slashes; the rest goes."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.|:(80|443)?$", ""),
                    F.regexp_replace(url_path(url), r"/+$", ""))


def canonical_url(url: Column) -> Column:
    """The canonical page with the query, if there is one."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.concat(canonical_page(url), query)


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _mask(url: Column) -> Column:
    """The bits of a URL inside its block, from a second hash."""
    code = F.xxhash64(F.lit(1), url)
    mask = F.lit(0).cast("long")
    for k in range(BITS_SET):
        bit = F.shiftrightunsigned(code, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules=tuple(RULES)) -> DataFrame:
    """Verdict for every URL: the longest fitting rule's, else block if listed, else allow.

    ``listed`` has a column ``url``; one with a query stands for itself, one without for the
    page under any query. Returns page_id, host, path, rule, verdict and listed.
    A URL that is null or has no ``://`` has an empty host and path and is allowed.
    """
    parts = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule = verdict = F.lit(None).cast("string")
    # Later branches are tried first, so the longest rule ends up outermost.
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    judged = parts.withColumns({"rule": rule, "ruled": verdict, "key": canonical_url(F.col("url")),
                                "page": canonical_page(F.col("url"))})

    keys = (listed.select(canonical_url(F.col("url")).alias("key"))
            .filter("key != ''").distinct())
    blocks = max(1, min(MOST_BLOCKS, keys.count() * BITS_PER_URL // 64))
    bloom = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    # At most MOST_BLOCKS rows of two numbers, whatever the length of the list.
    def probe(urls: DataFrame, name: str) -> DataFrame:
        mask = _mask(F.col(name))
        return (urls.withColumn("block", _block(F.col(name), blocks)).join(F.broadcast(bloom), "block", "left")
                .withColumn(f"maybe_{name}", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False)))
                .drop("block", "bits"))

    probed = probe(probe(judged, "key"), "page").withColumn("possible", F.expr("maybe_key or maybe_page"))
    hits = (probed.filter("possible").join(keys.withColumn("one", F.lit(True)), "key", "left")
            .join(keys.select(F.col("key").alias("page"), F.lit(True).alias("all")), "page", "left")
            .withColumn("listed", F.coalesce("one", "all")).drop("one", "all"))
    rest = probed.filter("not possible").withColumn("listed", F.lit(False))
    listed_too = F.coalesce("listed", F.lit(False))
    return hits.unionByName(rest).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(listed_too, "block").otherwise("allow")).alias("verdict"),
        listed_too.alias("listed"))
