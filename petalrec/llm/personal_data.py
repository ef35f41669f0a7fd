"""Personal data: fixed formats, and identifiers found by bootstrapped context patterns.

Formats (email, ip, card, phone) are matched directly. They and long hex digests seed a
graph of lexical patterns (the label and marks before a value, such as ``token = "``, or the
words before and after it) and the values seen there. Scores pass between patterns and
values over the whole corpus; patterns that end up trusted reveal values of other forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import keyed_rows, map_rows, read_documents, row_key
from petalrec.session import materialize, ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only; later starts cannot do better.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A value is a number in groups or a word of at least six characters. Behind a label, a word and
# marks with at least one of : = #, it may have any form; elsewhere it has a digit.
NUMBER = r"\(?[0-9][0-9 ()/-]{4,}[0-9](?!\w)"
LEAD = re.compile(r"(?<!\w)\w{2,30}[ \"']{0,3}[:=#][ :=#\"']{0,4}(" + NUMBER + r"|[A-Za-z0-9_.+/-]{6,})")
VALUE = re.compile(r"(?<![\w.+/(-])(?:" + NUMBER + r"|(?=[A-Za-z_.+/-]{0,40}[0-9])[A-Za-z0-9_.+/-]{6,})")
LABEL = re.compile(r"(?<!\w)(\w{2,30})([ \"']{0,3}[:=#][ :=#\"']{0,4})$")
BEFORE = re.compile(r"(?<!\w)(\w{1,30})\W{1,3}(\w{1,30})\W{1,3}$")
AFTER = re.compile(r"\W{1,3}(\w{1,30})\W{1,3}(\w{1,30})(?!\w)")
SEED = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
# Passes over the graph, and the share of a pattern's values that must be of one kind, as the
# lower end of the 95 % interval (Wilson), so that a few values alone prove little.
PASSES, LEAST_SHARE, Z = 3, 0.5, 1.96


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything with a known format, by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return spans


def contexts(text: str, start: int, end: int) -> tuple[list[str], bool]:
    """Patterns around a value, and whether a label stands before it."""
    before = text[max(0, start - 70):start]
    label = LABEL.search(before)
    if label:
        found = [label[1].lower() + " " + re.sub(r"\s", "", label[2])]
    else:
        words = BEFORE.search(before)
        found = [f"{words[1]} {words[2]} _".lower()] if words else []
    words = AFTER.match(text, end)
    return found + ([f"_ {words[1]} {words[2]}".lower()] if words else []), label is not None


def find_leads(text: str, formats: list[tuple[str, int, int]]) -> list[dict]:
    """Every value with each of its patterns; ``kind`` is null where the form does not tell it."""
    taken = sorted((a, b) for _, a, b in formats)
    values, k, reached = [(kind, a, b) for kind, a, b in formats], 0, 0
    for a, b in sorted({m.span(1) for m in LEAD.finditer(text)} | {m.span() for m in VALUE.finditer(text)}):
        while k < len(taken) and taken[k][0] < b:
            reached, k = max(reached, taken[k][1]), k + 1
        if reached <= a:
            values.append(("secret" if SEED.fullmatch(text, a, b) else None, a, b))
            reached = b
    leads = []
    for kind, a, b in values:
        patterns, labelled = contexts(text, a, b)
        leads += [{"pattern": p, "value": text[a:b], "kind": kind, "sure": kind == "secret" and labelled,
                   "start": a, "end": b} for p in patterns]
    return leads


def scan(docs: DataFrame) -> DataFrame:
    """Format spans and labelled values of every text, without the text itself."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, leads = [], []
            for text in batch["text"]:
                text = text or ""
                found = format_spans(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                leads.append(find_leads(text, found))
            yield batch[["doc_id", "key", "check"]].astype({"doc_id": "Int64"}).assign(spans=spans, leads=leads)

    keyed = docs.select("doc_id", "text", *row_key())
    return map_rows(keyed, run, "doc_id long, key long, check int, spans array<struct<kind:string,start:int,end:int>>, "
                                "leads array<struct<pattern:string,value:string,kind:string,sure:boolean,start:int,end:int>>")


def trusted_patterns(leads: DataFrame) -> DataFrame:
    """Patterns whose values are mostly of one kind, from columns pattern, value and kind."""
    edges = materialize(leads.groupBy("pattern", "value").agg(F.max("kind").alias("seed")))
    totals = materialize(edges.groupBy("pattern").agg(F.count("*").alias("n")))
    seeds = edges.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    values = seeds
    for step in range(PASSES):
        share, n = F.col("good") / F.col("n"), F.col("n")
        bound = (share + Z * Z / (2 * n) - Z * F.sqrt(share * (1 - share) / n + Z * Z / (4 * n * n))) / (1 + Z * Z / n)
        patterns = (edges.join(values, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("good"))
                    .join(totals, "pattern").select("pattern", "kind", bound.alias("trust")))
        if step < PASSES - 1:
            # A value is as sure as its best pattern; seeds stay certain.
            values = materialize(seeds.unionByName(edges.filter("seed is null").join(patterns, "pattern").groupBy("value", "kind")
                                                   .agg(F.max("trust").alias("score"))))
    return patterns.filter(F.col("trust") >= LEAST_SHARE).select("pattern").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, key, check, spans: all personal data of each row, by kind, then start.

    Spans are code points with an exclusive end; values found by context have the kind
    ``context`` and never overlap a format span. Null and empty texts have no spans.
    """
    scanned = materialize(scan(docs))
    leads = scanned.select("key", "check", F.inline("leads"))
    trusted = trusted_patterns(leads).withColumn("trusted", F.lit(True))
    more = (leads.filter(F.col("kind").isNull() | (F.col("kind") == "secret")).join(trusted, "pattern", "left")
            .filter("sure or trusted").groupBy("key", "check")
            .agg(F.sort_array(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("more")))
    return scanned.join(more, ["key", "check"], "left").select(
        "doc_id", "key", "check", F.when(F.col("more").isNull(), F.col("spans"))
        .otherwise(F.concat("spans", "more")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every span of ``text`` replaced by its kind in brackets.

    Null texts stay null. Rows are told apart by doc_id and text, so null and repeated ids do
    no harm, and other columns may have any name.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        # Spark also evaluates rows without spans here, so they pass unchanged.
        return pd.Series([text if found is None else masked(text, found)
                          for text, found in zip(texts, spans)], dtype=object)

    found = (find_personal_data(docs).filter(F.size("spans") > 0).dropDuplicates(["key", "check"])
             .select("key", "check", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
                     .alias("found")))
    rows = keyed_rows(docs).join(found, ["key", "check"], "left")
    return rows.select(F.col("row").withField("text", mask("row.text", "found")).alias("row")).select("row.*")


def masked(text: str, spans: list[str]) -> str:
    """Replace ``kind:start:end`` spans; of overlapping ones the first kind is named."""
    out, at = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans)):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = find_personal_data(read_documents(spark, data_dir))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*KINDS))).cast("binary"), 256)
                        .alias("base_sha256"), joined(F.col("spans")).alias("spans"))
