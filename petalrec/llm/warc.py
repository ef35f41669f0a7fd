"""Zstandard web archives: a dictionary in the leading skippable frame, one frame per record."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, open_shared, read_documents
from petalrec.session import materialize, work_dir

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The dictionary is fitted on an archive's first records: at most this many, and bytes of each.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 20_000, 16_384
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20


def record_bytes(page_id, url, payload: bytes, n_bytes: int, digest: str, refers_to) -> bytes:
    """One record; a revisit names the record it repeats and carries no payload."""
    revisit = refers_to is not None
    headers = [("WARC-Type", "revisit" if revisit else "response"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", " ".join((url or "").split())),
               ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
               ("X-Payload-Length", str(n_bytes)),
               ("Content-Length", str(0 if revisit else len(payload)))]
    if revisit:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and payload; a malformed record raises ValueError."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("header without a colon")
        headers[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "content-length"):
        if name not in headers:
            raise ValueError(f"record without {name}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    return headers, rest[:size]


def fit_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for similar records; empty when there are too few to fit one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one per frame, holding one record in memory."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_MAGIC:
        raise ValueError("archive does not start with a dictionary frame")
    raw = stream.read(struct.unpack("<I", head[4:])[0])
    if raw[:4] == zstandard.FRAME_HEADER:
        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    data = stream.read(READ_BYTES)
    while data:
        one, parts = decoder.decompressobj(), []
        while True:
            parts.append(one.decompress(data))
            if one.eof:
                data = one.unused_data or stream.read(READ_BYTES)
                break
            data = stream.read(READ_BYTES)
            if not data:
                raise ValueError("archive ends inside a record")
        yield b"".join(parts)


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add payload_bytes, payload_digest and refers_to (null for first-hand records).

    Of equal payloads of at least ``min_bytes`` the row with the largest page_id is kept
    in full. Digests are counted before the join and only repeated ones take part in it;
    adaptive execution splits a digest that many pages share.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    latest = (known.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").drop("copies"))
    return known.join(latest, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("latest") != F.coalesce("page_id", F.lit(-1)), F.col("latest"))).drop("latest")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``mark_revisits`` as archives; return their paths.

    Every attempt writes files of its own, and only those whose paths are stored count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, inner = open_shared(folder)
        files.create_dir(inner, recursive=True)
        rows = (record_bytes(*(None if pd.isna(v) else v for v in (r.page_id, r.url)), r.payload or b"",
                             r.payload_bytes, r.payload_digest,
                             None if pd.isna(r.refers_to) else int(r.refers_to))
                for batch in batches
                for r in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples())
        while first := list(islice(rows, SAMPLE_RECORDS)):
            raw = fit_dictionary([r[:SAMPLE_BYTES] for r in first])
            packer = zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{inner}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                size = 0
                for record in first:
                    size += out.write(packer.compress(record)) or len(record)
                while size < ARCHIVE_BYTES and (record := next(rows, None)) is not None:
                    size += out.write(packer.compress(record)) or len(record)
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return materialize(map_rows(records.select("page_id", "url", "payload", "payload_bytes",
                                               "payload_digest", "refers_to"), write, "path string"))


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, checked against their headers.

    Columns: page_id, url, record_type, payload_bytes, payload_digest (hex SHA-1),
    refers_to, payload (empty for revisits). A response whose payload does not fit its
    length or digest stops the job.
    """
    def row(data: bytes) -> tuple:
        headers, payload = parse_record(data)
        page = headers["warc-record-id"][len("<urn:page:"):-1]
        digest = base64.b32decode(headers["warc-payload-digest"][5:]).hex()
        if headers["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of page {page} differs from its digest")
        source = headers.get("warc-refers-to")
        return (int(page) if page else None, headers["warc-target-uri"], headers["warc-type"],
                int(headers["x-payload-length"]), digest,
                int(source[len("<urn:page:"):-1]) if source else None, payload)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for batch in batches:
            for path in batch["path"]:
                files, inner = open_shared(path)
                with files.open_input_stream(inner) as stream:
                    rows = map(row, read_archive(stream))
                    while part := list(islice(rows, 200)):
                        yield pd.DataFrame(part, columns=names).astype(
                            {"page_id": "Int64", "refers_to": "Int64"})

    return map_rows(paths.repartition(max(1, paths.count())), read,
                    "page_id long, url string, record_type string, payload_bytes long, "
                    "payload_digest string, refers_to long, payload binary")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and list the records read back."""
    records = mark_revisits(read_documents(spark, data_dir, "pages"))
    return read_archives(write_archives(records, work_dir(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
