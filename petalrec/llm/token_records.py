"""Token sequences as length-delimited binary records with a separate offset index.

A shard starts with the width of its token ids in bytes (2 for a vocabulary of up to 65,536
entries, else 4) and then holds one record per document: the payload length (8 bytes,
little-endian), a masked checksum of the length, the doc_id and token ids, and a masked
checksum of these. Its ``.idx`` file lists the byte offset of every record, by which a
shuffled reader seeks them. Checksums are CRC-32 under the usual mask
(rotate right by 15 bits, add a constant), which keeps a checksum stored in data from
checking itself.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, open_shared, read_documents
from petalrec.session import materialize, work_dir

MASK_DELTA = 0xA282EAD8
END_OF_TEXT = 1
MARK = "\0"
# Words whose ids a task remembers; forgetting them only costs time.
KNOWN_WORDS = 500_000
# Bytes of ids that a reader passes on at once.
BATCH_BYTES = 16 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end; damaged or cut records raise ValueError."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError("damaged record payload")
    return body[:size]


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(pieces: list[str], tokenizer, kind: str) -> dict[str, bytes]:
    """Ids of each piece. All are encoded in one text, with a mark between them that is one token."""
    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=kind)

    out = {piece: encode(piece).tobytes() for piece in pieces if MARK in piece}
    rest = [piece for piece in pieces if piece not in out]
    ids, mark = encode(f" {MARK} ".join(rest)), encode(MARK)
    ends = [*np.flatnonzero(ids == mark[0]).tolist(), len(ids)]
    if len(mark) != 1 or len(ends) != max(len(rest), 1):
        raise ValueError("the tokeniser does not keep words apart")
    starts = [0, *(end + 1 for end in ends)]
    return out | {piece: ids[a:b].tobytes() for piece, a, b in zip(rest, starts, ends)}


def encode_texts(texts: list[str], tokenizer, known: dict[str, bytes], kind: str) -> Iterator[bytes]:
    """Ids of each text as numbers of type ``kind``, the end id last.

    No token of these vocabularies spans a space or a line end, so each distinct piece between
    them is encoded once and remembered in ``known``.
    """
    split = [text.replace("\n", " ").split(" ") for text in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    fresh = list({piece for pieces in split for piece in pieces if piece not in known})
    for start in range(0, len(fresh), 512):
        known.update(encode_pieces(fresh[start:start + 512], tokenizer, kind))
    end = np.array([END_OF_TEXT], dtype=kind).tobytes()
    for pieces in split:
        yield b"".join(map(known.__getitem__, pieces)) + end


def write_records(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Write every document's ids in ascending doc_id order; return the shard manifest.

    ``vocabulary`` is a tokeniser file whose tokens never span a space. One shard per range of
    doc_ids. A shard gets a new name on every attempt and counts only once its manifest row is
    stored, so a retried task leaves no double records. Null and empty texts give a record with
    the end id alone; repeated rows and null doc_ids (first in order) keep their records.
    Manifest: shard, path, n_records, n_tokens.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, known = _tokenizer(vocabulary), {}
        width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        files, inner = open_shared(folder)
        files.create_dir(inner, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        records = tokens = 0
        with files.open_output_stream(f"{inner}/{name}.bin") as out, \
                files.open_output_stream(f"{inner}/{name}.idx") as index:
            out.write(struct.pack("<I", width))
            at = 4
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.iloc[start:start + 256]
                    texts = [text or "" for text in part["text"]]
                    for doc_id, ids in zip(part["doc_id"], encode_texts(texts, tokenizer, known, f"<u{width}")):
                        # The doc_id leads the payload, behind a flag for null.
                        has_id = not pd.isna(doc_id)
                        record = frame(struct.pack("<?q", has_id, int(doc_id) if has_id else 0) + ids)
                        out.write(record)
                        index.write(struct.pack("<Q", at))
                        at += len(record)
                        records += 1
                        tokens += len(ids) // width
        if records:
            yield pd.DataFrame({"shard": [shard], "path": [f"{folder}/{name}"],
                                "n_records": [records], "n_tokens": [tokens]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return materialize(map_rows(ordered, write, "shard int, path string, n_records long, n_tokens long"))


def unpack(payload: bytes, width: int) -> tuple[int | None, bytes]:
    """doc_id and ids, widened to 32 bits."""
    has_id, doc_id = struct.unpack("<?q", payload[:9])
    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=9).astype("<u4")
    return doc_id if has_id else None, ids.tobytes()


def in_batches(rows: Iterator[tuple[int | None, int, bytes]], place: str) -> Iterator[pd.DataFrame]:
    """Frames of doc_id, ``place`` and ids with about BATCH_BYTES each."""
    def framed(held: list) -> pd.DataFrame:
        return pd.DataFrame(held, columns=["doc_id", place, "ids"]).astype({"doc_id": "Int64", place: "int64"})

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2])
        if size > BATCH_BYTES:
            yield framed(held)
            held, size = [], 0
    yield framed(held)


def read_records(manifest: DataFrame) -> DataFrame:
    """doc_id, start (ids of all records before), ids (32-bit, binary) of every written record."""
    def records(path: str, start: int) -> Iterator[tuple[int | None, int, bytes]]:
        files, inner = open_shared(path)
        with files.open_input_stream(f"{inner}.bin", buffer_size=1 << 20) as stream:
            width = struct.unpack("<I", stream.read(4))[0]
            while (payload := read_frame(stream)) is not None:
                doc_id, ids = unpack(payload, width)
                yield doc_id, start, ids
                start += len(ids) // 4

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                yield from in_batches(records(path, start), "start")

    # One manifest row per shard, so this window is as short as the list of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return map_rows(shards.select("path", "start").repartition(max(1, manifest.count())), read,
                    "doc_id long, start long, ids binary")


def read_shuffled(manifest: DataFrame, seed: int) -> DataFrame:
    """doc_id, place and ids of every written record in an order that ``seed`` sets.

    ``place`` is the sort key of that order over all shards. Each record is found through the
    offset index, so no shard is read as a whole.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ExitStack() as stack:
            @lru_cache(maxsize=None)
            def shard(path: str):
                files, inner = open_shared(path)
                index, data = (stack.enter_context(files.open_input_file(f"{inner}.{end}")) for end in ("idx", "bin"))
                return index, data, struct.unpack("<I", data.read_at(4, 0))[0]

            def records() -> Iterator[tuple[int | None, int, bytes]]:
                for batch in batches:
                    for path, record, place in zip(batch["path"], batch["record"], batch["place"]):
                        index, data, width = shard(path)
                        data.seek(struct.unpack("<Q", index.read_at(8, 8 * record))[0])
                        doc_id, ids = unpack(read_frame(data), width)
                        yield doc_id, place, ids

            yield from in_batches(records(), "place")

    wanted = (manifest.withColumn("record", F.explode(F.sequence(F.lit(0), F.col("n_records") - 1)))
              .select("path", "record", F.xxhash64(F.lit(seed), "shard", "record").alias("place")))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(wanted.repartitionByRange(parts, "place").sortWithinPartitions("place"), fetch,
                    "doc_id long, place long, ids binary")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report what a reader finds in the files."""
    manifest = write_records(read_documents(spark, data_dir), default_vocabulary(),
                             work_dir(spark, "token_records"))
    return read_records(manifest).selectExpr(
        "doc_id", "start", "cast(octet_length(ids) / 4 as long) n_tokens", "crc32(ids) ids_crc32")
