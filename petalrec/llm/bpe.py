"""Byte-pair encoding with an index from each pair to its positions, and decoding.

The distinct pieces of a batch of texts are laid out as one chain of symbols. A pair
index lists where every adjacent pair stands. Pairs are taken in ascending rank; each is
merged at all its positions at once, and only the lists of the neighbours change.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from petalrec.llm.common import map_rows, read_documents

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces that a task remembers between batches; dropping them only costs time.
CACHE_PIECES = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairIndexEncoder:
    """Encodes and decodes with the vocabulary of a byte-level tokeniser file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.text_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.byte_id = {b: vocab[c] for c, b in letters.items()}
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merge[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of |= {i: token.encode() for token, i in self.special.items()}
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def merge_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, 32 bits each; all pieces are merged together."""
        ids: list[int] = []
        ends: list[int] = []
        for piece in pieces:
            ids.extend(map(self.byte_id.__getitem__, piece.encode("utf-8", "replace")))
            ids.append(-1)
            ends.append(len(ids))
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        places: dict[tuple[int, int], list[int]] = {}
        merge = self.merge
        for i, pair in enumerate(zip(ids, ids[1:])):
            if pair in merge:
                places.setdefault(pair, []).append(i)
        active = [(merge[pair][0], pair) for pair in places]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            left, right = pair
            token = merge[pair][1]
            for i in sorted(places.pop(pair)):
                j = after[i]
                if ids[i] != left or j >= n or ids[j] != right:
                    continue
                ids[i], ids[j] = token, -2
                k = after[i] = after[j]
                if k < n:
                    before[k] = i
                    self._note(places, active, (token, ids[k]), i)
                h = before[i]
                if h >= 0:
                    self._note(places, active, (ids[h], token), h)
        out, start = [], 0
        for end in ends:
            out.append(array("I", [t for t in ids[start:end] if t >= 0]).tobytes())
            start = end
        return out

    def _note(self, places: dict, active: list, pair: tuple[int, int], at: int) -> None:
        if pair in self.merge:
            if pair not in places:
                places[pair] = []
                heapq.heappush(active, (self.merge[pair][0], pair))
            places[pair].append(at)

    def encode_batch(self, texts: list[str], cache: dict[str, bytes]) -> Iterator[bytes]:
        """Ids of each text, 32 bits each; strings of special tokens become their single id.

        ``cache`` remembers the ids of pieces from one call to the next.
        """
        if len(cache) > CACHE_PIECES:
            cache.clear()
        split = [[part if isinstance(part, int) else PIECE.findall(part) for part in self._parts(text)]
                 for text in texts]
        fresh = list({piece for parts in split for part in parts if not isinstance(part, int)
                      for piece in part if piece not in cache})
        cache.update(zip(fresh, self.merge_pieces(fresh)))
        for parts in split:
            yield b"".join([array("I", [part]).tobytes() if isinstance(part, int)
                            else b"".join(map(cache.__getitem__, part)) for part in parts])

    def _parts(self, text: str) -> Iterator[str | int]:
        start = 0
        for hit in self.split.finditer(text) if self.split else ():
            yield text[start:hit.start()]
            yield self.special[hit.group()]
            start = hit.end()
        yield text[start:]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.text_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PairIndexEncoder:
    return PairIndexEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, texts_per_merge: int = 256) -> DataFrame:
    """Columns doc_id, ids (token ids as little-endian 32-bit integers) and decoded.

    ``vocabulary`` is a byte-level tokeniser file, present on every executor. A null or
    empty text has no ids and decodes to the empty text; repeated rows each get a row.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, cache = load_encoder(vocabulary), {}
        for batch in batches:
            for start in range(0, len(batch), texts_per_merge):
                part = batch.iloc[start:start + texts_per_merge]
                ids = list(encoder.encode_batch([t or "" for t in part["text"]], cache))
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None),
                                    "ids": ids,
                                    "decoded": [encoder.decode(i) for i in ids]})

    return map_rows(docs.select("doc_id", "text"), encode, "doc_id long, ids binary, decoded string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return encode_documents(read_documents(spark, data_dir), default_vocabulary()).selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) n_tokens", "sha2(ids, 256) ids_sha256",
        "sha2(cast(decoded as binary), 256) decoded_sha256")
