"""Spelling variants: words of a corpus that differ from a more frequent one by one letter.

Two such words have almost the same letter counts: their squared distance is 1 after an
inserted or deleted letter and 2 after a replaced one. Words are dealt into blocks by length
and by how many of their letters fall into each of a few letter sets, so partners lie in the
same or a neighbouring block. Within a block, one matrix product gives the distances of all
pairs at once, and the few pairs at most 2 apart are compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.llm.common import map_rows, read_documents
from petalrec.session import materialize, ship_package

LEAST_LENGTH, LEAST_COUNT = 5, 3
# Latin-1 has one byte per letter. Here A-Z become a-z, and all that is no letter becomes a space.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# One in SLIP runs loses a letter, as a stand-in for typing errors.
SLIP = 97
# Sets of letters about equally common in Latin-script languages; all others form one more.
# A block's number is the sum of the counts, each times a power of BASE. Any two neighbouring
# words have numbers that differ by the same amount for the same change, whatever their size.
LETTER_SETS, BASE = ("ehk", "tofz", "asg", "ilcv"), 256
# Letters in one group of words that is compared at once; a short word counts as SHORT.
GROUP_LETTERS, SHORT = 320_000, 16
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def words_of(text: str, start: int) -> list[bytes]:
    """All words with enough letters; where a word's checksum, continued from ``start``, says so, one is lost."""
    words = [w for w in text.encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= LEAST_LENGTH]
    coded = words if text.isascii() else [w if w.isascii() else w.decode("latin-1").encode() for w in words]
    sums = np.fromiter(map(zlib.crc32, coded, repeat(start)), dtype=np.uint32, count=len(words))
    for i in np.flatnonzero(sums % SLIP == 0):
        at = int(sums[i]) % len(words[i])
        words[i] = words[i][:at] + words[i][at + 1:]
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """word and n for every word with enough letters and occurrences in the whole texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.update(words_of(text or "", zlib.crc32(f"{'' if pd.isna(doc_id) else int(doc_id)}:".encode())))
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    def counted(held: Counter[bytes]) -> pd.DataFrame:
        rows = [(word.decode("latin-1"), n) for word, n in held.items() if len(word) >= LEAST_LENGTH]
        return pd.DataFrame(rows, columns=["word", "n"]).astype({"word": object, "n": "int64"})

    return (map_rows(docs.select("doc_id", "text"), run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


def in_groups(words: DataFrame) -> DataFrame:
    """Every word in its own block and, as a guest, in the neighbouring ones.

    A replaced letter moves one count from a set to another, a missing letter lowers one count.
    Of two neighbours only one visits the other, so a pair meets once. A block with too many
    letters is split into parts, and each pair of parts is a group of its own.
    Columns: length and block, one and two (the group), part, guest, word, n.
    """
    length = F.length("word")
    block = sum((length - F.length(F.translate("word", letters, ""))) * BASE ** k
                for k, letters in enumerate(LETTER_SETS))
    # The last set has no part in the number, since the length gives its count.
    powers = [BASE ** k for k in range(len(LETTER_SETS))] + [0]
    moves = [(0, a - b) for k, a in enumerate(powers) for b in powers[k + 1:]] + [(-1, -a) for a in powers]
    places = F.array(*[F.struct((length + longer).alias("length"), (F.col("home") + F.lit(move)).alias("block"),
                                F.lit(guest).alias("guest"))
                       for longer, move, guest in [(0, 0, False)] + [(*m, True) for m in moves]])
    placed = words.withColumn("home", block).select("word", "n", F.inline(places))
    parts = (placed.groupBy("length", "block").agg(
        F.ceil(F.sum(F.greatest(F.length("word"), F.lit(SHORT))) / GROUP_LETTERS).cast("int").alias("parts"),
        F.count_if(~F.col("guest")).alias("own")).filter("own > 0").drop("own"))
    dealt = (placed.join(parts, ["length", "block"])
             .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.select("length", "block", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                        "part", "guest", "word", "n")


def letter_table(words: list[str]) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter of the group stands in each word."""
    known = np.flatnonzero(np.bincount(letters.ravel(), minlength=256)[1:]) + 1
    column = np.full(256, len(known))
    column[known] = np.arange(len(known))
    # Single precision is exact while squares stay below 2**24. The last column takes the fill.
    counts = np.zeros((len(letters), len(known) + 1), dtype=np.float32 if letters.shape[1] < 2048 else np.float64)
    rows = np.arange(len(letters))
    for place in letters.T:
        counts[rows, column[place]] += 1
    return counts[:, :-1]


def one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ by one replaced letter, or by one more in ``b`` where ``longer``."""
    same = a == b
    replaced = (~same).sum(axis=1) == 1
    # With one letter more, a first part agrees in place and all after it agrees one place on.
    head = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    shifted = a[:, :-1] == b[:, 1:]
    tail = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    return np.where(longer, head + tail >= a.shape[1] - 1, replaced)


def near_pairs(words: list[str], guest: np.ndarray, part: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words one edit apart: own words with each other, and with guests.

    ``across`` says that the group holds two parts, of which only pairs between them count.
    """
    letters = letter_table(words)
    length = (letters > 0).sum(axis=1)
    counts = letter_counts(letters)
    square = (counts * counts).sum(axis=1)
    ones = np.ones_like(square)
    right = np.column_stack([counts, ones, square]).T
    own = np.flatnonzero(~guest)
    left = np.column_stack([-2 * counts[own], square[own], ones[own]])
    found = [(np.empty(0, dtype=np.int64),) * 2]
    # A slice of distances stays in the processor's cache.
    step = max(1, 1_000_000 // len(words))
    for start in range(0, len(own), step):
        a, b = np.divmod(np.flatnonzero(left[start:start + step] @ right < 2.5), len(words))
        a = own[start + a]
        keep = (guest[b] | (a < b)) & ((part[a] != part[b]) if across else True)
        a, b = a[keep], b[keep]
        for at in range(0, len(a), 1_000_000):
            x, y = a[at:at + 1_000_000], b[at:at + 1_000_000]
            # Guests are as long as the block's own words or one letter longer.
            near = one_edit(letters[x], letters[y], length[y] > length[x])
            found.append((x[near], y[near]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def neighbours(words: DataFrame) -> DataFrame:
    """word, n_near and best (struct of order, form and form_n) for all words with a near word."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        names, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        a, b = near_pairs(names.tolist(), rows["guest"].to_numpy(), rows["part"].to_numpy(),
                          rows["one"].iloc[0] != rows["two"].iloc[0])
        word, near = np.concatenate([a, b]), np.concatenate([b, a])
        # The place of each word by falling count, then by letters: the least one is the form.
        order = np.lexsort((names, -n))
        place = np.empty(len(n), dtype=np.int64)
        place[order] = np.arange(len(n))
        best = np.full(len(n), len(n), dtype=np.int64)
        np.minimum.at(best, word, place[near])
        some = np.flatnonzero(best < len(n))
        form = order[best[some]]
        return pd.DataFrame({"word": names[some], "n_near": np.bincount(word, minlength=len(n))[some],
                             "form": names[form], "form_n": n[form]})

    ship_package(words.sparkSession)
    found = in_groups(words).groupBy("length", "block", "one", "two").applyInPandas(
        run, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """word and root: the last word that is reached from form to form.

    Each pass doubles the steps taken. A form is at least twice as frequent as its word, so
    there are few.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        if joined.filter("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of distinct words with their counts.

    ``form`` is the most frequent word one edit away (ties: the first by code points) if it
    occurs at least twice as often, else null; ``root`` ends the chain of forms and is the word
    itself where there is none. Words must be in Latin-1. An empty table gives no rows.
    """
    words = materialize(words.select("word", "n"))
    formed = materialize(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.form_n") >= 2 * F.col("n"), F.col("best")).alias("best")))
    roots = follow(formed.filter("best is not null").select("word", "best.form"))
    return formed.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "best.form_n")


def document_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    Null and empty texts have no words; a null doc_id counts as an empty one where letters are
    dropped; repeated rows count each time.
    """
    return group_variants(count_words(read_documents(spark, data_dir)))
