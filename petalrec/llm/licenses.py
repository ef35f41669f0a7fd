"""Licence scan: templates with optional and replaceable regions, run as token automata.

A template is ordinary licence wording with markup: ``[[ ... ]]`` may be left out,
``<< ... | ... >>`` is one of several wordings, and ``{{n}}`` stands for up to ``n`` words of
any text (names, years). With ``^`` in front it must begin a statement. It is compiled to an
automaton over words. A text carries the licence where all the mandatory words stand in
order with nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from petalrec.llm.common import map_rows, read_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Plain phrases: every place counts, whatever stands around it.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Parts that several templates share.
UNDER = "<< licensed | released | distributed | published | available | provided >> under [[ << the | a | an >> ]]"
GNU = ("<< " + UNDER + " | under the terms of the >> [[terms of the]] gnu {} [[as published by the free software foundation]] "
       "[[either]] [[<< version | v >> << 1 | 2 | 2 0 | 2 1 | 3 | 3 0 >> [[only]] [[of the license]]]] "
       "[[or [[at your option]] any later version]]")
CC_VERSION = "<< 1 0 | 2 0 | 2 5 | 3 0 | 4 0 >>"
# An abbreviation alone may be prose ("cc by mail"), so it needs a version or a grant.
CREATIVE_COMMONS = ("<< " + UNDER + " cc {0} [[" + CC_VERSION + "]] | cc {0} " + CC_VERSION + " | [[" + UNDER + "]] "
                    "creative commons {1} [[" + CC_VERSION + "]] >> [[international]] [[unported]] [[license]]")
NC, SA = "<< noncommercial | non commercial >>", "<< sharealike | share alike >>"
ND = "<< noderivatives | no derivatives | noderivs | no derivs >>"
BSD_HEAD = ("redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met [[<< 1 | a | i >>]] redistributions of source code must retain the above "
            "copyright notice this list of conditions and the following disclaimer [[<< 2 | b | ii >>]] redistributions "
            "in binary form must reproduce the above copyright notice this list of conditions and the following "
            "disclaimer in the documentation and or other materials provided with the distribution ")
BSD_ADVERTISING = ("[[<< 3 | c | iii >>]] all advertising materials mentioning features or use of this software must "
                   "display the following << acknowledgement | acknowledgment >> this product includes software "
                   "developed by {{20}} ")
BSD_NAMES = ("[[<< 3 | 4 | c | d | iii | iv >>]] << neither the << name | names >> of {{20}} nor the names of [[its]] [[their]] "
             "contributors may be used | the << name | names >> of {{20}} may not be used >> to endorse or promote "
             "products derived from this software without specific prior written permission ")
BSD_TAIL = ("this software is provided by {{12}} as is and any express or implied warranties including but not limited to "
            "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
            "shall {{12}} be liable for any direct indirect incidental special exemplary or consequential damages "
            "including but not limited to procurement of substitute goods or services loss of use data or profits or "
            "business interruption however caused and on any theory of liability whether in contract strict liability "
            "or tort including negligence or otherwise arising in any way out of the use of this software even if "
            "advised of the possibility of such damage")
ISC_HEAD = ("permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is "
            "hereby granted ")
ISC_TAIL = ("the software is provided as is and {{12}} << disclaims | disclaim >> all warranties with regard to this "
            "software including all implied warranties of merchantability and fitness in no event shall {{12}} be "
            "liable for any special direct indirect or consequential damages or any damages whatsoever resulting from "
            "loss of use data or profits whether in an action of contract negligence or other tortious action arising "
            "out of or in connection with the use or performance of this software")

# Wording of the public licences' notices and grants, with markup.
TEMPLATES = [
    ("mit-notice", "[[released]] [[licensed]] under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software and associated documentation files [[the software]] to deal in the software "
                 "without restriction including without limitation the rights to use copy modify merge publish "
                 "distribute sublicense and or sell copies of the software and to permit persons to whom the "
                 "software is furnished to do so subject to the following conditions the above copyright notice and "
                 "this permission notice [[including the next paragraph]] shall be included in all copies or "
                 "substantial portions of the software the software is provided as is without warranty of any kind "
                 "express or implied including but not limited to the warranties of merchantability fitness for a "
                 "particular purpose and << noninfringement | non infringement >> in no event shall {{12}} be liable "
                 "for any claim damages or other liability whether in an action of contract tort or otherwise arising "
                 "from out of or in connection with the software or the use or other dealings in the software"),
    ("apache-2.0", "licensed under the apache license version 2 0 [[the license]]"),
    ("gpl-notice", GNU.format("general public license")),
    ("lgpl-notice", GNU.format("<< lesser | library >> general public license")),
    ("agpl-notice", GNU.format("affero general public license")),
    ("mpl-2.0", "subject to the terms of the mozilla public license << v | version >> 2 0"),
    ("bsd-notice", UNDER + " [[terms of the]] [[<< 2 clause | 3 clause | 4 clause | new | simplified | modified >>]] bsd "
                   "[[<< 2 clause | 3 clause | 4 clause >>]] license"),
    ("bsd-2-clause-text", BSD_HEAD + BSD_TAIL),
    ("bsd-3-clause-text", BSD_HEAD + BSD_NAMES + BSD_TAIL),
    ("bsd-4-clause-text", BSD_HEAD + BSD_ADVERTISING + BSD_NAMES + BSD_TAIL),
    ("isc-notice", UNDER + " isc license"),
    ("isc-text", ISC_HEAD + "provided that the above copyright notice and this permission notice appear in all copies "
                 + ISC_TAIL),
    ("0bsd-text", ISC_HEAD + ISC_TAIL),
    ("cc0", "<< cc0 | creative commons zero >> [[1 0]] [[universal]]"),
    ("cc-by", CREATIVE_COMMONS.format("by", "attribution")),
    ("cc-by-sa", CREATIVE_COMMONS.format("by sa", f"attribution {SA}")),
    ("cc-by-nd", CREATIVE_COMMONS.format("by nd", f"attribution {ND}")),
    ("cc-by-nc", CREATIVE_COMMONS.format("by nc", f"attribution {NC}")),
    ("cc-by-nc-sa", CREATIVE_COMMONS.format("by nc sa", f"attribution {NC} {SA}")),
    ("cc-by-nc-nd", CREATIVE_COMMONS.format("by nc nd", f"attribution {NC} {ND}")),
    ("all-rights-reserved", "copyright [[c]] {{8}} all rights reserved"),
    ("all-rights-reserved", "^ all rights reserved"),
]


class Automaton:
    """States are positions between template items; edges read a word, any word, or nothing."""

    def __init__(self, template: str):
        self.words: list[dict[str, int]] = [{}]
        self.any: list[int | None] = [None]
        self.skip: list[list[int]] = [[]]
        self.anchored = template.startswith("^")
        opened: list[int] = []
        choices: list[tuple[int, list[int]]] = []
        state = 0
        for item in re.findall(r"\[\[|\]\]|<<|>>|\||\{\{\d+\}\}|[^\s\[\]{}<>|^]+", template):
            if item == "[[":
                opened.append(state)
            elif item == "<<":
                choices.append((state, []))
                state = self._branch(state)
            elif item == "|":
                choices[-1][1].append(state)
                state = self._branch(choices[-1][0])
            elif item == ">>":
                ends = choices.pop()[1] + [state]
                state = self._state()
                for end in ends:
                    self.skip[end].append(state)
            elif item == "]]":
                # A fresh end state keeps a following region from re-entering this one.
                end = self._state()
                self.skip[state].append(end)
                self.skip[opened.pop()].append(end)
                state = end
            elif item.startswith("{{"):
                count = int(item[2:-2])
                hops = [state] + [self._state() for _ in range(count)]
                end = self._state()
                for a, b in zip(hops, hops[1:]):
                    self.any[a] = b
                for a in hops:
                    self.skip[a].append(end)
                state = end
            else:
                nxt = self._state()
                self.words[state][item] = nxt
                state = nxt
        self.final = state
        self.closure = [self._reach(s) for s in range(len(self.words))]
        self.first = {w for s in self.closure[0] for w in self.words[s]}

    def _state(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.skip.append([])
        return len(self.words) - 1

    def _branch(self, state: int) -> int:
        self.skip[state].append(self._state())
        return self.skip[state][-1]

    def _reach(self, state: int) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for nxt in self.skip[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)

    def match(self, words: list[str], start: int) -> int | None:
        """End (exclusive) of the longest match that begins at ``start``, else None."""
        states, end = self.closure[0], None
        for i in range(start, len(words)):
            states = {t for s in states for n in (self.words[s].get(words[i]), self.any[s])
                      if n is not None for t in self.closure[n]}
            if not states:
                break
            if self.final in states:
                end = i + 1
        return end


@lru_cache(maxsize=8)
def _compile(templates: tuple[tuple[str, str], ...]) -> tuple[list, dict[str, list[int]]]:
    machines = [(label, Automaton(text)) for label, text in templates]
    starts: dict[str, list[int]] = {}
    for k, (_, machine) in enumerate(machines):
        for word in machine.first:
            starts.setdefault(word, []).append(k)
    return machines, starts


def _statement_starts(text: str) -> set[int]:
    """Numbers of the words at which a line or sentence begins."""
    starts, end = {0}, 0
    for i, m in enumerate(WORD.finditer(text)):
        if re.search(r"[.!?:;|\r\n]", text[end:m.start()]):
            starts.add(i)
        end = m.end()
    return starts


def _outermost(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans that do not lie within another: the longest wording names the licence."""
    kept, reached = [], -1
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if span[2] > reached or kept[-1][1:] == span[1:]:
            kept.append(span)
            reached = span[2]
    return kept


def scan_text(text: str | None, phrases=tuple(PHRASES), templates=tuple(TEMPLATES)) -> dict:
    """Matches of one text: phrase places and template spans, as word positions."""
    text = (text or "").translate(LOWER)
    words = WORD.findall(text)
    # A phrase is a template without markup, so both run on the same automata.
    machines, starts = _compile(tuple((label, phrase) for phrase, label in phrases) + tuple(templates))
    places, spans, begins = [], [], None
    if not starts.keys().isdisjoint(words):
        for i, word in enumerate(words):
            for k in starts.get(word, ()):
                end = machines[k][1].match(words, i)
                if end is not None and machines[k][1].anchored:
                    begins = begins or _statement_starts(text)
                    end = end if i in begins else None
                if end is not None:
                    (places if k < len(phrases) else spans).append((machines[k][0], i, end))
    spans = _outermost(spans)
    covered = {i for _, a, b in places + spans for i in range(a, b)}
    return {"n_words": len(words), "places": places, "spans": spans,
            "score": len(covered) / len(words) if words else 0.0}


def scan_licenses(docs: DataFrame, phrases=tuple(PHRASES), templates=tuple(TEMPLATES)) -> DataFrame:
    """Licence labels and their places in every document.

    Columns: doc_id, n_words, n_base (phrase places), first_word and last_word (their
    smallest and largest start; null without one), base_labels, labels, score (share of
    the words that belong to licence wording), matches (label, start and end word).
    A null or empty text has no words, no labels and score 0; repeated rows each get a row.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                r = scan_text(text, phrases, templates)
                at = [a for _, a, _ in r["places"]]
                base = {label for label, _, _ in r["places"]}
                found = base | {label for label, _, _ in r["spans"]}
                rows.append((None if pd.isna(doc_id) else int(doc_id), r["n_words"], len(at),
                             min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                             ",".join(sorted(found)), r["score"],
                             [{"label": m, "start": a, "end": b} for m, a, b in r["places"] + r["spans"]]))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                              "base_labels", "labels", "score", "matches"])
            yield out.astype({c: "Int64" for c in ("doc_id", "first_word", "last_word")})

    return map_rows(docs.select("doc_id", "text"), scan,
                    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double, "
                    "matches array<struct<label:string,start:long,end:long>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or quotes."""
    return scan_licenses(read_documents(spark, data_dir)).drop("matches")
