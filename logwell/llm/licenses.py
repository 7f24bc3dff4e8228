"""License notices in documents: known phrases, and templates with optional and replaceable wording."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logwell.llm.common import read_documents

# Bytes that belong to a word: digits, letters (lower-cased) and everything beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Markup: [[...]] may be missing; {{n}} stands for up to n words of any kind. A license can have several wordings.
TEMPLATES: dict[str, str | list[str]] = {
    "mit-notice": "under the [[terms of the]] MIT License",
    "apache-2.0": """licensed under the Apache License [[,]] Version 2.0 [[(the "License"); you may not use this
        {{2}} except in compliance with the License. You may obtain a copy of the License at {{12}}]]""",
    "gpl-3.0": "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]]"
               " [[,]] [[either]] version 3",
    "gpl-2.0": "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]]"
               " [[,]] [[either]] version 2",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the {{2}}), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
        included in all copies or substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "bsd-notice": "under [[the terms of]] [[the]] [[a]] [[new]] [[modified]] [[simplified]] BSD [[{{1}} clause]] [[style]] License",
    "lgpl": ["under the [[terms of the]] GNU Lesser General Public License",
             "under the [[terms of the]] GNU Library General Public License"],
    "agpl": "under the [[terms of the]] GNU Affero General Public License",
    "gfdl": "under the [[terms of the]] GNU Free Documentation License",
    "mpl-2.0": ["under the [[terms of the]] Mozilla Public License [[v]] [[version]] 2.0",
                "subject to the terms of the Mozilla Public License [[v]] [[version]] 2.0"],
    "epl": "under the [[terms of the]] Eclipse Public License",
    "boost": "under the [[terms of the]] Boost Software License",
    "artistic": "under the [[terms of the]] Artistic License",
    "isc": """Permission to use, copy, modify, and [[/or]] distribute this software for any purpose with or without fee is
        hereby granted""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software""",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0": ["under [[the]] [[a]] [[Creative Commons]] CC0", "CC0 1.0", "Creative Commons Zero",
            "creativecommons.org/publicdomain/zero"],
    "cc": "under a Creative Commons License",
}

# The Creative Commons licenses by their conditions, each with its spellings.
CONDITIONS = {"nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share Alike"],
              "nd": ["NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs"]}
for _terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
    _short = " ".join(("BY", *_terms))
    TEMPLATES["-".join(("cc", "by", *_terms))] = [
        *(" ".join(("Creative Commons Attribution", *names)) for names in product(*(CONDITIONS[t] for t in _terms))),
        f"creativecommons.org/licenses/{_short}", f"under [[the]] [[a]] [[Creative Commons]] CC {_short}",
        # "cc by" alone also stands in sentences about mail.
        *([f"CC {_short}"] if _terms else [f"CC BY {version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")])]
# A further condition behind the wording makes it another license.
FURTHER = frozenset(b"".join(words_of(name)) for t, names in CONDITIONS.items() for name in (t, *names))


class Notice(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


class TemplateAutomaton:
    """A template as states over words: state i moves on one word, on any word, or past an optional part."""

    def __init__(self, template: str, not_before: frozenset[bytes] = frozenset()):
        self.not_before, self.required = not_before, set()
        self.moves: list[dict[bytes | None, set[int]]] = [{}]
        self.skips: dict[int, set[int]] = {}
        open_at = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", template, re.S):
            if part == "[[":
                open_at.append(len(self.moves) - 1)
            elif part == "]]":
                self.skips.setdefault(open_at.pop(), set()).add(len(self.moves) - 1)
            elif part.startswith("{{"):
                first = len(self.moves) - 1
                for _ in range(int(part[2:-2])):
                    self._add(None)
                for state in range(first, len(self.moves) - 1):
                    self.skips.setdefault(state, set()).add(len(self.moves) - 1)
            else:
                for word in words_of(part):
                    self._add(word)
                    if not open_at:
                        self.required.add(word)
        self.first = next(iter(self.moves[0]))

    def _add(self, word: bytes | None) -> None:
        self.moves[-1].setdefault(word, set()).add(len(self.moves))
        self.moves.append({})

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's mandatory wording stands at ``start``, word for word."""
        states, last = self._reach({0}), len(self.moves) - 1
        for k in range(start, len(words)):
            if last in states and self.not_before.isdisjoint((words[k], b"".join(words[k:k + 2]))):
                return True
            states = self._reach({s for state in states for key in (words[k], None)
                                  for s in self.moves[state].get(key, ())})
            if not states:
                return False
        return last in states


@lru_cache(1)
def _compiled() -> tuple[list[tuple[list[bytes], str]], list[tuple[str, TemplateAutomaton]]]:
    return ([(words_of(phrase), label) for phrase, label in PHRASES.items()],
            [(label, TemplateAutomaton(text, FURTHER if label.startswith("cc-") else frozenset()))
             for label, texts in TEMPLATES.items() for text in ([texts] if isinstance(texts, str) else texts)])


def scan_text(text: str | None) -> Notice:
    """Phrase places and template labels of one text.

    The score is 1 where a template's whole mandatory wording stands, 0.5 where
    only a phrase does, else 0. Null and empty texts have no words and no labels.
    """
    words = words_of(text)
    known = set(words)
    phrases, templates = _compiled()
    places, base, found = [], set(), set()
    for phrase, label in phrases:
        if known.issuperset(phrase):
            at = [k for k, word in enumerate(words) if word == phrase[0] and words[k:k + len(phrase)] == phrase]
            places += at
            base |= {label} if at else set()
    for label, automaton in templates:
        if label not in found and known.issuperset(automaton.required):
            if any(word == automaton.first and automaton.accepts(words, k) for k, word in enumerate(words)):
                found.add(label)
    return Notice(len(words), len(places), min(places, default=None), max(places, default=None),
                  ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if found else 0.5 if base else 0.0)


NOTICE_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                 "labels string, score double")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its notice; see ``scan_text``.

    Reads doc_id and text only; repeated rows and null ids each give a row, and
    an empty table an empty result.
    """
    def scan(batches):
        for batch in batches:
            rows = [scan_text(t.as_py()) for t in batch["text"]]
            columns = zip(*rows) if rows else [[]] * len(Notice._fields)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", *Notice._fields])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(scan, NOTICE_SCHEMA)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and matched license templates of every document."""
    return scan_licenses(read_documents(spark, tables_dir))
