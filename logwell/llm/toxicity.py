"""Toxicity scores from a learned lexicon, matched with one misspelling and weighed by context."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.llm.common import kept_in_worker, read_documents, stored, whole_text

REJECT_FROM = 0.7
TRAINING_ROWS = 10_000
STEM_LETTERS = (4, 5, 6, 7, 8)
FUZZY_LETTERS = 5
CACHED_WORDS = 150_000
WORD = re.compile(r"[^\W\d_]+")
QUOTED_WEIGHT = 0.25
CONTEXT_WORDS = 6
# Words that report or discuss a term instead of aiming it at someone.
REPORTING = frozenset("quote quoted quotes said says wrote writes called word term phrase reported".split())
QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“"}


class Lexicon(NamedTuple):
    """Terms with the share of their documents that are toxic; a term ending in * matches any ending."""

    terms: tuple[tuple[str, float], ...]
    lookalikes: frozenset[str] = frozenset()


class LexiconAutomaton:
    """A Levenshtein automaton of one edit run over the trie of the terms.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to. States and their transitions are made when first needed, so a
    word costs one lookup per letter, and most words die after a few.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, int] = {}
        for i, (term, _) in enumerate(lexicon.terms):
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.term[node] = i
        self.next: dict[frozenset, dict[str, frozenset]] = defaultdict(dict)
        self.start = self._close({(0, 0)})

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by letters that the text leaves out."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits
                                  for letter, child in self.children[node].items() if letter != "*"})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for other, child in self.children[node].items() if other != "*")
        return self._close(out)

    def match(self, word: str) -> tuple[int, int] | None:
        """(term index, edits) of the best term for a word."""
        state = self.start
        for letter in word:
            for node, edits in state:
                if not edits and "*" in self.children[node]:
                    return self.term[self.children[node]["*"]], 0
            known = self.next[state]
            if letter not in known:
                known[letter] = self._step(state, letter)
            state = known[letter]
            if not state:
                return None
        ends = [(edits, self.term[node]) for node, edits in state if node in self.term]
        ends = [(e, t) for e, t in ends if not e or (
            len(self.lexicon.terms[t][0]) >= FUZZY_LETTERS and word not in self.lexicon.lookalikes)]
        return min(ends)[::-1] if ends else None


def _is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands inside quotation marks or close behind a reporting word."""
    before, after = text[max(0, start - 120):start], text[end:end + 120]
    for left, right in QUOTES.items():
        inside = before.count(left) % 2 if left == right else before.rfind(left) > before.rfind(right)
        if inside and right in after:
            return True
    return any(w in REPORTING for w in WORD.findall(before)[-CONTEXT_WORDS:])


class ToxicityScorer:
    """Scores texts from 0 to 1 by the distinct lexicon terms they use and how they use them."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = LexiconAutomaton(lexicon)
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[int, int]] = {}

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        words = set(WORD.findall(text))
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for word in words - self.seen:
            if found := self.automaton.match(word):
                self.hits[word] = found
        self.seen |= words
        used = words & self.hits.keys()
        if not used:
            return 0.0
        weight: dict[int, float] = {}
        for hit in WORD.finditer(text):
            if hit[0] in used:
                term, edits = self.hits[hit[0]]
                if weight.get(term, 0) < 0.9:
                    way = (0.9 if edits else 1.0) * (QUOTED_WEIGHT if _is_quoted(text, *hit.span()) else 1.0)
                    weight[term] = max(weight.get(term, 0), way)
        clean = 1.0
        for term, way in weight.items():
            clean *= 1 - way * self.automaton.lexicon.terms[term][1]
        return 1 - clean


def toxicity_column(text: str, lexicon: Lexicon):
    """The toxicity score of a text column: a double from 0 to 1, 0 for null and empty texts."""
    @F.pandas_udf("double")
    def column(texts: pd.Series) -> pd.Series:
        scorer = kept_in_worker(lexicon, lambda: ToxicityScorer(lexicon))
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return column(F.col(text))


def learn_lexicon(labelled: DataFrame, min_share: float = 0.02, min_docs: int = 3, max_terms: int = 2000) -> Lexicon:
    """Words and word stems that mark toxic texts, from rows (text, toxic).

    Counts documents per word and per stem of four to eight letters. A term is
    kept if at least ``min_share`` of the toxic texts and ``min_docs`` use it and
    under a twentieth as many clean ones, set against their numbers. A stem is
    kept only where it finds clearly more than any one word. Clean words one edit
    from a term are remembered as lookalikes. Without toxic rows the lexicon is empty.
    """
    words = stored(labelled.where("toxic IS NOT NULL").select("toxic", F.array_distinct(
        F.split(F.lower(whole_text()), r"[^\p{L}\p{M}]+")).alias("words")), "labelled-words")
    totals = words.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_docs, clean_docs = totals[0] or 0, totals[1] or 0
    if not toxic_docs:
        return Lexicon(())
    stems = [F.expr(f"transform(filter(words, w -> length(w) > {n}), w -> concat(substring(w, 1, {n}), '*'))")
             for n in STEM_LETTERS]
    counts = words.select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")).where(
        "length(term) > 3").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    least = max(min_docs, min_share * toxic_docs)
    rows = counts.where((F.col("toxic") >= least) & (F.col("clean") / max(1, clean_docs) <= F.col("toxic") / toxic_docs / 20)) \
        .orderBy(F.desc("toxic"), "term").limit(max_terms).collect()
    terms = _choose_terms({r["term"]: (r["toxic"], r["clean"] * toxic_docs / max(1, clean_docs)) for r in rows})
    rough = Lexicon(terms)

    def near(batches):
        automaton = LexiconAutomaton(rough)
        for batch in batches:
            yield batch[[bool((found := automaton.match(w)) and found[1]) for w in batch["term"]]]

    clean_words = counts.where("clean > 0 AND NOT endswith(term, '*')").select("term")
    return Lexicon(terms, frozenset(r["term"] for r in clean_words.mapInPandas(near, "term string").collect()))


def _choose_terms(found: dict[str, tuple[int, float]]) -> tuple[tuple[str, float], ...]:
    """Whole words, and stems that cover clearly more documents than any longer term does."""
    chosen: dict[str, float] = {}
    for term, (toxic, clean) in sorted(found.items(), key=lambda x: len(x[0])):
        stem = term.rstrip("*")
        longer = [n for t, (n, _) in found.items() if t != term and t.startswith(stem)]
        covered = any(t.endswith("*") and stem.startswith(t[:-1]) for t in chosen)
        if not covered and (term == stem or toxic > 1.2 * max(longer, default=0)):
            chosen[term] = (toxic + 1) / (toxic + clean + 2)
    return tuple(sorted(chosen.items()))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents outside the held-out third, chosen by a hash of their id."""
    own = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out_column())
    own = own.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, rows / max(1, own.count()))
    some = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")


def held_out_column(doc_id: str = "doc_id"):
    """Whether a document is kept apart for measuring: a third of all, by a checksum of the id."""
    crc = F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8"))
    return F.coalesce(crc % 3 == 1, F.lit(False))


def read_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    return learn_lexicon(training_rows(read_documents(spark, tables_dir), labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    score = toxicity_column("text", read_lexicon(spark, tables_dir))
    return read_documents(spark, tables_dir).select(
        "doc_id", held_out_column().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_FROM).cast("int"))
