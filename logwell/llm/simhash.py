"""Near-duplicate documents by SimHash fingerprints compared at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.llm.common import free_name, leaves_no_memory, read_documents, stored
from logwell.llm.components import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# The binary Golay code: 23 bits, every word within 3 bits of exactly one codeword.
GOLAY_BITS, GOLAY_RADIUS, GOLAY_POLYNOMIAL = 23, 3, 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the XXH64 values of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        part = hashes[k:k + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed long."""
    @F.pandas_udf("long")
    @leaves_no_memory
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return column(F.col(text))


def _syndromes(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.int64)
    for bit in range(GOLAY_BITS):
        rest = 1 << bit
        for k in range(bit, 10, -1):
            if rest >> k & 1:
                rest ^= GOLAY_POLYNOMIAL << (k - 11)
        out ^= np.where(words >> bit & 1, rest, 0)
    return out


@lru_cache
def _anchor_patterns(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns that lead from a word to codewords, by the word's syndrome and excess.

    Excess is how many bits the codeword lies beyond the covering radius, at
    least 0. Returns the patterns in order, and where each (syndrome, excess)
    starts and how many it has.
    """
    found = [(sum(1 << b for b in bits), max(0, n - GOLAY_RADIUS))
             for n in range(GOLAY_RADIUS + max_bits + 1) for bits in combinations(range(GOLAY_BITS), n)]
    patterns, excess = np.array(found, np.int64).T
    key = _syndromes(patterns) * (max_bits + 1) + excess
    order = np.argsort(key, kind="stable")
    counts = np.bincount(key, minlength=2048 * (max_bits + 1))
    return patterns[order], np.cumsum(counts) - counts, counts


def anchors(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, anchor, is_home) for every anchor a fingerprint has to visit.

    An anchor is a pair of codewords for the lowest 46 bits. A fingerprint's home
    is the one pair within the covering radius of both halves. Another
    fingerprint at most ``max_bits`` away can exceed the radius of that home by
    ``max_bits`` in total, so each fingerprint visits all pairs up to that excess.
    """
    patterns, first, counts = _anchor_patterns(max_bits)
    mask = (1 << GOLAY_BITS) - 1
    low, high = fingerprints & mask, fingerprints >> GOLAY_BITS & mask
    low_key, high_key = _syndromes(low) * (max_bits + 1), _syndromes(high) * (max_bits + 1)
    out = []
    for i in range(max_bits + 1):
        for j in range(max_bits + 1 - i):
            n_high = counts[high_key + j]
            n = counts[low_key + i] * n_high
            who = np.repeat(np.arange(len(fingerprints)), n)
            nth = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
            a = low[who] ^ patterns[first[low_key + i][who] + nth // n_high[who]]
            b = high[who] ^ patterns[first[high_key + j][who] + nth % n_high[who]]
            out.append((who, a | b << GOLAY_BITS, np.full(len(who), i + j == 0)))
    return tuple(np.concatenate(x) for x in zip(*out))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints at most ``max_bits`` bits apart, each once.

    ``prints`` has one long column ``fingerprint`` of distinct values.
    """
    @leaves_no_memory
    def visit(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for k in range(0, len(values), 4096):
                part = values[k:k + 4096]
                who, anchor, home = anchors(part, max_bits)
                yield pd.DataFrame({"anchor": anchor, "fingerprint": part[who], "home": home})

    visits = stored(prints.mapInPandas(visit, "anchor long, fingerprint long, home boolean"), "anchors")
    homes = visits.where("home").select("anchor", F.col("fingerprint").alias("src"))
    guests = visits.select("anchor", F.col("fingerprint").alias("dst"))
    near = F.expr(f"src < dst AND bit_count(src ^ dst) <= {max_bits}")
    return homes.join(guests, "anchor").where(near).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id and group_print.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links and
    ``group_print`` the fingerprint that names the group. Null and empty texts
    have fingerprint zero and link like any other; a repeated row comes out as
    often as it went in; a group of null ids only has a null component. Equal
    fingerprints are compared once however many documents share them. Columns
    other than doc_id and text are not read; an empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "prints")
    roots = connected_components(linked_fingerprints(prints.select("fingerprint").distinct(), max_bits))
    grouped = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("group_print"))
    first = grouped.groupBy("group_print").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "group_print").select("doc_id", "fingerprint", "component_id", "group_print")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest doc_id stays.

    All columns are kept as they are. Rows that share a group and its smallest
    doc_id are copies of one document, and one of them stays.
    """
    own, mark, first, group = (free_name(docs, n) for n in ("own_print", "first_print", "first_id", "group_print"))
    keep = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id <=> component_id").select(
        F.col("doc_id").alias(first), F.col("fingerprint").alias(mark), F.col("group_print").alias(group)).distinct()
    marked = docs.withColumn(own, fingerprint_column("text", shingle_words))
    same = F.col("doc_id").eqNullSafe(F.col(first)) & (F.col(own) == F.col(mark))
    return marked.join(keep, same).dropDuplicates([group]).select(docs.columns)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word SimHash within two bits."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
