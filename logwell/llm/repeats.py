"""Removal of text that earlier documents already hold, by difference-cover suffix sorting.

Documents are kept in blocks of concatenated bytes. A 50-byte string can only
stand in two places if both have the same anchor there: the smallest hash among
the 16-byte strings inside it. Anchors seen in one document only rule out most of
the text. The rest is cut into runs of strings that share an anchor, and runs with
equal anchors meet in one task. There the difference-cover method sorts their suffixes: sampled
triples get names, the string of names is sorted by the same method, the other
suffixes are merged in, and neighbours with 50 equal bytes are the repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from logwell.llm.common import forget_in_worker, leaves_no_memory, read_documents, stored, whole_text

REPEAT_BYTES = 50
ANCHOR_BYTES = 16
BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
SLICE = 1 << 17
SORTED_AT_ONCE = 1 << 19
RUNS_AT_ONCE = 1 << 14
NO_RUNS = bytes(4)
RUN_BYTES = 2 * REPEAT_BYTES - ANCHOR_BYTES


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


@leaves_no_memory
def _text_blocks(batches):
    """Concatenate documents into blocks with the id, text hash, end and other columns of each."""
    task, made = TaskContext.get().partitionId() << 33, 0
    ids, marks, data, rest, size = [], [], [], [], 0

    def block():
        return pa.RecordBatch.from_arrays(
            [pa.array([task + made]), pa.array([ids], pa.list_(pa.int64())), pa.array([marks], pa.list_(pa.int64())),
             pa.array([np.cumsum([len(d) for d in data])], pa.list_(pa.int64())),
             pa.array([zstandard.compress(b"".join(data), 1)], pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, len(data)], pa.int32()), pa.concat_arrays(rest))],
            ["block", "ids", "marks", "ends", "data", "rest"])

    def others(upto: int) -> pa.Array:
        # A copy: a slice would keep the texts of the whole batch in memory.
        return batch["rest"].take(pa.array(np.arange(taken, upto)))

    for batch in batches:
        taken = 0
        for k, (doc_id, mark, text) in enumerate(zip(*(batch[c] for c in ("doc_id", "mark", "text")))):
            text = text.as_buffer().to_pybytes()
            if data and size + len(text) > BLOCK_BYTES:
                rest.append(others(k))
                yield block()
                taken, made, ids, marks, data, rest, size = k, made + 1, [], [], [], [], 0
            ids.append(doc_id.as_py())
            marks.append(mark.as_py())
            data.append(text)
            size += len(text)
        rest.append(others(batch.num_rows))
    if data:
        yield block()


BLOCK_SCHEMA = "block long, ids array<long>, marks array<long>, ends array<long>, data binary"
CUT_SCHEMA = "doc_id long, text_mark long, n_bytes long, n_removed long, n_spans long, kept binary"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += b
    return out * np.uint64(0xD6E8FEB86659FD93)


def anchor_runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, last, anchor) of runs of 50-byte strings with one anchor.

    A run covers the strings that start from ``start`` to ``last``; strings that
    cross the end of a document are left out. Anchors are 44-bit hashes.
    """
    starts, lasts, anchors = [], [], []
    begins = np.r_[0, ends[:-1]]
    for at in range(0, len(text) - REPEAT_BYTES + 1, SLICE):
        part = text[at:at + SLICE + REPEAT_BYTES - 1]
        h = part.astype(np.uint64) + np.uint64(1)
        width = 1
        while width < ANCHOR_BYTES:
            h = _mix(h[:-width], h[width:])
            width *= 2
        h ^= h >> np.uint64(29)
        low = (h >> np.uint64(20) << np.uint64(20)) | np.arange(len(h), dtype=np.uint64)
        width, span = 1, REPEAT_BYTES - ANCHOR_BYTES + 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        # Strings that cross the end of a document break runs and are dropped.
        crossing = np.zeros(len(low) + 1, np.int32)
        first = np.searchsorted(ends, at, "right")
        upto = np.searchsorted(ends, at + len(low) + REPEAT_BYTES, "left") + 1
        np.add.at(crossing, np.clip(np.maximum(ends[first:upto] - REPEAT_BYTES + 1, begins[first:upto]) - at, 0, len(low)), 1)
        np.add.at(crossing, np.clip(ends[first:upto] - at, 0, len(low)), -1)
        bad = np.cumsum(crossing[:-1]) > 0
        change = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (bad[1:] != bad[:-1])])
        stop = np.r_[change[1:], len(low)] - 1
        good = ~bad[change]
        # A document can end and the next begin between two equal anchors only if a string crosses, so runs stay inside.
        starts.append(change[good] + at)
        lasts.append(stop[good] + at)
        anchors.append(low[change[good]] >> np.uint64(20))
    if not starts:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    return np.concatenate(starts), np.concatenate(lasts), np.concatenate(anchors)


def _open(row) -> tuple[np.ndarray, np.ndarray, list]:
    return (np.frombuffer(zstandard.decompress(row["data"].as_py()), np.uint8),
            np.array(row["ends"].as_py(), np.int64), row["ids"].as_py())


def _block_by_block(step):
    """A task that takes its blocks through ``step`` and keeps nothing of one while it works on the next."""
    @leaves_no_memory
    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                yield from step({name: batch[name][k] for name in batch.schema.names})

    return run


def _group_by_group(work):
    """``work`` on one group, after which the worker gives its memory back."""
    def run(group: pa.Table) -> pa.Table:
        done = work(group)
        forget_in_worker()
        return done

    return run


def _block_anchors(row, ranges: int):
    """Runs of a block and its distinct anchors by range: (start, last, anchor, doc), distinct, in several documents."""
    text, ends, ids = _open(row)
    start, last, anchor = anchor_runs(text, ends)
    doc = np.searchsorted(ends, start, "right")
    named = np.array([i is not None for i in ids], bool)[doc] if len(doc) else np.zeros(0, bool)
    start, last, anchor, doc = (a[named] for a in (start, last, anchor, doc))
    # The part of the hash beside the range number, as 32 bits; equal by chance only costs work.
    key = (anchor % np.uint64(ranges) << np.uint64(32)) | (anchor // np.uint64(ranges) & np.uint64(0xFFFFFFFF))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(key) else np.zeros(0, np.int64)
    upto = np.r_[first[1:], len(key)] - 1
    distinct = ordered[first]
    several = doc[order[first]] != doc[order[upto]] if len(key) else np.zeros(0, bool)
    return text, ends, ids, (start, last, key, doc), distinct, several


def _ask(ranges: int):
    def ask(row):
        distinct = _block_anchors(row, ranges)[4]
        cut = np.searchsorted(distinct >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        parts = [_pack(distinct[a:b].astype("<u4")) for a, b in zip(cut, cut[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges)), pa.array([row["block"].as_py()] * ranges),
                                          pa.array(parts, pa.binary())], ["range", "block", "data"])
    return _block_by_block(ask)


def _answer(asked: pa.Table) -> pa.Table:
    """For each block's anchors of a range, whether another block has them too."""
    sets = [np.frombuffer(zstandard.decompress(d), "<u4") for d in asked["data"].to_pylist()]
    everything = np.sort(np.concatenate(sets))
    shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
    replies = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sets]
    return pa.table({"block": asked["block"], "range": asked["range"], "data": pa.array(replies, pa.binary())})


def _run_texts(text: np.ndarray, start: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The bytes of each run as one row, padded with zeros."""
    out = np.empty((len(start), RUN_BYTES + 4), np.uint8)
    for k in range(0, len(start), RUNS_AT_ONCE):
        part = slice(k, k + RUNS_AT_ONCE)
        at = start[part, None] + np.arange(RUN_BYTES + 4)
        out[part] = text[np.minimum(at, len(text) - 1)]
        out[part][at >= (last[part] + REPEAT_BYTES)[:, None]] = 0
    return out


def _first_copies(rows: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each run, whether an equal run of a smaller document stands in the block."""
    words = np.ascontiguousarray(rows).view("<u8")
    mark = length.astype(np.uint64)
    for k in range(words.shape[1]):
        mark = _mix(mark, words[:, k])
    order = np.lexsort((owner, mark))
    first = np.flatnonzero(np.r_[True, mark[order][1:] != mark[order][:-1]])
    lead = np.repeat(order[first], np.diff(np.r_[first, len(order)]))
    copied = np.zeros(len(mark), bool)
    same = (owner[order] > owner[lead]) & (length[order] == length[lead])
    for k in range(words.shape[1]):
        same &= words[order, k] == words[lead, k]
    copied[order] = same
    return copied


def _send(ranges: int):
    """Runs whose anchor other documents share, to the range of the anchor, and spans already known, marked by no runs."""
    def send(row):
        text, ends, ids, (start, last, key, doc), distinct, several = _block_anchors(row, ranges)
        if not len(start):
            return
        shared = several.copy()
        cut = np.searchsorted(distinct >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        for reply in row["replies"].as_py() or ():
            a, b = cut[reply["range"]], cut[reply["range"] + 1]
            shared[a:b] |= np.unpackbits(np.frombuffer(reply["data"], np.uint8), count=b - a).astype(bool)
        pick = shared[np.searchsorted(distinct, key)]
        start, last, key, doc = (a[pick] for a in (start, last, key, doc))
        if not len(start):
            return
        owner = np.array([0 if i is None else i for i in ids], np.int64)[doc]
        length = last + REPEAT_BYTES - start
        runs = _run_texts(text, start, last)
        copied = _first_copies(runs, length, owner)
        out = [(row["block"].as_py() % ranges, NO_RUNS + _pack(start[copied], start[copied] + length[copied]))]
        order = np.flatnonzero(~copied)
        order = order[np.argsort(key[order] >> np.uint64(32), kind="stable")]  # in text order within a range
        cut = np.searchsorted(key[order] >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        inside = np.arange(runs.shape[1]) < length[:, None]
        for r, (a, b) in enumerate(zip(cut, cut[1:])):
            if b > a:
                own = order[a:b]
                out.append((r, np.uint32(b - a).tobytes() + _pack(
                    np.diff(owner[own], prepend=0), np.diff(start[own], prepend=0), key[own].astype("<u4"),
                    length[own].astype("u1"), runs[own][inside[own]])))
        numbers, data = zip(*out)
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([row["block"].as_py()] * len(out)),
                                          pa.array(data, pa.binary())], ["range", "block", "data"])
    return _block_by_block(send)


def _names(s: np.ndarray, at: np.ndarray, symbols: int) -> tuple[np.ndarray, int]:
    """Ranks from 1 of the triples of ``s`` that start at ``at``, and how many there are."""
    if symbols ** 3 <= 1 << 22:
        triple = (s[at] * symbols + s[at + 1]) * symbols + s[at + 2]
        known = np.zeros(symbols ** 3, np.int64)
        known[triple] = 1
        known = np.cumsum(known)
        return known[triple], int(known[-1])
    pair = s[at] * symbols + s[at + 1]
    if symbols ** 3 >= 1 << 62:
        pair = np.unique(pair, return_inverse=True)[1]
    values, names = np.unique(pair * symbols + s[at + 2], return_inverse=True)
    return names + 1, len(values)


def suffix_ranks(s: np.ndarray, symbols: int, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """A number per suffix of ``s`` that orders suffixes by their first ``depth`` symbols at least.

    ``s`` holds numbers below ``symbols``; 0 stands behind its end. Suffixes with
    equal first symbols come next to each other, in any order. With ``wanted``, a
    mask, only those suffixes are merged and have a number.
    """
    n = len(s)
    s = np.r_[s, np.zeros(3, np.int64)]
    if depth <= 2 or n < 4:
        if n < 4:
            depth = n
        rank = s[:n]
        for k in range(1, depth):
            rank = np.unique(rank * symbols + s[k:n + k], return_inverse=True)[1]
        return rank
    zero, one, two = (np.arange(k, n, 3) for k in range(3))
    names, kinds = _names(s, np.r_[one, two], symbols)
    inner = suffix_ranks(np.r_[names[:len(one)], 0, names[len(one):]], kinds + 1, math.ceil(depth / 3)) + 1
    sampled = np.r_[inner[:len(one)], inner[len(one) + 1:]]
    rank = np.zeros(n + 3, np.int64)
    rank[one], rank[two] = sampled[:len(one)], sampled[len(one):]
    top = int(rank.max()) + 1
    # Merge: a suffix compares with one a place further by its symbol and the sampled rank behind it, or by two symbols.
    short = s[:n] * top + rank[1:n + 1]
    pair = s[:n] * symbols + s[1:n + 1]
    if symbols * symbols * top >= 1 << 62:
        pair = np.unique(pair, return_inverse=True)[1]
    long = pair * top + rank[2:n + 2]
    place = np.zeros(n, np.int64)
    if wanted is not None:
        zero, one, two = (kind[wanted[kind]] for kind in (zero, one, two))
    count = np.bincount(rank[np.r_[one, two]], minlength=top)
    smaller = np.cumsum(count) - count
    place[one], place[two] = smaller[rank[one]], smaller[rank[two]]
    _count_smaller(place, zero, short[zero], one, short[one], True)
    _count_smaller(place, zero, long[zero], two, long[two], False)
    return place


def _count_smaller(place: np.ndarray, zero: np.ndarray, zero_key: np.ndarray, other: np.ndarray, other_key: np.ndarray,
                   own: bool) -> None:
    """Add to each suffix how many of the other kind come before it, and with ``own`` of its own kind for ``zero``."""
    a, b = np.argsort(zero_key), np.argsort(other_key)
    zero_key, other_key = zero_key[a], other_key[b]
    place[zero[a]] += np.searchsorted(other_key, zero_key)
    place[other[b]] += np.searchsorted(zero_key, other_key)
    if own:
        place[zero[a]] += np.searchsorted(zero_key, zero_key)


def repeated_strings(text: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Starts in ``text`` of 50-byte strings that a run of a smaller document has too.

    ``text`` holds runs of the given lengths end to end, each owned by a document.
    """
    begin = np.cumsum(length) - length
    spread = np.zeros(len(text) + len(length) + 8, np.int64)
    place = np.arange(len(text)) + np.repeat(np.arange(len(length)), length)
    used = np.zeros(256, np.int64)
    used[text] = 1
    spread[place] = np.cumsum(used)[text]
    strings = length - REPEAT_BYTES + 1
    start = np.repeat(begin, strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    wanted = np.zeros(len(spread), bool)
    wanted[place[start]] = True
    ranks = suffix_ranks(spread, int(used.sum()) + 1, REPEAT_BYTES, wanted)
    order = start[np.argsort(ranks[place[start]], kind="stable")]
    padded = np.r_[text, np.zeros(8, np.uint8)]
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8")[:, 0]
    same = np.ones(len(order) - 1, bool)
    for k in (*range(0, REPEAT_BYTES - 8, 8), REPEAT_BYTES - 8):
        column = eight[order + k]
        same &= column[1:] == column[:-1]
    first = np.flatnonzero(np.r_[True, ~same])
    own = np.repeat(owner, length)[order]
    least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.r_[first, len(own)]))
    return np.sort(order[own > least])


def _sort_range(sent: pa.Table) -> pa.Table:
    """Spans to remove in each block, from all runs of one range."""
    parts, text, rows = [], bytearray(), []
    for k, data in enumerate(sent["data"]):
        data = data.as_py()
        if data[:4] == NO_RUNS:
            rows.append((sent["block"][k].as_py(), data[4:]))
            continue
        n, raw = int(np.frombuffer(data[:4], np.uint32)[0]), zstandard.decompress(data[4:])
        parts.append((np.cumsum(np.frombuffer(raw, "<i8", n)), np.cumsum(np.frombuffer(raw, "<i8", n, 8 * n)),
                      np.frombuffer(raw, "<u4", n, 16 * n).copy(), np.frombuffer(raw, "u1", n, 20 * n).astype(np.int64), np.full(n, k)))
        text += memoryview(raw)[21 * n:]
        del data, raw
    for k, first, upto in _sorted_spans(parts, np.frombuffer(text, np.uint8)) if parts else ():
        rows.append((sent["block"][k].as_py(), _pack(first, upto)))
    blocks, data = zip(*rows) if rows else ((), ())
    return pa.table({"block": pa.array(blocks, pa.int64()), "data": pa.array(data, pa.binary())})


def _sorted_spans(parts: list[tuple[np.ndarray, ...]], text: np.ndarray):
    """(part, first, upto) of the spans that repeat a smaller document, sorting whole anchors at a time.

    ``parts`` describe runs that stand end to end in ``text``. A run that equals
    one of a smaller document is a repeat throughout; only different runs need sorting.
    """
    owner, start, key, length, block = (np.concatenate(c) for c in zip(*parts))
    parts.clear()
    begin = np.cumsum(length) - length
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
    size = np.cumsum(length[order])
    batch = np.repeat((size - length[order])[new] // SORTED_AT_ONCE, np.diff(np.r_[new, len(order)]))
    cuts = np.r_[np.flatnonzero(np.r_[True, batch[1:] != batch[:-1]]), len(order)]
    spans = [(np.zeros(0, np.int64),) * 3]
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        runs = _run_texts(text, begin[own], begin[own] + length[own] - REPEAT_BYTES)
        copied = _first_copies(runs, length[own], owner[own])
        spans.append((block[own[copied]], start[own[copied]], start[own[copied]] + length[own[copied]]))
        own = own[~copied]
        lengths = length[own]
        offset = np.cumsum(lengths) - lengths
        joined = text[np.repeat(begin[own] - offset, lengths) + np.arange(lengths.sum())]
        found = repeated_strings(joined, lengths, owner[own])
        if len(found):
            run = np.searchsorted(offset, found, "right") - 1
            edge = np.flatnonzero(np.r_[True, (found[1:] != found[:-1] + 1) | (run[1:] != run[:-1])])
            stop = np.r_[edge[1:], len(found)] - 1
            at = start[own][run] + found - offset[run]
            spans.append((block[own][run[edge]], at[edge], at[stop] + REPEAT_BYTES))
    block, first, upto = (np.concatenate(c) for c in zip(*spans))
    for k in np.unique(block).tolist():
        yield k, first[block == k], upto[block == k]


def _cut(row):
    """Each document of a block without the bytes that any span covers."""
    text, ends, ids = _open(row)
    spans = [np.frombuffer(zstandard.decompress(d), "<i8").reshape(2, -1) for d in row["spans"].as_py() or ()]
    first, upto = np.concatenate(spans, axis=1) if spans else np.zeros((2, 0), np.int64)
    covered = np.zeros(len(text) + 1, np.int32)
    np.add.at(covered, first, 1)
    np.add.at(covered, upto, -1)
    gone = np.cumsum(covered, out=covered)[:-1] > 0
    del covered
    out = []
    for begin, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
        own = gone[begin:end]
        removed = int(own.sum())
        runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0
        out.append((end - begin, removed, runs, (text[begin:end][~own] if removed else text[begin:end]).tobytes()))
    for k in range(0, len(out), 2000):
        n_bytes, removed, runs, kept = zip(*out[k:k + 2000])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[k:k + 2000], pa.int64()), pa.array(row["marks"].as_py()[k:k + 2000], pa.int64()),
             pa.array(n_bytes), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary()),
             row["rest"].values.slice(k, 2000)],
            ["doc_id", "text_mark", "n_bytes", "n_removed", "n_spans", "kept", "rest"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_mark, n_bytes, n_removed, n_spans, kept.

    A byte goes if it lies in a 50-byte string that also starts in a document with
    a smaller doc_id; all strings are judged on the input. ``kept`` is the rest as
    bytes, which may cut through a character, and ``text_mark`` a hash of the text.
    Null texts are empty; documents under 50 bytes stay whole. A null id is neither
    smaller nor larger, so such documents stay whole and remove nothing. Rows that
    repeat an id do not affect each other. Other columns are not read; an empty
    table gives an empty result.
    """
    return _cut_documents(docs, []).drop("rest")


def _cut_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``cut_repeats`` with ``rest``: whether the text is null, then ``columns``.

    They travel with the blocks of text, so nobody has to join texts to them. Both
    joins read the same columns of the blocks, which lets Spark shuffle the text once.
    """
    rest = F.struct(F.col("text").isNull().alias("no_text"), *(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns)))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"),
                       F.encode(whole_text(), "UTF-8").alias("text"), rest.alias("rest"))
    kind = rows.schema["rest"].dataType
    blocks = stored(rows.mapInArrow(
        _text_blocks, StructType.fromDDL(BLOCK_SCHEMA).add("rest", ArrayType(kind))), "text-blocks")
    total = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    ranges = 1 + total // RANGE_BYTES
    asked = blocks.select("block", "ids", "ends", "data").mapInArrow(_ask(ranges), "range long, block long, data binary")
    replies = asked.groupBy("range").applyInArrow(_group_by_group(_answer), "block long, range long, data binary")
    replies = replies.groupBy("block").agg(F.collect_list(F.struct("range", "data")).alias("replies"))
    sent = blocks.join(replies, "block", "left").mapInArrow(
        _send(ranges), "range long, block long, data binary")
    spans = sent.groupBy("range").applyInArrow(_group_by_group(_sort_range), "block long, data binary").groupBy("block").agg(
        F.collect_list("data").alias("spans"))
    return blocks.join(spans, "block", "left").mapInArrow(_block_by_block(_cut), StructType.fromDDL(CUT_SCHEMA).add("rest", kind))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out, all columns kept.

    Characters that a cut splits are dropped with it, and ``n_chars``, where
    there is one, follows the new text. Documents left without text go.
    """
    others = [c for c in docs.columns if c.lower() != "text"]

    @F.pandas_udf("string")
    @leaves_no_memory
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for data in batches:
            yield data.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))

    changed = F.col("n_removed") > 0
    text = F.when(changed, decoded(F.when(changed, F.col("kept")))).when(~F.col("rest.no_text"), F.col("kept").cast("string"))
    cut = _cut_documents(docs, others).select(changed.alias("changed"), text.alias("new_text"), "rest")
    cut = cut.where(~F.col("changed") | (F.trim("new_text") != ""))
    columns = {c: F.col(f"rest.c{k}") for k, c in enumerate(others)}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("new_text")).otherwise(columns["n_chars"]).cast(
            docs.schema["n_chars"].dataType)
    return cut.select(*(columns.get(c, F.col("new_text")).alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return cut_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
