"""Benchmark passages in documents, found in a latent space and checked word for word."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.llm.common import free_name, read_documents, stored
from logwell.llm.licenses import words_of

ITEMS_AT_ONCE = 500
HALF_PASSAGE = 16
DIMENSIONS = 64
EXTRA_DIMENSIONS = 8
COMMON_SHARE = 0.05
MIN_COSINE = 0.36
SURE_SHARE = 0.8
ANSWERED_SHARE = 0.6
PARTS = 16
SLICE_WORDS = HALF_PASSAGE << 13


class Item:
    """A benchmark item: its word numbers and those of its last sentence, which holds the answer."""

    def __init__(self, item_id: int, text: str, vocabulary: dict[bytes, int]):
        self.item_id = item_id
        self.words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        sentences = [s for s in re.split(r"[.!?\n]+", text or "") if words_of(s)]
        self.answer = [vocabulary[w] for w in words_of(sentences[-1])] if sentences else []


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _slices(batch: pa.RecordBatch, kind: np.dtype):
    """(word numbers, place of the first) of a batch in slices; neighbours share half a passage, so none is lost."""
    ids = np.concatenate([np.frombuffer(i.as_buffer(), kind) for i in batch["ids"]] or [np.zeros(0, kind)])
    for at in range(0, len(ids), SLICE_WORDS):
        yield ids[at:at + SLICE_WORDS + HALF_PASSAGE], at


def _passages(ids: np.ndarray, vectors: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the weighted words, the half passage of each, and the sum of word vectors per passage of two halves."""
    at = np.flatnonzero(weighted[ids])
    half = at // HALF_PASSAGE
    sums = np.zeros((len(ids) // HALF_PASSAGE + 2, vectors.shape[1]), np.float32)
    if len(at):
        first = np.flatnonzero(np.r_[True, half[1:] != half[:-1]])
        sums[half[first]] = np.add.reduceat(vectors[ids[at]], first, axis=0)
    return at, half, sums[:-1] + sums[1:]


def _sum_over_tasks(texts: DataFrame, kind: np.dtype, shape: tuple[int, int], add) -> np.ndarray:
    """Sum of one matrix per task; a fixed number of partial sums reaches the driver."""
    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            for ids, _ in _slices(batch, kind):
                add(total, ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() % PARTS]), pa.array([total.tobytes()], pa.binary())], ["part", "data"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d.as_buffer()) for d in table["data"])
        return pa.table({"data": pa.array([total.tobytes()], pa.binary())})

    sums = texts.select("ids").mapInArrow(partial, "part long, data binary").groupBy("part").applyInArrow(merge, "data binary")
    return sum((np.frombuffer(r["data"]) for r in sums.toLocalIterator()), np.zeros(shape[0] * shape[1])).reshape(shape)


def latent_space(texts: DataFrame, kind: np.dtype, words: int, items: list[Item] | None = None, seed: int = 5) -> np.ndarray:
    """Word vectors in the leading singular directions of the TF-IDF passages of all texts.

    Two passes over the word numbers: passages per word, and the product of the
    passage matrix with random directions and back. The singular directions follow
    from that product alone (Nyström's method). Words in over a twentieth of all passages weigh
    nothing, but the rarer half of each item's words always counts: a leak in a large
    share of all texts makes its own words common. Row 0, for words that no item has, and the last row, for padding, are zero.
    """
    size = words + 2

    def count(total, ids):
        halves = np.sort(ids.reshape(-1, HALF_PASSAGE), axis=1)
        again = np.zeros(halves.shape, bool)
        again[:, 1:] = halves[:, 1:] == halves[:, :-1]
        total[0] += np.bincount(halves[~again], minlength=size)
        total[1, 0] += len(ids) / HALF_PASSAGE

    seen, passages = _sum_over_tasks(texts, kind, (2, size), count)
    passages = max(1.0, passages[0])
    weight = np.log((1 + passages) / (1 + seen)).astype(np.float32)
    common = seen > max(3, COMMON_SHARE * passages)
    for item in items or ():
        own = np.unique(item.words)
        common[own[np.argsort(seen[own], kind="stable")][:(len(own) + 1) // 2]] = False
    weight[common | (seen == 0)] = 0
    weight[[0, -1]] = 0
    width = min(size, DIMENSIONS + EXTRA_DIMENSIONS)
    drawn = np.random.default_rng(seed).standard_normal((size, width)).astype(np.float32)
    directions = weight[:, None] * drawn

    def there_and_back(total, ids):
        at, half, sums = _passages(ids, directions, weight)
        if len(at):
            order = np.argsort(ids[at], kind="stable")
            word = ids[at[order]]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            both = sums + np.r_[np.zeros((1, width), np.float32), sums[:-1]]  # a word lies in two passages
            total[word[first]] += weight[word[first], None] * np.add.reduceat(both[half[order]], first, axis=0)

    product = _sum_over_tasks(texts, kind, (size, width), there_and_back)
    both = drawn.T @ product
    values, turn = np.linalg.eigh((both + both.T) / 2)
    kept = values > 1e-9 * max(values[-1], 1e-300)
    root = np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)
    leading = np.linalg.svd(product @ turn * root, full_matrices=False)[0][:, :DIMENSIONS]
    return (weight[:, None] * leading).astype(np.float32)


def _query_vectors(items: list[Item], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of each item's passages, and the item of each."""
    rows, owner = [], []
    for k, item in enumerate(items):
        step = math.ceil(len(item.words) / max(1, round(len(item.words) / (2 * HALF_PASSAGE)))) or 1
        for start in range(0, len(item.words), step):
            v = vectors[item.words[start:start + step]].sum(axis=0)
            if np.linalg.norm(v) > 0:
                rows.append(v / np.linalg.norm(v))
                owner.append(k)
    return np.array(rows, np.float32).reshape(-1, vectors.shape[1]), np.array(owner, int)


class Needed:
    """What the words around a passage must hold before an item can be found there.

    A match has ``ANSWERED_SHARE`` of the item's words in order, at different
    places of the stretch that is checked. So of the words with a weight at least as
    many stand there as are left when all others of the item match.
    """

    def __init__(self, items: list[Item], weighted: np.ndarray):
        self.uses = np.zeros((len(items), len(weighted)), bool)
        for k, item in enumerate(items):
            self.uses[k, item.words] = weighted[item.words]
        others = np.array([len(i.words) - weighted[i.words].sum() for i in items])
        size = np.array([len(i.words) for i in items])
        self.words, self.reach = ANSWERED_SHARE * size - others, size + HALF_PASSAGE
        self.users = np.ascontiguousarray(self.uses.T).view(np.uint8)

    def possible(self, ids: np.ndarray) -> np.ndarray:
        """For each item (row) and start of a half passage (column), whether the half passages around hold enough words.

        They reach as far as ``met`` looks or further, so this rules out no match. Places whose stretch leaves ``ids`` always count.
        """
        size = len(ids) // HALF_PASSAGE
        held = np.zeros((size + 1, self.users.shape[1]), np.uint8)
        for at in range(0, len(ids), 1 << 14):
            part = self.users[ids[at:at + (1 << 14)]].reshape(-1, HALF_PASSAGE, self.users.shape[1])
            held[at // HALF_PASSAGE + 1:][:len(part)] = part.sum(axis=1, dtype=np.uint8)
        held = np.cumsum(held.T, axis=1, dtype=np.int32)
        out = np.ones(held.shape, bool)
        for k, (h, least) in enumerate(zip((-(-self.reach // HALF_PASSAGE)).tolist(), np.ceil(self.words).astype(np.int32))):
            if size >= 2 * h:
                np.greater_equal(held[k, 2 * h:] - held[k, :size + 1 - 2 * h], least, out=out[k, h:size + 1 - h])
        return out

    def met(self, ids: np.ndarray, middle: np.ndarray, item: np.ndarray) -> np.ndarray:
        """For each place and item; places whose stretch leaves ``ids`` always count."""
        out = (middle < self.reach[item]) | (middle + self.reach[item] > len(ids)) | (self.words[item] <= 0)
        rest = np.flatnonzero(~out)
        rest = rest[np.argsort(self.reach[item[rest]], kind="stable")]
        for k in range(0, len(rest), 1 << 11):
            part = rest[k:k + (1 << 11)]
            own, at, row = item[part], middle[part], item[part] * self.uses.shape[1]
            found, flat = np.zeros(len(part), np.int32), self.uses.ravel()
            reach = int(self.reach[own].max())
            for step in range(-reach, reach):  # a longer stretch than an item needs can only keep more
                found += flat[row + ids[np.clip(at + step, 0, len(ids) - 1)]]
            out[part] = found >= self.words[own]
        return out


def candidates(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, owner: np.ndarray,
               needed: Needed) -> tuple[np.ndarray, np.ndarray]:
    """(middle of the passage, item) for passages and items with a cosine of ``MIN_COSINE`` or more.

    Those that cannot pass the later check, for want of the item's words, are left out.

    A word that no item has adds to the length of a passage like an average item
    word, so sharing one rare word with an item is not enough.
    """
    weighted = vectors.any(axis=1)
    at, half, sums = _passages(ids, vectors, weighted)
    if not len(at) or not len(queries):
        return np.zeros(0, int), np.zeros(0, int)
    busy = np.unique(np.r_[half, np.maximum(half - 1, 0)])
    unknown = np.zeros(len(sums) + 1)
    unknown[:-(-len(ids) // HALF_PASSAGE)] = np.add.reduceat(ids == 0, np.arange(0, len(ids), HALF_PASSAGE), dtype=np.int64)
    average = (vectors[weighted] ** 2).sum(axis=1).mean()
    length = np.sqrt((sums[busy] ** 2).sum(axis=1) + (unknown[busy] + unknown[busy + 1]) * average)
    close = queries @ sums[busy].T >= (MIN_COSINE * length).astype(np.float32)
    query, passage = np.nonzero(close & needed.possible(ids)[:, busy + 1][owner])
    middle, item = (busy[passage] + 1) * HALF_PASSAGE, owner[query]
    enough = needed.met(ids, middle, item)
    return middle[enough], item[enough]


def check_item(item: Item, part: list[int]) -> tuple[float, bool] | None:
    """Share of the item's words that ``part`` has in order, and whether the answer is there; None if too little is."""
    there = set(part)
    if sum(w in there for w in item.words) < ANSWERED_SHARE * len(item.words):
        return None
    share = common_subsequence(item.words, part) / len(item.words)
    answered = common_subsequence(item.answer, part) == len(item.answer)
    return (share, answered) if share >= SURE_SHARE or answered and share >= ANSWERED_SHARE else None


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, text_mark, item_id, share, answered.

    Passages of 32 words, each half over the next, are compared with the items by
    cosine in the latent space. A candidate counts if four fifths of the item's
    words stand near it in order, or three fifths and the whole last sentence,
    which holds the answer. Items are taken in blocks of ``ITEMS_AT_ONCE``, each
    against all documents. ``text_mark`` is a hash of the text, for rows that
    share an id. Null and empty texts, and items without words, match nothing; a
    repeated row is reported as often as it occurs; other columns are not read.
    """
    blocks = max(1, math.ceil(benchmark.count() / ITEMS_AT_ONCE))
    out = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        part = _find_block(docs, rows.orderBy("item_id", "text").collect())
        out = part if out is None else out.union(part)
    return out


def _find_block(docs: DataFrame, rows: list) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    items = [i for i in (Item(r["item_id"], r["text"], vocabulary) for r in rows) if i.words]
    kind = np.dtype("<u2" if len(vocabulary) < 65534 else "<u4")

    def number(batches):
        for batch in batches:
            ids = []
            for text in batch["text"]:
                own = [vocabulary.get(w, 0) for w in words_of(text.as_py())]
                own += [len(vocabulary) + 1] * (HALF_PASSAGE + -len(own) % HALF_PASSAGE)  # passages stay in one text
                ids.append(np.array(own, kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["mark"], pa.array(ids, pa.binary())],
                                             ["doc_id", "text_mark", "ids"])

    marked = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("mark"))
    texts = stored(marked.mapInArrow(number, "doc_id long, text_mark long, ids binary"), "word-numbers")
    vectors = latent_space(texts, kind, len(vocabulary), items)
    queries, owner = _query_vectors(items, vectors)

    def search(batches):
        needed = Needed(items, vectors.any(axis=1))
        for batch in batches:
            ends = np.cumsum([len(i.as_buffer()) // kind.itemsize for i in batch["ids"]])
            found: dict[tuple[int, int], tuple[float, bool]] = {}
            for ids, first in _slices(batch, kind):
                middles, item = candidates(ids, vectors, queries, owner, needed)
                for k, middle, i in zip(np.searchsorted(ends, middles + first - 1, "right").tolist(), (middles + first).tolist(),
                                        item.tolist()):
                    if found.get((k, i), (0,))[0] < 1:
                        own = np.frombuffer(batch["ids"][k].as_buffer(), kind)
                        at, reach = middle - int(ends[k]) + len(own), len(items[i].words) + HALF_PASSAGE
                        if hit := check_item(items[i], own[max(0, at - reach):at + reach].tolist()):
                            found[k, i] = max(found.get((k, i), hit), hit)
            if found:
                k, i = zip(*found)
                share, answered = zip(*found.values())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(k)), batch["text_mark"].take(pa.array(k)),
                     pa.array([items[x].item_id for x in i], pa.int64()), pa.array(share, pa.float64()), pa.array(answered)],
                    ["doc_id", "text_mark", "item_id", "share", "answered"])

    return texts.mapInArrow(search, "doc_id long, text_mark long, item_id long, share double, answered boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    mark, leaked = free_name(docs, "text_mark"), free_name(docs, "leaked_id")
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias(leaked), F.col("text_mark").alias(mark)).distinct()
    same = docs["doc_id"].eqNullSafe(leaks[leaked]) & (F.xxhash64(docs["text"]) == leaks[mark])
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and the benchmark items it holds."""
    return find_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text_mark")
