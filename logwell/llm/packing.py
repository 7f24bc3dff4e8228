"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.llm.common import kept_in_worker, leaves_no_memory, read_documents, stored

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_ID = 1
PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "window", "offset", "ids", "left_open"]
CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 4_000_000

class WordEncoder:
    """Token ids of words, each encoded once, for a tokenizer that drops white space and marks word ends."""

    def __init__(self, path: str, cached_words: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words
        suffix = self.tokenizer.model.end_of_word_suffix or "\0"
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode_each(self, words: list[str]) -> None:
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode new words. Letters alone are one unit with one word end, so many go in one string."""
        stems = {w: w[:-1] for w in words if w[-1:] in (".", ",") and w[:-1].isalpha()}
        letters = [w for w in {*words, *stems.values()} if w.isalpha() and w not in self.known]
        self._encode_each([w for w in {*words, ".", ","} if not w.isalpha() and w not in stems and w not in self.known])
        parts = [letters[k:k + 500] for k in range(0, len(letters), 500)]
        for part, coded in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            ends = np.flatnonzero(self.is_end[ids]) + 1
            if len(ends) != len(part):
                self._encode_each(part)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * ends).tolist()):
                self.known[word] = data[start:end]
                start = end
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[-1]]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text: its words are numbered by Arrow, only different ones looked up, and their ids gathered."""
        if len(self.known) > self.cached_words:
            self.known.clear()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        coded = list(map(self.known.get, words))
        new = [k for k, ids in enumerate(coded) if ids is None]
        self.learn({words[k] for k in new})
        for k in new:
            coded[k] = self.known[words[k]]
        size = np.fromiter(map(len, coded), np.int32, len(coded)) // 4
        first, ids = np.cumsum(size, dtype=np.int32) - size, np.frombuffer(b"".join(coded), "<u4")
        word = numbered.indices.to_numpy()
        length = size[word]
        upto = np.cumsum(length, dtype=np.int32)
        data = ids[np.arange(len(word) and upto[-1], dtype=np.int32) + np.repeat(first[word] - (upto - length), length)].tobytes()
        ends = 4 * np.r_[0, upto].astype(np.int64)[np.cumsum(pc.list_value_length(split).to_numpy())]
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def encode_words(texts: pa.Array, path: str, cached_words: int = CACHED_WORDS) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit values.

    Only for tokenizers that drop white space and never join across it: each word
    between blanks then has ids of its own, and repeated words are encoded once per
    worker process.
    """
    return kept_in_worker(("words", path, cached_words), lambda: WordEncoder(path, cached_words)).encode(texts)


class OpenWindows:
    """A bounded set of sequences still being filled; ``place`` picks the fullest that fits."""

    def __init__(self, first_id: int, length: int = SEQUENCE_TOKENS, limit: int = OPEN_WINDOWS):
        self.next_id, self.length, self.limit = first_id, length, limit
        self.gaps: list[tuple[int, int]] = []

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a run of ``size`` tokens, which must not exceed the length."""
        k = bisect_left(self.gaps, (size, -1))
        if k < len(self.gaps):
            gap, window = self.gaps.pop(k)
        else:
            if len(self.gaps) == self.limit:
                self.gaps.pop(0)
            gap, window = self.length, self.next_id
            self.next_id += 1
        if gap > size:
            insort(self.gaps, (gap - size, window))
        return window, self.length - gap


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                   open_windows: int = OPEN_WINDOWS, cached_words: int = CACHED_WORDS,
                   keep_words: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A document is its token ids and an end id. It is cut into full sequences and a
    rest; rests go into the fullest of ``open_windows`` sequences that has room.
    If none has, the fullest is closed and a new one opened. What each partition
    leaves open is merged the same way across partitions, whole windows at a time.
    Null and empty texts are one end id. Repeated rows are packed each on its own,
    null ids too; other columns are not read; an empty table gives an empty result.
    ``cached_words`` bounds the encoded words a worker remembers: fewer take less
    memory and more time, with the same result. Without ``keep_words`` it forgets them
    after each task, which leaves the memory to other operators.
    """
    def pack(batches):
        windows = OpenWindows(TaskContext.get().partitionId() << 33, length, open_windows)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(size // ENCODED_AT_ONCE)) + 1):
                if not len(at):
                    continue
                rows, texts = [], batch["text"].slice(at[0], len(at))
                for k, coded in zip(at.tolist(), encode_words(texts, tokenizer_path, cached_words)):
                    coded += END_ID.to_bytes(4, "little")
                    total = len(coded) // 4
                    for start in range(0, total, length):
                        piece = coded[4 * start:4 * (start + length)]
                        rows.append((k, start, len(piece) // 4, zlib.crc32(piece), total,
                                     *windows.place(len(piece) // 4), piece))
                k, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(k)), *map(pa.array, columns[:-1]), pa.array(columns[-1], pa.binary()),
                     pa.array([False] * len(k))], PIECES)
        left = {"window": [w for _, w in windows.gaps], "length": [length - gap for gap, _ in windows.gaps],
                "left_open": [True] * len(windows.gaps)}
        kinds = {"ids": pa.binary(), "left_open": pa.bool_()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(left.get(c, [None] * len(windows.gaps)), kinds.get(c, pa.int64())) for c in PIECES], PIECES)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, window long, offset long, "
              "ids binary, left_open boolean")
    packed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack if keep_words else leaves_no_memory(pack), schema), "pieces")
    left = packed.where("left_open").select("window", F.col("length").alias("filled"))
    return _merge_open(packed.where("NOT left_open"), left, length, open_windows)


def _merge_open(pieces: DataFrame, left: DataFrame, length: int, open_windows: int) -> DataFrame:
    """Pieces with their final sequence: windows left open are packed into shared sequences."""
    tasks = 1 + left.count() // 100_000

    def merge(batches):
        windows = OpenWindows((1 << 62) + (TaskContext.get().partitionId() << 33), length, open_windows)
        for batch in batches:
            placed = [windows.place(int(n)) for n in batch["filled"]]
            yield pd.DataFrame({"window": batch["window"], "merged": [w for w, _ in placed],
                                "shift": [o for _, o in placed]})

    moved = stored(left.repartitionByRange(tasks, "window").sortWithinPartitions(F.desc("filled"), "window")
                   .mapInPandas(merge, "window long, merged long, shift long"), "merged")
    return pieces.join(moved, "window", "left").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("merged", "window").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), "ids")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, tables_dir), path).drop("ids")
