"""Vector compression: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from logwell.llm.common import stored
from logwell.llm.grid import as_matrix, grid_vectors

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the codebook row nearest to each point; ties go to the lower row.

    Equal-average search: two vectors whose component sums differ by g are at
    least g * g / width apart, squared. Entries are sorted by their sums and
    tried outward from the point's own sum. A point is done once the next gap
    puts every entry left strictly beyond its best distance.
    """
    width = points.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    totals = book.sum(axis=1)[order]
    sums = points.sum(axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max // width)
    entry = np.full(len(points), len(book))
    todo = np.arange(len(points))
    above = np.searchsorted(totals, sums)
    below = above - 1
    while len(todo):
        own = sums[todo]
        down = np.where(below >= 0, own - totals[below], -1)
        up = np.where(above < len(book), totals[np.minimum(above, len(book) - 1)] - own, -1)
        lower = (down >= 0) & ((up < 0) | (down <= up))
        gap = np.where(lower, down, up)
        go = (gap >= 0) & (gap * gap <= best[todo] * width)
        todo, above, below, lower = todo[go], above[go], below[go], lower[go]
        tried = order[np.where(lower, below, above)]
        away = points[todo] - book[tried]
        distance = np.einsum("ij,ij->i", away, away)
        better = (distance < best[todo]) | (distance == best[todo]) & (tried < entry[todo])
        best[todo[better]], entry[todo[better]] = distance[better], tried[better]
        below, above = below - lower, above + ~lower
    return entry, best


def _trained(rows: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """The codebooks (part, entry, position) after so many rounds of assigning all parts and averaging."""
    parts, entries, size = books.shape
    for _ in range(rounds):
        def add_up(batches, books=books):
            total = np.zeros((parts, entries, size + 1), np.int64)
            for batch in batches:
                points = as_matrix(batch["grid"], parts * size).reshape(-1, parts, size)
                for p in range(parts):
                    entry, _ = nearest_entries(points[:, p], books[p])
                    np.add.at(total[p, :, :size], entry, points[:, p])
                    total[p, :, size] += np.bincount(entry, minlength=entries)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "total"])

        # One number for each codebook component and entry count, however many rows there are.
        sums = np.zeros(parts * entries * (size + 1), np.int64)
        for cell, total in rows.select("grid").mapInArrow(add_up, "cell long, total long").groupBy("cell").sum(
                "total").collect():
            sums[cell] = total
        sums = sums.reshape(parts, entries, size + 1)
        count = sums[:, :, size:]
        books = np.where(count > 0, sums[:, :, :size] // np.maximum(count, 1), books)
    return books


def compressed_vectors(vectors: DataFrame, group: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                       rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks) of a table with vec_id, embedding and the column ``group``.

    ``codes`` has vec_id, ``group``, ``code`` (two hex digits for each part) and
    ``error`` (squared distance to the coded vector) for every row whose vector
    is whole and finite; repeated rows are coded each. ``codebooks`` is an array
    by part, entry and position, in units of 1 / ``scale``. It starts from the
    rows with the smallest vec_id and is trained on all rows; of these, only the
    sums for each entry reach the driver. With fewer rows than ``entries`` the
    codebooks are smaller; an empty table gives no codes. Components have to be
    so small that squared distances fit a long. Shorter vectors count as if zeros followed.
    """
    rows, width = grid_vectors(vectors, scale, parts, ["vec_id", group])
    first = [r.grid for r in rows.orderBy("vec_id", "grid").select("grid").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if first:
        books = _trained(rows, books, rounds)

    def encode(batches):
        for batch in batches:
            points = as_matrix(batch["grid"], width).reshape(-1, parts, width // parts)
            codes, errors = zip(*(nearest_entries(points[:, p], books[p]) for p in range(parts)))
            digits = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch[group], pa.array([r.tobytes().hex() for r in digits], pa.string()),
                 pa.array(np.sum(errors, axis=0, dtype=np.int64))], ["vec_id", group, "code", "error"])

    schema = StructType([rows.schema["vec_id"], rows.schema[group]]).add("code", StringType()).add("error", LongType())
    return rows.mapInArrow(encode, schema), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code, error and the error of its label for every usable embedding, with a digest of the codebooks."""
    codes, books = compressed_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
