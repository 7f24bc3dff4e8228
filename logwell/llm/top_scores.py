"""Exact search for the highest inner products, by a threshold on partial scores."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.llm.common import stored
from logwell.llm.grid import as_matrix, grid_vectors

BEST = 5
SCALE = 256
LISTS = 2
BLOCK_QUERIES = 4096
CHUNK_CELLS = 1 << 21
PARTIAL = "query_id long, vec_id long, partial long, list long"


def _scored(batches, queries: np.ndarray):
    """(list, vec_ids, partial scores by row and query) of pieces of the batches of one score list each."""
    size = queries.shape[2]
    step = max(1, CHUNK_CELLS // queries.shape[1])
    for whole in batches:
        numbers = whole["list"].to_numpy()
        for number in np.unique(numbers):
            batch = whole.filter(pa.array(numbers == number))
            for k in range(0, batch.num_rows, step):
                piece = batch.slice(k, step)
                points, asked = as_matrix(piece["part"], size), queries[number].T
                reach = float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * size
                if reach < 2 ** 53:  # every sum is exact in doubles, whose products are much faster
                    scores = (points.astype(np.float64) @ asked.astype(np.float64)).astype(np.int64)
                else:
                    scores = points @ asked
                yield int(number), piece["vec_id"].to_numpy(), scores


def _placed(df: DataFrame, groups: list[str], *order) -> DataFrame:
    return df.withColumn("place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))


def _search_block(asked: DataFrame, rows: DataFrame, lists: DataFrame, width: int, best: int, parts: int) -> DataFrame:
    """The highest scores for one block of queries; ``lists`` holds each row's parts, one score list for each part."""
    block = asked.collect()
    if not block:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ids = np.array([q.query_id for q in block], np.int64)
    queries = np.array([q.asked for q in block], np.int64).reshape(len(block), parts, width // parts).transpose(1, 0, 2)
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((ids, queries))

    def local_tops(batches):
        ids, queries = shared.value
        top = {}
        for number, own, scores in _scored(batches, queries):
            scores[own[:, None] == ids] = np.iinfo(np.int64).min
            old = top.get(number, (np.zeros((0, len(ids)), np.int64),) * 2)
            scores = np.concatenate([old[0], scores])
            own = np.concatenate([old[1], np.broadcast_to(own[:, None], (len(own), len(ids)))])
            if len(scores) > best:
                keep = np.argpartition(scores, len(scores) - best, axis=0)[-best:]
                scores, own = np.take_along_axis(scores, keep, 0), np.take_along_axis(own, keep, 0)
            top[number] = scores, own
        for number, (scores, own) in top.items():
            real = scores > np.iinfo(np.int64).min
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.broadcast_to(ids, scores.shape)[real]), pa.array(own[real]), pa.array(scores[real]),
                 pa.array(np.full(real.sum(), number))], ["query_id", "vec_id", "partial", "list"])

    # First phase: the top of every list. Exact scores of these few rows give a cutoff that the answer reaches.
    tops = _placed(lists.mapInArrow(local_tops, PARTIAL), ["query_id", "list"], F.desc("partial")).where(
        F.col("place") <= best)
    known = _resolved(stored(tops.select("query_id", "vec_id").distinct(), "list-tops"), rows, asked)
    cutoffs = _placed(known, ["query_id"], F.desc("score")).where(F.col("place") == best).select("query_id", "score")
    least = np.full(len(ids), np.iinfo(np.int64).min)
    at = {q: i for i, q in enumerate(ids.tolist())}
    for query, score in cutoffs.collect():
        least[at[query]] = -(-score // parts)
    limits = context.broadcast(least)

    def sufficient(batches):
        ids, queries = shared.value
        for number, own, scores in _scored(batches, queries):
            row, query = np.nonzero((scores >= limits.value) & (own[:, None] != ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(own[row]), pa.array(scores[row, query]),
                 pa.array(np.full(len(row), number))], ["query_id", "vec_id", "partial", "list"])

    # Second phase: a sum that reaches the cutoff has a part that reaches its share of it.
    found = lists.mapInArrow(sufficient, PARTIAL).groupBy("query_id", "vec_id").agg(
        F.sum("partial").alias("score"), F.count("*").alias("seen"))
    found = stored(found, "sufficient-entries")
    # Third phase: scores with a part still missing are worked out from the vectors.
    scores = found.where(F.col("seen") == parts).select("query_id", "vec_id", "score").union(
        _resolved(found.where(F.col("seen") < parts).select("query_id", "vec_id"), rows, asked))
    top = _placed(scores, ["query_id"], F.desc("score"), "vec_id").where(F.col("place") <= best)
    return stored(top.select("query_id", F.col("place").alias("rank"), "vec_id", "score"), "top-scores")


def _resolved(pairs: DataFrame, rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The whole score of each pair; ``asked`` holds one block of queries, so it is small enough to broadcast."""
    product = F.aggregate(F.zip_with("asked", "grid", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    return pairs.join(rows.select("vec_id", "grid"), "vec_id").join(F.broadcast(asked), "query_id").select(
        "query_id", "vec_id", product.alias("score"))


def top_inner_products(vectors: DataFrame, queries, best: int = BEST, scale: int = SCALE, parts: int = LISTS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``best`` highest inner products of each query with all other rows.

    ``vectors`` has a whole-number vec_id and embedding; ``queries`` is a
    condition on vec_id. Components are taken as floor(``scale`` * x); ties go
    to the smaller vec_id. The search is exact. Vectors are cut into ``parts``,
    each of which gives a list of partial scores: the tops of the lists set a
    cutoff, only entries that reach their share of it are collected, and what
    is missing of their scores is then worked out.

    Rows take no part whose vec_id is null or whose vector is null or holds a
    null, NaN or infinite component. Rows that repeat a vec_id count once, with
    the smallest of their vectors. Shorter vectors count as if zeros followed.
    Queries are searched in blocks of about ``block_queries``, which is all that
    is ever broadcast. With fewer rows than ``best`` all are returned; an empty
    table gives an empty result. Scores have to fit a long.
    """
    rows, width = grid_vectors(vectors.where("vec_id IS NOT NULL"), scale, parts, ["vec_id"])
    rows = stored(rows.groupBy("vec_id").agg(F.min("grid").alias("grid")), "distinct-ids")
    # Equal vectors score alike, so only the smallest ids of each can be among the best, the query's own left out.
    candidates = stored(_placed(rows, ["grid"], "vec_id").where(F.col("place") <= best + 1).drop("place"), "candidates")
    size = width // parts
    lists = candidates.select("vec_id", F.lit(0).cast("long").alias("list"), F.slice("grid", 1, size).alias("part"))
    for k in range(1, parts):
        lists = lists.union(candidates.select("vec_id", F.lit(k).cast("long"), F.slice("grid", k * size + 1, size)))
    lists = stored(lists, "score-lists")
    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), F.col("grid").alias("asked"))
    blocks = max(1, -(-asked.count() // block_queries))
    found = [_search_block(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == b), candidates, lists, width,
                           best, parts) for b in range(blocks)]
    return reduce(DataFrame.union, found)


def top_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows most similar to every fiftieth embedding, by inner product."""
    return top_inner_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
