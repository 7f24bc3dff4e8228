"""Near-duplicate vectors: sign hashing on random hyperplanes, exact cosines and components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.llm.common import stored
from logwell.llm.components import connected_components

MIN_COSINE = 0.9
MISSED_SHARE = 0.002
BUCKET_ROWS = 64
BLOCK_ROWS = 2048


def hash_layout(rows: int, min_cosine: float = MIN_COSINE, missed: float = MISSED_SHARE) -> tuple[int, int]:
    """(tables, bits): buckets of about ``BUCKET_ROWS`` random rows, and so many tables
    that a pair at the threshold shares no bucket with probability ``missed`` at most."""
    bits = max(8, round(math.log2(max(1, rows) / BUCKET_ROWS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(1 - together)), bits


def _usable(embedding: str):
    """The vector as doubles, or null where it is null, empty, zero or not finite throughout."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(v, lambda x: x != 0), v)


def _local_links(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links among one block pair's rows: counted once over all tables, and a root for each row."""
    x = np.stack(rows["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    own, first, second = rows["own"].to_numpy(), rows["first"][0].as_py(), rows["second"][0].as_py()
    near = x @ x.T >= min_cosine
    np.fill_diagonal(near, False)
    if first != second:  # pairs inside one block belong to that block's own group
        near &= own[:, None] != own[None, :]
    i, j = np.nonzero(near)
    links = np.zeros(len(node), np.int64)
    hashes, table = np.stack([np.frombuffer(b, "<i4") for b in rows["hashes"].to_pylist()]), rows["hash_table"][0].as_py()
    for k in range(0, len(i), 1 << 20):
        a, b = i[k:k + (1 << 20)], j[k:k + (1 << 20)]
        new = np.ones(len(a), bool)
        for t in range(table):  # an earlier table that has both together has counted them
            new &= hashes[a, t] != hashes[b, t]
        links += np.bincount(a[new], copies[b[new]], len(node)).astype(np.int64)
    root = np.arange(len(node))
    while True:
        lower = root.copy()
        np.minimum.at(lower, i, root[j])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    keep = (links > 0) | (root != np.arange(len(node)))
    return pa.table({"src": node[keep], "dst": node[root][keep], "links": links[keep]})


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding; other columns are not read. Two vectors
    of one length are linked where their cosine in double precision reaches
    ``min_cosine``. A pair right at the threshold is missed with a chance of
    ``MISSED_SHARE``, closer ones far more rarely. Equal vectors are compared once
    and count as linked. Vectors that are null, empty, zero or not finite link with
    nothing. Crowded buckets are split into pairs of blocks, so no task holds more
    than two blocks, and pairs are counted where they are found, never shuffled.
    Repeated rows count as vectors of their own; an empty table gives an empty result.
    """
    rows = vectors.select("vec_id", _usable("embedding").alias("vector"))
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count("*").alias("copies")), "vectors")
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    tables, bits = hash_layout(distinct.count(), min_cosine)

    def hash_rows(batches):
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                data = [np.array(v) for v in batch["vector"].to_pylist()]
                hashes = np.empty((len(data), tables), "<i4")
                for r, v in enumerate(data):
                    if len(v) not in planes:
                        planes[len(v)] = np.random.default_rng([11, len(v)]).standard_normal((tables * bits, len(v)))
                    hashes[r] = (planes[len(v)] @ (v / np.abs(v).max()) > 0).reshape(tables, bits) @ weights
                packed = pa.array([h.tobytes() for h in hashes], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "copies", "vector")), packed,
                                                  pa.array(list(hashes), pa.list_(pa.int32()))],
                                                 ["node", "copies", "vector", "hashes", "buckets"])

    hashed = distinct.select("node", "copies", "vector").mapInArrow(
        hash_rows, "node long, copies long, vector array<double>, hashes binary, buckets array<int>")
    hashed = stored(hashed, "hashed-vectors")
    key = ["hash_table", "bucket", "dims"]
    placed = hashed.select("*", F.size("vector").alias("dims"), F.posexplode("buckets").alias("hash_table", "bucket"))
    sizes = placed.groupBy(key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = placed.join(sizes, key).withColumn("own", own).withColumn("other", F.explode(
        F.expr("sequence(0L, blocks - 1)"))).withColumns({
            "first": F.least("own", "other"), "second": F.greatest("own", "other")})
    found = stored(paired.select("node", "copies", "vector", "hashes", "own", "first", "second", *key).groupBy(
        *key, "first", "second").applyInArrow(
        lambda group: _local_links(group, min_cosine), "src long, dst long, links long"), "vector-links")
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("src", "dst"))
    nodes = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"))
    joined = stored(rows.join(nodes, "vector", "left").select("vec_id", "n_links", "root"), "vector-groups")
    first = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    return joined.join(first, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return vector_links(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
