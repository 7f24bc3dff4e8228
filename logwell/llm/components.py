"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.llm.common import stored


def _pairs(df: DataFrame, src, dst) -> DataFrame:
    return df.select(src.alias("src"), dst.alias("dst")).where("src <> dst")


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node ties its larger neighbours to the smallest node it sees."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    joined = both.join(least, "src").where("dst > src")
    return _pairs(joined, F.col("dst"), F.least("src", "low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node ties itself and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = _pairs(down.join(least, "src"), F.col("dst"), F.col("low"))
    return moved.union(_pairs(least, F.col("src"), F.col("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge and is not itself the smallest of its component.

    ``edges`` has long columns ``src`` and ``dst`` in either direction; repeats
    and self-loops are allowed. ``root`` is the smallest node reachable. The
    alternating star steps need a number of rounds that grows with the logarithm
    of the longest chain, and never gather a component in one task. An empty edge
    table gives an empty result.
    """
    now = stored(_pairs(edges, F.greatest("src", "dst"), F.least("src", "dst")).distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == seen or not state[0]:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        seen = state
        now = stored(_small_star(_large_star(now)), "stars")
