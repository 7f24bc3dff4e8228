"""Document boundaries in flat token files that carry no index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
# Spark's line reader leaves these bytes out at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
BLOCK_SCHEMA = "uri string, split long, block long, size long, head binary, tail binary, found array<long>"


def _blocks(end: bytes):
    """Search the lines of each file split, put together again, for ``end`` at any byte."""
    width = len(end)

    def scan(batches):
        made = 0
        for batch in batches:
            uris, splits = batch["uri"], batch["split"].to_numpy()
            new = pc.not_equal(uris[1:], uris[:-1]).to_numpy(zero_copy_only=False) | (splits[1:] != splits[:-1])
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(splits)] if len(splits) else []
            for a, b in zip(cuts, cuts[1:]):
                data, rows = b"\n".join([*batch["data"][a:b].to_pylist(), b""]), []
                for at in range(0, len(data), BLOCK_TOKENS * width):
                    # Tokens over the edge of two blocks are put together later, from head and tail.
                    block = data[at:at + BLOCK_TOKENS * width]
                    found = [k + width * np.flatnonzero(np.frombuffer(block, f"<u{width}", (len(block) - k) // width, k)
                                                        == int.from_bytes(end, "little")) for k in range(min(width, len(block)))]
                    rows.append((uris[a].as_py(), int(splits[a]), made, len(block), block[:width], block[-width:],
                                 np.sort(np.concatenate(found))))
                    made += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 3, pa.binary(), pa.binary(),
                                                                 pa.list_(pa.int64())))],
                    ["uri", "split", "block", "size", "head", "tail", "found"])

    return scan


def count_document_tokens(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2) -> DataFrame:
    """One row per document in the token files below ``path``: file, document, start, tokens, ended.

    Files are flat little-endian unsigned ids of ``token_bytes`` bytes, documents
    end with ``end_id``, which counts as one of their tokens. Files can have any
    size: Spark deals them out in splits, cut at bytes of value 10, so that any
    store it reads will do. Each split is searched block by block in vectorised
    passes; a running sum of the blocks' sizes gives their places in the file, and
    a running maximum the separator before each block, where its first document
    began. Tokens behind the last separator are a document with ``ended`` false.
    Two separators in a row are a document of one token; an empty file has no
    documents; a file that does not hold whole tokens is refused.
    """
    end = end_id.to_bytes(token_bytes, "little")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("_metadata.file_path").alias("uri"), F.col("path").alias("file"), F.col("length").alias("file_size"))
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("data"))
    by_place = Window.partitionBy("file").orderBy("split", "block")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    nothing, mark = F.lit(b""), F.lit(BYTE_ORDER_MARK)
    placed = lines.mapInArrow(_blocks(end), BLOCK_SCHEMA).join(files, "uri").select(
        "*", F.sum("size").over(Window.partitionBy("file")).alias("read"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("at"),
        F.concat(*(F.coalesce(F.lag("tail", k).over(by_place), nothing) for k in range(token_bytes, 0, -1))).alias("behind"))
    # A line end is counted behind the last line even if the file has none there.
    lost = F.col("file_size") - F.col("read")
    whole = (F.col("file_size") % token_bytes == 0) & lost.isin(-1, 0, 2, 3)
    placed = placed.withColumn("marked", F.when(~whole, F.raise_error(F.concat(
        F.lit("not a file of whole tokens: "), "file")).cast("boolean")).otherwise(lost > 0))
    placed = placed.withColumn("first", F.col("marked") & (F.col("at") == 0)).withColumn(
        "behind", F.when(F.col("marked"), F.concat(mark, "behind")).otherwise(F.col("behind"))).withColumn(
        "at", F.col("at") + F.when(F.col("marked"), len(BYTE_ORDER_MARK)).otherwise(0))
    in_mark = [k for k in range(len(BYTE_ORDER_MARK) // token_bytes) if BYTE_ORDER_MARK[k * token_bytes:][:token_bytes] == end]
    over = F.expr(f"at % {token_bytes}")
    joined = F.concat(F.expr(f"substring(behind, int(length(behind) - at % {token_bytes} + 1))"),
                      F.expr(f"substring(head, 1, int({token_bytes} - at % {token_bytes}))"))
    none = F.array().cast("array<long>")
    ends = F.concat(
        F.when(F.col("first"), F.array(*map(F.lit, in_mark)).cast("array<long>")).otherwise(none),
        F.when((over > 0) & (joined == F.lit(end)), F.array(F.expr(f"at div {token_bytes}"))).otherwise(none),
        F.expr(f"transform(filter(found, x -> (at + x) % {token_bytes} = 0), x -> (at + x) div {token_bytes})"))
    upto = F.expr(f"file_size div {token_bytes}")
    blocks = placed.select("file", "split", "block", upto.alias("upto"), ends.alias("ends")).withColumn(
        "ends", F.expr("filter(ends, x -> x < upto)"))
    before, after = earlier, by_place.rowsBetween(1, Window.unboundedFollowing)
    stitched = blocks.select(
        "file", "ends", "upto",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.count("*").over(after).alias("blocks_left"))
    # The last block also closes the tokens that no separator follows.
    stitched = stitched.withColumn("open", (F.col("blocks_left") == 0) & (
        F.coalesce(F.array_max("ends"), "last_end") < F.col("upto") - 1))
    ends = F.when(F.col("open"), F.concat("ends", F.array(F.col("upto") - 1))).otherwise(F.col("ends"))
    starts = F.concat(F.array("last_end"), "ends")
    rows = stitched.select("file", "documents", "open", F.size(ends).alias("n"), F.posexplode(
        F.arrays_zip(F.slice(starts, 1, F.size(ends)).alias("before"), ends.alias("end"))).alias("k", "span"))
    return rows.select("file", (F.col("documents") + F.col("k")).alias("document"), (F.col("span.before") + 1).alias("start"),
                       (F.col("span.end") - F.col("span.before")).alias("tokens"),
                       (~(F.col("open") & (F.col("k") == F.col("n") - 1))).alias("ended"))
