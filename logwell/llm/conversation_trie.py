"""Shared beginnings of conversations: a trie whose nodes are told apart by composable fingerprints.

A sequence of turns has the fingerprint (n, f): its length and the sum of x * B^i
modulo a prime over its turns, where x is a turn's key and i its place from 0.
Fingerprints combine without their texts, (n, f) * (m, g) = (n + m, f + B^n * g),
so the beginning of one conversation and the rest of another give those of the
conversation built from them, and of each of its own beginnings.
"""

from __future__ import annotations

import hashlib
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwell.llm.common import stored

PRIME = 2 ** 31 - 1
LANES = range(3)
LONGEST_HEAD = 8
DIGIT_BITS = 8
CHUNK_DEPTHS = 4096
TIE_CHARS = 64
NODE = ["depth", *(f"f{k}" for k in LANES)]
CHECKED = ["key1", "key2", *(f"up{k}" for k in LANES)]


def fingerprint_bases(attempt: int) -> list[int]:
    return np.random.default_rng([5, attempt]).integers(1 << 20, PRIME, len(LANES)).tolist()


def _power(base: int, exponent: Column) -> Column:
    """base ** exponent modulo ``PRIME`` for exponents below 2 ** 32, looked up digit by digit."""
    product = F.lit(1).cast("long")
    for shift in range(0, 32, DIGIT_BITS):
        powers = ", ".join(f"{pow(base, d << shift, PRIME)}L" for d in range(1 << DIGIT_BITS))
        digit = F.shiftright(exponent, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        product = product * F.get(F.expr(f"array({powers})"), digit) % PRIME
    return product


def _running(df: DataFrame, groups: list[str], order: list, last: int, **sums: Column) -> DataFrame:
    """Add each sum over the rows of a group up to the current one (``last`` 0) or the one before it (-1)."""
    window = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    return df.withColumns({name: F.coalesce(F.sum(value).over(window), F.lit(0)) for name, value in sums.items()})


def _keyed_turns(turns: DataFrame, attempt: int) -> tuple[DataFrame, bool]:
    """(turns with keys instead of texts, whether each key stands for one role and text only)."""
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumns({
            "key1": F.xxhash64(F.lit(attempt), "role", "text"), "key2": F.xxhash64(F.lit(attempt), "text", "role")})
    texts = said.select("key1", "key2", "role", "text").distinct().groupBy("key1", "key2").count()
    start, size = F.substring("text", 1, TIE_CHARS).alias("start"), F.octet_length("text").cast("long").alias("n_bytes")
    return said.select("conv_id", "turn", "role", start, "key1", "key2", size), texts.where("count > 1").isEmpty()


def _segments(keyed: DataFrame, bases: list[int]) -> tuple[DataFrame, DataFrame]:
    """(turns, segments): fingerprints within pieces of conversations that one task holds, and what comes before each.

    Turns are sorted over all tasks, so a conversation of any length is cut into
    segments. ``x`` is a turn's own term in the running fingerprint ``f`` of its segment.
    """
    order = ["turn", "role", "start", "key1", "key2"]
    spread = keyed.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(
        "conv_id", *order, "copy").withColumn("part", F.spark_partition_id())
    piece = ["conv_id", "part"]
    placed = spread.withColumn("place", F.row_number().over(Window.partitionBy(*piece).orderBy(*order)).cast("long"))
    mask = F.lit(PRIME).cast("long")
    digits = [F.col("key1").bitwiseAND(mask), F.shiftright("key1", 31).bitwiseAND(mask), F.col("key2").bitwiseAND(mask)]
    terms = placed.withColumns({f"x{k}": digits[k] * _power(bases[k], F.col("place") - 1) % PRIME for k in LANES})
    summed = _running(terms, piece, ["place"], 0, **{f"f{k}": F.col(f"x{k}") for k in LANES}).withColumns(
        {f"f{k}": F.col(f"f{k}") % PRIME for k in LANES})
    turns = stored(summed.drop("turn", "role", "start", "copy"), "placed-turns")
    parts = turns.groupBy(*piece).agg(F.count("*").alias("n"), *(
        (F.sum(f"x{k}") % PRIME).alias(f"f{k}") for k in LANES))
    ahead = _running(parts, ["conv_id"], ["part"], -1, ahead=F.col("n")).withColumns(
        {f"b{k}": _power(bases[k], F.col("ahead")) for k in LANES})
    carried = _running(ahead, ["conv_id"], ["part"], -1, **{
        f"before{k}": F.col(f"b{k}") * F.col(f"f{k}") % PRIME for k in LANES})
    return turns, stored(carried.drop(*(f"f{k}" for k in LANES)), "segments")


def _rebuilt(turns: DataFrame, segments: DataFrame, bases: list[int], base: Column, head: Column) -> DataFrame:
    """One row per rebuilt conversation and beginning of it, from the empty one on.

    A row has the beginning's fingerprint, that of the beginning one turn
    shorter (``up``), the key and size of its last turn, and whether it is the whole conversation.
    """
    def whole(name: str, k: int) -> Column:
        return F.pmod(F.col(f"before{k}") + F.col(f"b{k}") * F.col(f"{name}{k}"), F.lit(PRIME))

    first = turns.where(F.col("place") <= LONGEST_HEAD).join(segments, ["conv_id", "part"]).withColumn(
        "place", F.col("place") + F.col("ahead")).where(F.col("place") <= LONGEST_HEAD)
    fields = ["place", "key1", "key2", "n_bytes", *(whole("f", k).alias(f"f{k}") for k in LANES),
              *((F.col(f"b{k}") * F.col(f"x{k}") % PRIME).alias(f"x{k}") for k in LANES)]
    heads = stored(first.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")), "heads")
    built = segments.groupBy("conv_id").agg(F.sum("n").alias("n_turns")).withColumns({
        "base_id": base, "head": F.least(head, F.lit(LONGEST_HEAD)).cast("int")}).join(
        heads.withColumnRenamed("turns", "own"), "conv_id").join(
        heads.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("base")), "base_id", "left")
    taken = F.least("head", F.coalesce(F.size("base"), F.lit(0)))
    built = built.withColumn("taken", taken).withColumn(
        "length", F.col("taken") + F.greatest(F.col("n_turns") - F.col("head"), F.lit(0)))
    for k in LANES:  # f of a turn after the head becomes start + turned * f
        back = ", ".join(f"{pow(bases[k], -d, PRIME)}L" for d in range(LONGEST_HEAD + 1))
        turned = F.get(F.expr(f"array({back})"), F.col("head") - F.col("taken"))
        of_base, of_own = (F.coalesce(F.get(F.col(who)[f"f{k}"], F.col(n) - 1), F.lit(0))
                           for who, n in (("base", "taken"), ("own", "head")))
        built = built.withColumn(f"turned{k}", turned).withColumn(
            f"start{k}", F.pmod(of_base - F.col(f"turned{k}") * of_own, F.lit(PRIME)))
    built = stored(built.drop("own", "base_id", "n_turns"), "rebuilt")

    zero = F.lit(0).cast("long")
    root = built.select("conv_id", "length", zero.alias("depth"), *(zero.alias(f"f{k}") for k in LANES),
                        *(zero.alias(c) for c in [*CHECKED, "n_bytes"]))
    shared = built.select("conv_id", "length", F.explode(F.slice("base", 1, F.col("taken"))).alias("t")).select(
        "conv_id", "length", F.col("t.place").alias("depth"), *(F.col(f"t.f{k}") for k in LANES), "t.key1", "t.key2",
        *(F.pmod(F.col(f"t.f{k}") - F.col(f"t.x{k}"), F.lit(PRIME)).alias(f"up{k}") for k in LANES), "t.n_bytes")
    joined = turns.join(segments.join(built.drop("base"), "conv_id"), ["conv_id", "part"]).where(
        F.col("place") + F.col("ahead") > F.col("head"))
    for k in LANES:
        joined = joined.withColumn(f"x{k}", F.col(f"turned{k}") * (F.col(f"b{k}") * F.col(f"x{k}") % PRIME) % PRIME)
        joined = joined.withColumn(f"f{k}", (F.col(f"start{k}") + F.col(f"turned{k}") * whole("f", k)) % PRIME)
    own = joined.select(
        "conv_id", "length", (F.col("place") + F.col("ahead") - F.col("head") + F.col("taken")).alias("depth"),
        *(f"f{k}" for k in LANES), "key1", "key2",
        *(F.pmod(F.col(f"f{k}") - F.col(f"x{k}"), F.lit(PRIME)).alias(f"up{k}") for k in LANES), "n_bytes")
    rows = root.unionByName(shared).unionByName(own)
    return stored(rows.withColumn("is_end", F.col("depth") == F.col("length")).drop("length"), "beginnings")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids of each node, read in pieces so that no group is held whole."""
    fields = ", ".join(f"{c} long" for c in NODE)

    def join_ids(batches):
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in [*NODE, "conv_id"]))
            found = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in (
                (node, [r[-1] for r in group]) for node, group in groupby(rows, lambda r: r[:-1]))]
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "least", "ids"], r)) for r in found], pa.schema(
                [*((c, pa.int64()) for c in [*NODE, "least"]), ("ids", pa.string())]))

    def digest(batches):
        pieces = (r for batch in batches for r in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])))
        for node, group in groupby(pieces, lambda r: r[:-1]):
            sha = hashlib.sha256(next(group)[-1].encode())
            for piece in group:
                sha.update(b"," + piece[-1].encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], [*node, sha.hexdigest()]))])

    pieces = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(join_ids, f"{fields}, least long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "least").mapInArrow(
        digest, f"{fields}, ends_sha256 string")


def shared_beginnings(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text. Each conversation is rebuilt from
    the first ``head`` turns of conversation ``base`` and its own turns after as
    many; both are expressions on conv_id, and ``head`` is ``LONGEST_HEAD`` at
    most. With ``head`` 0 conversations stay as they are.

    Returns conv_id (the smallest conversation with that beginning), depth (its
    turns), parent_conv_id and the counts n_convs, n_children and n_leaves.
    saved_tokens is what the node and those below it save, in bytes of text, if
    each is kept once. ends_sha256 tells which conversations end there.

    Turns are sorted by number, nulls first, then by role, the text's first
    characters and its key. A null role or text counts as empty, and repeated
    rows as turns of their own; rows without a conv_id are left out. An empty
    table gives no nodes. Texts never leave the input: turns are referred to by
    keys, for which one role and text each is checked, and nodes by fingerprints,
    for which the same last turn and parent are checked. Should either check
    fail, everything is worked out again with other numbers.
    """
    for attempt in count():
        bases = fingerprint_bases(attempt)
        keyed, exact = _keyed_turns(turns, attempt)
        if not exact:
            continue
        rows = _rebuilt(*_segments(keyed, bases), bases, base, head)
        nodes = stored(rows.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("n_bytes").alias("n_bytes"),
            *(F.min(c).alias(c) for c in CHECKED), *(F.max(c).alias(f"{c}_") for c in CHECKED)), "nodes")
        if nodes.where(" OR ".join(f"{c} <> {c}_" for c in CHECKED)).isEmpty():
            break

    above = [(F.col("depth") - 1).alias("depth"), *(F.col(f"up{k}").alias(f"f{k}") for k in LANES)]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(f"f{k}").alias(f"up{k}") for k in LANES),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, NODE, "left").join(parents, ["depth", *(f"up{k}" for k in LANES)], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), F.floor(F.col("depth") / CHUNK_DEPTHS).alias("chunk"))
    nodes = stored(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")), "linked-nodes")

    # A conversation is the smallest of its node from some depth on, down to its end. So below a node lie
    # the rest of its own conversation and all that the other conversations through it are the smallest of.
    sums = {"saved": F.sum("saved"), "leaf": F.sum("leaf")}
    chunks = nodes.groupBy("conv_id", "chunk").agg(*(s.alias(f"{c}_in") for c, s in sums.items()))
    deeper = _running(chunks, ["conv_id"], [F.desc("chunk")], -1, saved_after=F.col("saved_in"),
                      leaf_after=F.col("leaf_in")).drop("saved_in", "leaf_in")
    along = _running(nodes, ["conv_id", "chunk"], [F.desc("depth")], 0, saved_on=F.col("saved"), leaf_on=F.col("leaf"))
    totals = nodes.groupBy("conv_id").agg(F.min("depth").alias("since"), *(s.alias(c) for c, s in sums.items()))
    others = rows.select(*NODE, "conv_id").join(totals, "conv_id").where(F.col("depth") < F.col("since")).groupBy(
        *NODE).agg(*(s.alias(f"{c}_beside") for c, s in sums.items()))
    ends = _end_digests(rows.where("is_end"))
    whole = along.join(deeper, ["conv_id", "chunk"]).join(others, NODE, "left").join(ends, NODE, "left")
    saved, leaves = (F.col(f"{c}_on") + F.col(f"{c}_after") + F.coalesce(f"{c}_beside", F.lit(0)) for c in sums)
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", leaves.alias("n_leaves"),
        saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of the conversations after each has taken up to eight first turns from the head of its group of five."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    conv = F.col("conv_id")
    return shared_beginnings(turns, conv - conv % 5, F.crc32(conv.cast("string").cast("binary")) % 9)
