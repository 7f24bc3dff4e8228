"""Document operators on small made-up rows, against brute force and round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from logwell.llm import decontamination, licenses, packing, repeats, sharding, simhash, token_counts, toxicity
from logwell.llm.common import forget_in_worker

DOCS = "doc_id long, text string, bucket string"
ODD = [(None, "no id here"), (None, None), (7, ""), (7, ""), (8, None), (9, "one"), (10, "x " * 30000)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passages = ["".join(rng.choice("abé ") for _ in range(rng.randint(30, 140))) for _ in range(12)]
    out = []
    for i in range(150):
        parts = [rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.5 else
                 "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 90))) for _ in range(rng.randint(0, 6))]
        out.append((rng.choice([i, i, i, 5]), "".join(parts)))
    return [(100 + i if i else i, t) for i, t in out] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame([(i, t, "other") for i, t in rows], DOCS).repartition(4).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def brute_cuts(rows):
    first, out = {}, []
    for i, t in rows:
        data = (t or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], i), i)
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeats_equal_brute_force(docs, nothing, rows):
    cut = repeats.cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert sorted(map(tuple, cut.collect()), key=str) == brute_cuts(rows)
    assert repeats.cut_repeats(nothing).count() == 0
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.count() <= docs.count()


def test_passages_are_cut_with_one_shuffle_of_the_texts(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = repeats.without_repeats(docs.withColumn("n_chars", F.length("text")))
        got = left.collect()
        plan = left._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 2 and "ReusedExchange" in plan
    assert {(None, None), (None, "no id here"), (7, ""), (8, None), (9, "one")} <= {(r.doc_id, r.text) for r in got}
    assert all(r.bucket == "other" and r.n_chars == (None if r.text is None else len(r.text)) for r in got)


def test_near_duplicates_equal_brute_force(docs, nothing, rows):
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in range(len(rows)):
        lower = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
        if lower == group:
            break
        group = lower
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (i, least.get(g)) if x is not None), default=None)
    want = sorted(((i, least[g]) for (i, _), g in zip(rows, group)), key=str)
    got = simhash.near_duplicate_groups(docs)
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == want
    assert simhash.near_duplicate_groups(nothing).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_every_close_fingerprint_visits_the_home_anchor():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2 ** 63, 300, dtype=np.int64)
    near = x.copy()
    for i in range(len(near)):
        for bit in rng.choice(63, i % 3, replace=False):
            near[i] ^= np.int64(1) << np.int64(bit)
    who, anchor, home = simhash.anchors(x)
    homes = dict(zip(who[home].tolist(), anchor[home].tolist()))
    who, anchor, _ = simhash.anchors(near)
    assert set(homes.items()) <= set(zip(who.tolist(), anchor.tolist()))


def test_packing_keeps_every_token_once(docs, nothing, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows), key=str)
    assert sorted(((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0), key=str) == want
    assert sum(p.length for p in pieces) == sum(n for _, n in want)
    assert all(zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length for p in pieces)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(nothing, path).count() == 0


def test_words_have_the_tokenizers_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop, é é \x1c x", "<|endoftext|> a. b... C,", "\t\r\n", "ΑΣ İ 12a"]
    want = [np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert packing.encode_words(pa.array(texts, pa.string()), path) == want


def test_shards_are_even_and_gapless(docs, nothing, rows):
    placed = sharding.shuffle_into_shards(docs, shards=5, bucket_bytes=2000).collect()
    assert sorted(((r.doc_id, r.text) for r in placed), key=str) == sorted(rows, key=str)
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_license_notices():
    scan = licenses.scan_text
    assert scan("Released under the MIT License.") == (5, 1, 3, 3, "mit", "mit,mit-notice", 1.0)
    assert scan("the apache license")[4:] == ("apache", "apache", 0.5)
    assert scan("Licensed under the Apache License, Version 2.0.").labels == "apache,apache-2.0"
    assert scan("under the GNU General Public License, version 9").labels == "gpl"
    assert scan(None) == scan("") == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Text: CC BY 4.0. No warranty.", "cc-by"),
    ("Creative Commons Attribution No Derivatives", "cc-by-nd"),
    ("under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("https://creativecommons.org/licenses/by-nd/4.0/", "cc-by-nd"),
    ("released under the CC0 1.0 dedication", "cc0"),
    ("under the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("under the BSD 3-Clause License", "bsd-notice"),
    ("Send it to me and cc by noon.", ""),
])
def test_common_licenses_are_known(text, labels):
    assert licenses.scan_text(text)[5:] == (labels, 1.0 if labels else 0.0)


def test_toxicity_learns_words_and_stems(spark, docs):
    # Made-up labelled texts; "grobnar..." stands for an inflected insult.
    rng = random.Random(1)
    filler = lambda: " ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(20))
    toxic = [(f"{filler()} you zwickel grobnar{rng.choice('abcdefghij')}{rng.choice('xyz')} {filler()}", 1) for _ in range(60)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(toxic + [(filler(), 0) for _ in range(200)], "text string, toxic int"))
    scorer = toxicity.ToxicityScorer(lexicon)
    assert scorer.score("you zwickel") > 0.7 and scorer.score("you zwikel") > 0.7 and scorer.score("so grobnarqq") > 0.7
    assert scorer.score('they wrote "zwickel" on it') < 0.7
    assert scorer.score(None) == scorer.score("") == scorer.score("a clean text") == 0
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int")).terms == ()
    assert docs.select(toxicity.toxicity_column("text", lexicon)).count() == docs.count()


def test_token_files_are_counted_across_blocks(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 9, 5000).astype("<u2")
    (tmp_path / "a.bin").write_bytes(tokens.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 7)
    got = token_counts.count_document_tokens(spark, str(tmp_path), 3).orderBy("start").collect()
    ends = np.flatnonzero(tokens == 3)
    want = np.diff(np.r_[-1, ends, [] if ends[-1] == 4999 else 4999]).astype(int).tolist()
    assert [r.tokens for r in got] == want
    assert [r.document for r in got] == list(range(len(want)))
    assert sum(not r.ended for r in got) == int(ends[-1] != 4999)


@pytest.mark.parametrize("width, end_id", [(1, 10), (2, 0), (2, 10), (2, 0xBBEF), (4, 0x0A0A)])
def test_a_token_file_is_read_in_splits(spark, tmp_path, width, end_id):
    rng = np.random.default_rng(width + end_id)
    tokens = rng.choice([end_id, 10, 0, 1, 200, 10 << 8 * (width - 1)], 3000).astype(f"<u{width}")
    data = b"\xef\xbb\xbf\x00" + tokens.tobytes()
    (tmp_path / "a b.bin").write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        counted = token_counts.count_document_tokens(spark, str(tmp_path), end_id, width)
        got = [(r.start, r.tokens, r.ended) for r in counted.orderBy("start").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    tokens = np.frombuffer(data, f"<u{width}")
    ends = np.flatnonzero(tokens == end_id).tolist()
    starts = [0, *(e + 1 for e in ends)]
    want = [(a, e - a + 1, True) for a, e in zip(starts, ends)]
    assert got == want + [(starts[-1], len(tokens) - starts[-1], False)] * (starts[-1] < len(tokens))


def test_benchmark_items_are_found(spark, docs, nothing):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    say = lambda n: rng.choices(words, k=n)
    items = [(k, say(n)) for k, n in enumerate((16, 40, 25, 60))]
    texts = [(i, " ".join(say(200))) for i in range(200)]
    for k, item in items:
        changed = [w if j % 9 else "changed" for j, w in enumerate(item)]
        texts += [(1000 + k, " ".join(say(77) + item + say(50))), (2000 + k, " ".join(say(30) + changed + say(9)))]
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items] + [(9, ""), (10, None)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(base + k, k) for k, _ in items for base in (1000, 2000)}
    assert decontamination.drop_leaks(docs, bench).count() == docs.count()
    assert decontamination.find_leaks(nothing, bench).count() == 0


def own_megabytes() -> float:
    with open("/proc/self/smaps_rollup") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("Anonymous:")) / 1024


def test_repeats_leave_no_memory_taken_in_workers():
    # Random bytes made up for the test stand for a block of two documents.
    text = np.random.default_rng(1).integers(0, 256, 8 << 20, np.uint8).tobytes()
    block = pa.RecordBatch.from_pydict({"block": [0], "ids": [[1, 2]], "ends": [[4 << 20, 8 << 20]], "data": [zstandard.compress(text)]})
    forget_in_worker()
    before = own_megabytes()
    for _ in repeats._ask(2)(iter([block])):
        pass
    assert own_megabytes() - before < 8
