"""Benchmark items must be found wherever the word-by-word check accepts them, however common they have become."""

import random

import pytest

from logwell.llm import decontamination
from logwell.llm.licenses import words_of

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("ra", "lo", "ni", "tu", "se", "mi")]


def made_up_text(rng, size):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(size))


@pytest.mark.parametrize("every, size", [(2, 100), (3, 60)])
def test_a_leak_in_a_large_share_of_texts_is_found_in_each(spark, every, size):
    rng = random.Random(every)
    item = made_up_text(rng, 24)
    texts = []
    for k in range(600):
        words = made_up_text(rng, size - 24 * (k % every == 0)).split(" ")
        at = rng.randrange(len(words))
        texts.append((k, " ".join(words[:at] + [item] * (k % every == 0) + words[at:])))
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(0, 600, every))


def test_reworded_short_items_are_found_where_the_check_accepts_them(spark):
    rng = random.Random(7)
    items = [(k, made_up_text(rng, rng.choice([12, 24, 40]))) for k in range(40)]
    texts = []
    for k in range(400):
        words = items[k % 40][1].split(" ")
        for _ in range(len(words) // 4):  # swap words of the item for others, or put others between
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [made_up_text(rng, 1)]
        texts.append((k, f"{made_up_text(rng, rng.randrange(200))} {' '.join(words)} {made_up_text(rng, 90)}"))

    vocabulary = {}
    parsed = [decontamination.Item(k, t, vocabulary) for k, t in items]
    want = set()
    for k, text in texts:
        own, item = [vocabulary.get(w, 0) for w in words_of(text)], parsed[k % 40]
        reach = len(item.words) + decontamination.HALF_PASSAGE
        if any(decontamination.check_item(item, own[max(0, at - reach):at + reach]) for at in range(0, len(own), 8)):
            want.add((k, k % 40))
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want) > 200 and len(got & want) >= 0.99 * len(want), (len(want), sorted(want - got))
