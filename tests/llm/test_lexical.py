"""Ranked word search against a plain loop over all documents.  All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    texts, total = len(held), sum(c.total() for _, c in held)
    found = Counter(w for _, c in held for w in c)
    asked, out = defaultdict(set), set()
    for item, text in items:
        asked[item].update(words(text))
    for item, terms in asked.items():
        scores = []
        for row, (name, counts) in enumerate(held):
            m = 10 + 90 * counts.total() * texts // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * found[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                        for w in terms & counts.keys())
            if score:
                scores.append((-score, name is None, name or 0, row))
        out |= {(item, rank, None if missing else name, -score) for rank, (score, missing, name, _) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("k, slice_rows, bundle_items", [(3, 10_000, 256), (10, 40, 2), (200, 7, 1)])
def test_ranking_equals_a_plain_loop(spark, k, slice_rows, bundle_items):
    chance = random.Random(k)
    vocabulary = ["the", "of", "Été", "B2B", "naïve", *(f"w{n}" for n in range(60))]
    some = lambda n: " ".join(chance.choices(vocabulary, [60 / (r + 1) for r in range(len(vocabulary))], k=n))
    docs = [(n, some(chance.randrange(1, 60))) for n in range(120)]
    docs += [(7, docs[7][1]), (7, docs[7][1]), (None, docs[8][1]), (None, docs[8][1]), (500, None), (501, ""), (502, "?! ,"), (503, some(5000))]
    items = [(n, some(8)) for n in range(6)] + [(3, "w1, W2 the"), (20, None), (21, "unheard"), (22, "The THE the"), (None, "w3 of")]
    found = lexical.rank_documents(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(4),
                                   spark.createDataFrame(items, "item_id int, text string"), k, slice_rows=slice_rows, bundle_items=bundle_items)
    assert {tuple(r) for r in found.collect()} == plain_ranking(docs, items, k)


def test_empty_tables_give_no_rows(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert lexical.rank_documents(none, some, item_column="doc_id").count() == 0
    assert lexical.rank_documents(some, none, item_column="doc_id").count() == 0
