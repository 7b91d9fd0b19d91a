"""Suffix arrays and repeated strings against brute force.  All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm.suffixes import common_prefixes, suffix_order


def shared_bytes(a: bytes, b: bytes) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\0a", b"abcdefg\xff"])
def test_suffixes_are_sorted_and_compared(letters):
    chance = random.Random(1)
    for n in (0, 1, 2, 7, 8, 9, 40, 200):
        data = bytes(chance.choices(letters, k=n)) * 2
        plain = sorted(range(len(data)), key=lambda i: data[i:])
        order = suffix_order(np.frombuffer(data, np.uint8))
        assert order.tolist() == plain
        assert common_prefixes(np.frombuffer(data, np.uint8), order).tolist() == [
            shared_bytes(data[a:], data[b:]) if r else 0 for r, (a, b) in enumerate(zip([0, *plain], plain))]


def plainly_removed(texts: list[bytes], length: int) -> list[tuple[bytes, int, int]]:
    """Kept bytes, removed bytes and removed stretches of each text, window by window."""
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, np.int8)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = 1
        out.append((bytes(b for b, g in zip(t, gone[1:]) if not g), int(gone.sum()), int((np.diff(gone) == 1).sum())))
    return out


@pytest.mark.parametrize("length, shard_bytes", [(20, 1 << 20), (20, 300), (7, 64)])
def test_repeats_are_removed_as_by_brute_force(spark, length, shard_bytes):
    chance = random.Random(length)
    some = lambda n: "".join(chance.choices("abcdé ", k=n))
    passage, other = some(60), some(35)
    texts = [some(chance.randrange(80)) + passage[chance.randrange(9):60 - chance.randrange(9)] + some(chance.randrange(40)) for _ in range(60)]
    texts += [other + some(30) + other, "ab" * 50, "x" * 90, "", None, None, some(length - 2), some(300), passage, passage]
    texts += texts[:5]
    frame = spark.createDataFrame([(k % 9 or None, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, kept string").repartition(5)
    found = repeats.remove_repeats(frame, length=length, shard_bytes=shard_bytes).collect()
    encoded = [(t or "").encode() for t in texts]
    plain = [(k % 9 or None, *rest) for k, rest in enumerate(plainly_removed(encoded, length))]
    assert Counter((r.id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == Counter(plain)


def test_no_texts_give_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
