"""Item streams: nulls dropped, redelivered rows counted once, values
truncated toward zero; exact counts, ratios, entropy and heavy hitters."""

import collections
import math

import pytest

from quarry.operators import frequency as fq

# seq, stream_id, value: a redelivered row (same seq), nulls, negatives near zero.
ROWS = [(1, 1, 2.5), (2, 1, -0.7), (3, 1, 0.4), (2, 1, -0.7), (4, 1, None), (5, 1, -1.2), (6, 1, 2.9),
        (7, 2, 9e15), (8, 2, 9e15), (9, 3, None), (10, 1, 2.0)]


def _items(spark):
    df = spark.createDataFrame(ROWS, "seq long, stream_id int, value double")
    return fq.stream_items(df)


def _truth():
    seen = {}
    for seq, sid, v in ROWS:
        if v is not None:
            seen[seq] = (sid, int(v))
    per = collections.defaultdict(collections.Counter)
    for sid, item in seen.values():
        per[sid][item] += 1
    return per


def test_counts_and_distinct(spark):
    got = {(r.stream_id, r.item): (r.n, r.n_distinct) for r in fq.item_frequencies(_items(spark)).collect()}
    want = {(sid, item): (n, len(c)) for sid, c in _truth().items() for item, n in c.items()}
    assert got == want
    assert got[(1, 0)] == (2, 3)  # -0.7 and 0.4 both truncate to 0; the redelivery counts once


def test_probabilities_and_entropy(spark):
    probs = fq.item_probabilities(_items(spark)).collect()
    sums = collections.Counter()
    for r in probs:
        sums[r.stream_id] += r.p
    assert all(s == pytest.approx(1.0) for s in sums.values())
    ent = {r.stream_id: r for r in fq.item_entropy(_items(spark)).collect()}
    for sid, c in _truth().items():
        n = sum(c.values())
        h = -sum(v / n * math.log2(v / n) for v in c.values())
        assert ent[sid].n == n and ent[sid].n_distinct == len(c)
        assert ent[sid].entropy_bits == pytest.approx(h, abs=1e-12)
    assert ent[2].entropy_bits == 0.0
    assert 3 not in ent


def test_heavy_hitters_exclude_the_threshold(spark):
    rows = fq.heavy_hitters_exact(_items(spark), k=1).collect()
    got = {(r.stream_id, r.item) for r in rows}
    # Stream 1 has 6 items over 3 distinct values: 2 (x3) exceeds 6 / 2 only if above 3, so none qualify.
    assert (1, 2) not in got and (2, 9000000000000000) in got
