"""Property tests of the sequential summaries on generated streams."""

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import sketches as sk

streams = st.lists(st.integers(min_value=-5, max_value=30), max_size=400)
ks = st.integers(min_value=1, max_value=12)


@settings(max_examples=200, deadline=None)
@given(streams, ks)
def test_misra_gries_bounds(values, k):
    f = collections.Counter(values)
    n = len(values)
    got = sk.misra_gries_counters(values, k)
    assert len(got) <= k
    for x, c in f.items():
        assert 0 <= c - got.get(x, 0) <= n / (k + 1)
    assert all(e >= 1 for e in got.values())


@settings(max_examples=200, deadline=None)
@given(streams, ks)
def test_space_saving_bounds(values, k):
    f = collections.Counter(values)
    n = len(values)
    got = sk.space_saving_counters(values, k)
    assert len(got) <= k
    assert sum(got.values()) == n
    for x, e in got.items():
        assert f[x] <= e <= f[x] + n / k
    for x, c in f.items():
        if c > n / k:
            assert x in got


@settings(max_examples=100, deadline=None)
@given(streams, streams, ks)
def test_continuing_equals_one_pass(first, second, k):
    assert sk.misra_gries_continue(sk.misra_gries_counters(first, k), second, k) == \
        sk.misra_gries_counters(first + second, k)
    assert sk.space_saving_continue(sk.space_saving_counters(first, k), second, k) == \
        sk.space_saving_counters(first + second, k)


def _naive_misra_gries(values, k):
    counters = {}
    for x in values:
        if x in counters:
            counters[x] += 1
        elif len(counters) < k:
            counters[x] = 1
        else:
            counters = {y: c - 1 for y, c in counters.items() if c > 1}
    return counters


@settings(max_examples=300, deadline=None)
@given(streams, ks)
def test_misra_gries_equals_naive_rule(values, k):
    assert sk.misra_gries_counters(values, k) == _naive_misra_gries(values, k)
