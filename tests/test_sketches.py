"""Counter summaries and Count-Min: hand-traced vectors, error bounds against
exact counts, and independence from sharding."""

import collections

import pytest
from pyspark.sql import functions as F

from quarry.operators import sketches as sk
from quarry.plans import sketch_study as study

# Two short streams, made up and traced by hand for k = 2.
STREAM_A = [8, 3, 8, 5, 8, 3]
STREAM_B = [4, 9, 6, 9, 9, 2, 4]


def test_sequential_misra_gries_vectors():
    assert sk.misra_gries_counters(STREAM_A, 2) == {8: 2, 3: 1}
    assert sk.misra_gries_counters(STREAM_B, 2) == {9: 1}
    assert sk.misra_gries_counters(STREAM_B[:3], 2) == {}


def test_sequential_space_saving_vectors():
    assert sk.space_saving_counters(STREAM_A, 2) == {8: 3, 3: 3}
    assert sk.space_saving_counters(STREAM_B, 2) == {2: 3, 4: 4}


def _stream_df(spark, streams):
    rows = []
    seq = 0
    for sid, values in streams.items():
        for v in values:
            rows.append((sid, seq, v))
            seq += 1
    return spark.createDataFrame(rows, "stream_id int, seq long, item long")


def test_one_partition_equals_sequential(spark):
    df = _stream_df(spark, {1: STREAM_A, 2: STREAM_B}).coalesce(1)
    mg = {(r.stream_id, r.item): r.estimate for r in sk.misra_gries(df, k=2).collect()}
    assert mg == {(1, 8): 2, (1, 3): 1, (2, 9): 1}
    ss = {(r.stream_id, r.item): r.estimate for r in sk.space_saving(df, k=2).collect()}
    assert ss == {(1, 8): 3, (1, 3): 3, (2, 2): 3, (2, 4): 4}


def _zipfish(n, distinct, seed):
    import random
    rnd = random.Random(seed)
    weights = [1.0 / (i + 1) for i in range(distinct)]
    lo = -(distinct // 4)
    return rnd.choices(range(lo, lo + distinct), weights=weights, k=n)


@pytest.mark.parametrize("partitions", [1, 5, 37])
def test_bounds_hold_for_any_partitioning(spark, partitions):
    streams = {1: _zipfish(3000, 400, 1), 2: _zipfish(500, 50, 2), 3: [7] * 40}
    df = _stream_df(spark, streams).repartition(partitions)
    k = 20
    mg = sk.misra_gries(df, k=k).collect()
    ss = sk.space_saving(df, k=k).collect()
    for sid, values in streams.items():
        f = collections.Counter(values)
        n = len(values)
        got_mg = {r.item: r.estimate for r in mg if r.stream_id == sid}
        got_ss = {r.item: r.estimate for r in ss if r.stream_id == sid}
        assert len(got_mg) <= k and len(got_ss) <= k
        for x, c in f.items():
            e = got_mg.get(x, 0)
            assert 0 <= c - e <= n / (k + 1)
            if c > n / (k + 1):
                assert x in got_mg
            if c > n / k:
                assert x in got_ss
        for x, e in got_mg.items():
            assert e >= 1
        for x, e in got_ss.items():
            assert f[x] <= e <= f[x] + n / k


def test_count_min_never_under_and_sums(spark):
    streams = {1: _zipfish(2000, 300, 3), 2: [None, 1, 1, -2] * 5}
    rows = [(sid, i, v) for sid, vals in streams.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "stream_id int, seq long, item long")
    cells = sk.count_min_build(df, width=50, depth=4)
    sums = {(r.stream_id, r.hash_row): r.s for r in cells.groupBy("stream_id", "hash_row")
            .agg(F.sum("n").alias("s")).collect()}
    assert sums[(1, 0)] == 2000 and sums[(2, 3)] == 15
    counts = df.filter(F.col("item").isNotNull()).groupBy("stream_id", "item").count()
    est = sk.count_min_estimate(cells, counts, width=50, depth=4).join(counts, ["stream_id", "item"]).collect()
    assert len(est) == counts.count()
    assert all(r.estimate >= r["count"] for r in est)


def test_count_min_merge_equals_whole(spark):
    df = _stream_df(spark, {1: _zipfish(800, 90, 4)})
    whole = {tuple(r) for r in sk.count_min_build(df).collect()}
    parts = sk.count_min_build(df.filter("seq % 2 = 0")).unionByName(sk.count_min_build(df.filter("seq % 2 = 1")))
    assert {tuple(r) for r in sk.count_min_merge(parts).collect()} == whole


def test_merge_of_pieces_keeps_bounds(spark):
    values = _zipfish(4000, 500, 5)
    df = _stream_df(spark, {1: values})
    k = 30
    piece = F.pmod(F.col("seq"), F.lit(3))
    mg = sk.merge_misra_gries(sk.misra_gries_pieces(df, piece, k=k), "item", k, ["stream_id"]).collect()
    ss = sk.merge_space_saving(sk.space_saving_pieces(df, piece, k=k), "item", k, ["stream_id"]).collect()
    f = collections.Counter(values)
    n = len(values)
    assert len(mg) <= k and len(ss) <= k
    got = {r.item: r.estimate for r in mg}
    for x, c in f.items():
        assert 0 <= c - got.get(x, 0) <= n / (k + 1)
    got = {r.item: r.estimate for r in ss}
    for x, c in f.items():
        if c > n / k:
            assert x in got
    for x, e in got.items():
        assert f[x] <= e <= f[x] + n / k


def test_decile_items_rank_by_value_and_frequency(spark):
    counts = spark.createDataFrame(
        [(1, -3, 1), (1, 0, 9), (1, 5, 2), (1, 9, 9), (1, 11, 1), (1, 12, 1), (1, 13, 1), (1, 14, 1),
         (1, 15, 1), (1, 16, 1), (1, 17, 1), (2, 4, 3)], "stream_id int, item long, n long")
    by_value = {(r.stream_id, r.item, r.n_items) for r in study.decile_items(counts, ["stream_id"]).collect()}
    assert by_value == {(1, -3, 2), (1, 0, 2), (2, 4, 1)}
    by_freq = {(r.stream_id, r.item) for r in study.decile_items(counts, ["stream_id"], rank_by="frequency").collect()}
    assert by_freq == {(1, 0), (1, 9), (2, 4)}


def test_rank_within_groups(spark):
    from quarry.operators.ranking import rank_within_groups
    rows = [(1, v) for v in range(-50, 350)] + [(2, v * 3) for v in range(40)] + [(3, 7)]
    df = spark.createDataFrame(rows, "stream_id int, item long").repartition(5)
    got = {(r.stream_id, r.item): r._rank for r in
           rank_within_groups(df, ["stream_id"], [F.asc("item")]).collect()}
    want = {}
    for sid in (1, 2, 3):
        for i, v in enumerate(sorted(v for s, v in rows if s == sid)):
            want[(sid, v)] = i + 1
    assert got == want
    chosen = study.decile_items(df.withColumn("n", F.lit(1)), ["stream_id"])
    assert {(r.stream_id, r.item) for r in chosen.collect()} == \
        {k for k, r in want.items() if r <= {1: 40, 2: 4, 3: 1}[k[0]]}


def test_hot_stream_is_split_and_keeps_bounds(spark):
    # One stream holds over half of all rows.
    streams = {s: _zipfish(400, 60, s) for s in range(1, 9)}
    streams[9] = _zipfish(4000, 300, 99)
    df = _stream_df(spark, streams).repartition(16)
    k = 25
    mg = sk.misra_gries(df, k=k).filter("stream_id = 9").collect()
    ss = sk.space_saving(df, k=k).filter("stream_id = 9").collect()
    f = collections.Counter(streams[9])
    n = len(streams[9])
    got = {r.item: r.estimate for r in mg}
    assert all(0 <= c - got.get(x, 0) <= n / (k + 1) for x, c in f.items())
    got = {r.item: r.estimate for r in ss}
    assert all(f[x] <= e <= f[x] + n / k for x, e in got.items())
    assert all(x in got for x, c in f.items() if c > n / k)


def test_raw_rows_are_never_shuffled(spark, monkeypatch, capsys):
    """Only the counters leave the partition in which their rows lie."""
    from pyspark.sql import DataFrameWriter

    plans = []

    def explained(writer, *args, write=DataFrameWriter.parquet, **options):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    sk.misra_gries(_stream_df(spark, {1: _zipfish(500, 50, 1)}), k=5).collect()
    assert len(plans) == 1 and "MapInPandas" in plans[0] and "Exchange" not in plans[0]


@pytest.mark.parametrize("kind", ["mg", "ss"])
def test_summaries_continued_many_times_keep_their_bounds(spark, tmp_path, kind):
    """A whole, valid summary is there after every batch."""
    k, before, seen = 12, None, collections.Counter()
    for batch in range(7):
        values = _zipfish(150, 60, batch)
        merged = sk.continue_summaries(kind, before, _stream_df(spark, {1: values}).repartition(3), str(tmp_path / "parts"), k)
        merged.write.parquet(str(tmp_path / str(batch)))
        before = spark.read.parquet(str(tmp_path / str(batch)))
        seen.update(values)
        n, found = seen.total(), {r.item: r.estimate for r in before.collect()}
        assert len(found) <= k
        if kind == "mg":
            assert all(0 <= c - found.get(x, 0) <= n / (k + 1) for x, c in seen.items())
        else:
            assert all(seen[x] <= e <= seen[x] + n / k for x, e in found.items())
            assert all(x in found for x, c in seen.items() if c > n / k)
