"""Linear trainers: the hand-computed gradient step, closed-form moments
against direct sums, and convergence of the sharded trainers."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import regression as rg
from quarry.sources import numeric as num


def test_one_gradient_step(spark):
    df = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.5, 0.5), (2, 1.0, 1.0)], "row_id long, x double, y double")
    r = rg.linear_loss_gradient(df, 10.0, -20.0).first()
    assert r.loss == pytest.approx(126.875)
    assert r.grad_a == pytest.approx(-18.75)
    assert r.grad_b == pytest.approx(-46.5)
    assert r.n == 3
    # A summed-gradient step with lr 0.008 gives a = 10.15, b = -19.628.
    assert 10.0 - 0.008 * r.grad_a == pytest.approx(10.15)
    assert -20.0 - 0.008 * r.grad_b == pytest.approx(-19.628)


def test_moments_match_direct_loss(spark):
    rows = [(i, i / 7.0, 2.0 * i / 7.0 + (i % 3) * 0.1) for i in range(50)]
    df = spark.createDataFrame(rows, "row_id long, x double, y double")
    m = rg.Moments.of(df)
    direct = sum((y - (1.5 * x - 0.25)) ** 2 for _, x, y in rows) / 2
    assert m.sse_half(1.5, -0.25) == pytest.approx(direct)
    ga, gb = m.mean_gradient(1.5, -0.25)
    assert ga == pytest.approx(sum((1.5 * x - 0.25 - y) * x for _, x, y in rows) / 50)
    assert gb == pytest.approx(sum((1.5 * x - 0.25 - y) for _, x, y in rows) / 50)


def test_numeric_ingest_rules(spark):
    # Made-up sample lines covering the accepted and rejected shapes.
    lines = [(0, "# idx x y"), (1, "0 1.5 2"), (2, "1\t-2e+01\t3."), (3, "  2  .5   7  "), (4, "3 NA 1"),
             (5, "4 1 -"), (6, ""), (7, "5 1"), (8, "6 1 2 3"), (9, "7 nan 1"), (10, "8 1e999 1"), (11, "9 +4 -.25")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.row_id: (r.x, r.y) for r in num.numeric_ingest(df).collect()}
    assert got == {1: (1.5, 2.0), 2: (-20.0, 3.0), 3: (0.5, 7.0), 8: (1.0, 2.0), 11: (4.0, -0.25)}
    assert num.numeric_rejects(df).count() == len(lines) - len(got)


def test_lines_are_cut_up_once(spark):
    df = spark.createDataFrame([(0, "0 1 2"), (1, None), (2, " "), (3, "1 2")], "line_no long, line string")
    for rows, found in ((num.numeric_ingest(df), [0]), (num.rows_without_y(df), [3]), (num.numeric_rejects(df), [1, 2, 3])):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
        assert sorted(r[0] for r in rows.collect()) == found


def test_minmax_scale_constant_column(spark):
    df = spark.createDataFrame([(0, 1.0, 5.0), (1, 3.0, 5.0)], "row_id long, x double, y double")
    got = sorted((r.x, r.y) for r in rg.minmax_scale(df).collect())
    assert got == [(0.0, 0.0), (1.0, 0.0)]


def test_split_depends_on_row_id_only(spark):
    df = spark.range(0, 100).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in rg.train_test_split(df).collect()}
    b = {r.row_id: r.split for r in rg.train_test_split(df.repartition(7)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 30


def _line_data(spark, n=3000):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        x = rnd.random()
        rows.append((i, x, 0.7 * x + 0.1 + rnd.gauss(0, 0.05), "test" if i % 10 < 3 else "train"))
    return spark.createDataFrame(rows, "row_id long, x double, y double, split string")


@pytest.mark.parametrize("shards", [1, 3])
def test_sharded_trainers_approach_least_squares(spark, shards):
    # 8,400 train rows: one shard, or three shards of about 2,800 rows.
    data = _line_data(spark, 12000)
    tr, te = data.filter("split = 'train'"), data.filter("split = 'test'")
    a, b = rg.least_squares(tr)
    best_possible = rg.Moments.of(te).sse_half(a, b)
    for batch, gamma, epochs, factor in [(10, 0.0, 24, 1.05), (1, 0.0, 8, 1.10), (1, 0.9, 8, 1.30)]:
        hist, curve = rg.sharded_sgd(tr, te, 10.0, -20.0, 0.02, epochs, batch, gamma,
                                     shards=shards)
        best = hist.agg(F.min("test_loss")).first()[0]
        assert best <= factor * best_possible
        assert curve.count() == epochs


@pytest.mark.parametrize("shards", [1, 3])
@pytest.mark.parametrize("batch, gamma", [(1, 0.9), (7, 0.0)])
def test_shards_together_make_the_sequential_descent(spark, batch, gamma, shards):
    """Parameters and losses against the same updates, one by one, in plain Python."""
    data = _line_data(spark, 200)
    points = {r.row_id: (r.x, r.y) for r in data.collect()}
    a, b, va, vb = 4.0, -3.0, 0.0, 0.0
    want, losses = [], []
    batches = defaultdict(list)
    for r in rg.epoch_batches(data, batch, 30, shards=shards).orderBy("epoch", "shard", "pos").collect():
        batches[r.epoch, r.shard, r.batch].append(points[r.row_id])
    for (epoch, _, _), part in batches.items():
        loss = sum((a * x + b - y) ** 2 / 2 for x, y in part)
        ga = sum((a * x + b - y) * x for x, y in part) / len(part)
        gb = sum(a * x + b - y for x, y in part) / len(part)
        va, vb = gamma * va + 0.05 * ga, gamma * vb + 0.05 * gb
        a, b = a - va, b - vb
        if len(want) < epoch:
            want.append([epoch, a, b, 0.0, 0])
        want[-1][1:] = a, b, want[-1][3] + loss / 200, want[-1][4] + 1
        losses.append((epoch, want[-1][4] - 1, len(part), loss / len(part)))
    table = rg.sharded_sgd_table(data, data, 4.0, -3.0, 0.05, 30, batch, gamma, shards=shards)
    for found, right in zip(table.drop("test_loss").orderBy("epoch").collect(), want, strict=True):
        assert tuple(found) == pytest.approx(right)
    updates = rg.sharded_sgd_updates(data, 4.0, -3.0, 0.05, 30, batch, gamma, shards=shards)
    for found, right in zip(updates.orderBy("epoch", "step").collect(), losses, strict=True):
        assert tuple(found) == pytest.approx(right)


def test_descents_side_by_side_give_what_each_gives_alone(spark):
    data = _line_data(spark, 230)
    descents = [rg.Descent(4.0, -3.0, 0.05, 3, 10), rg.Descent(4.0, -3.0, 0.05, 5, 1, 0.9), rg.Descent(1.0, 0.0, 0.02, 4, 4)]
    for own, table in zip(descents, rg.sharded_sgd_tables(data, data, descents, shards=3), strict=True):
        alone = rg.sharded_sgd_table(data, data, own.a, own.b, own.lr, own.epochs, own.batch_size, own.gamma, shards=3)
        found, right = (sorted(map(tuple, t.collect())) for t in (table, alone))
        assert len(found) == own.epochs and all(f == pytest.approx(r) for f, r in zip(found, right, strict=True))


def test_best_epoch_is_the_earliest_of_the_lowest(spark):
    history = spark.createDataFrame([(o, e, float(e), 1.0, loss) for o in ("one", "two") for e, loss in enumerate([3.0, 1.0, 2.0, 1.0], 1)]
                                    + [("one", 5, 0.0, 0.0, 0.5)], "optimizer string, epoch int, a double, b double, test_loss double")
    assert {tuple(r) for r in rg.best_epoch(history).collect()} == {("one", 5, 0.0, 0.0, 0.5), ("two", 2, 2.0, 1.0, 1.0)}


def test_optimizers_are_compared_by_holdout_error(spark):
    from quarry.plans import regression_study as study

    data = _line_data(spark, 15000)
    test = data.filter("split = 'test'")
    history, curve = study.all_histories(data)
    history = history.persist()
    found = {r.optimizer: r for r in study.optimizer_rmse(history, test).collect()}
    assert found.keys() == set(study.OPTIMIZERS)
    points = test.collect()
    for r in found.values():
        error = math.sqrt(sum((r.a * p.x + r.b - p.y) ** 2 for p in points) / len(points))
        assert (r.n_test, r.rmse) == (len(points), pytest.approx(error))
    least = math.sqrt(2 * rg.Moments.of(test).sse_half(*rg.least_squares(data.filter("split = 'train'"))) / len(points))
    assert all(found[o].rmse <= math.sqrt(c) * least for o, c in (("minibatch", 1.05), ("stochastic", 1.10), ("momentum", 1.30)))
    epochs = {o: t[4] for o, t in study.TRAINERS.items()}
    curves = {(r.optimizer, r.epoch): r for r in curve.collect()}
    assert curves.keys() == {(o, e) for o, n in epochs.items() for e in range(1, n + 1)}
    assert {r.n_updates for (o, _), r in curves.items() if o in ("stochastic", "momentum")} == {10500}


def test_study_trains_in_several_shards(spark):
    from quarry.plans import regression_study as study

    data = _line_data(spark, 15000)  # 10,500 train rows
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    least = rg.Moments.of(test).sse_half(*rg.least_squares(train))
    table = study.train_table("stochastic", data).collect()
    assert min(r.test_loss for r in table) <= 1.10 * least
    sizes = [len(part) for part in rg.in_shards(train, study.SHARDS).rdd.glom().collect()]
    assert len(sizes) > 1 and {r.n_updates for r in table} == {sum(sizes)}


def test_epoch_batches_cover_every_row_once(spark):
    data = _line_data(spark, 437).filter("split = 'train'")
    eb = rg.epoch_batches(data, batch_size=10, epochs=3, shards=4)
    n = data.count()
    per_epoch = {r.epoch: r.c for r in eb.groupBy("epoch").agg(F.countDistinct("row_id").alias("c")).collect()}
    assert per_epoch == {1: n, 2: n, 3: n}
    sizes = eb.groupBy("epoch", "shard", "batch").count().groupBy("epoch", "shard").agg(
        F.min("count").alias("lo"), F.max("count").alias("hi"), F.count("*").alias("nb"))
    for r in sizes.collect():
        assert r.hi == 10
    orders = {r.epoch: r.ids for r in eb.filter("shard = 0").groupBy("epoch")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "row_id"))).alias("ids")).collect()}
    assert orders[1] != orders[2]


def test_adam_standard_and_fixed_step(spark):
    data = _line_data(spark, 500)
    tr, te = data.filter("split = 'train'"), data.filter("split = 'test'")
    std = rg.adam_gd(tr, te).orderBy("epoch").collect()
    fixed = rg.adam_gd(tr, te, variant="fixed_t").orderBy("epoch").collect()
    assert std[-1].test_loss < std[0].test_loss
    # The fixed-step variant's steps shrink about fivefold per epoch and stall.
    assert abs(fixed[-1].a - fixed[10].a) < 1e-3
    assert not math.isnan(fixed[-1].test_loss)


def test_update_curve_matches_epoch_curve(spark):
    data = _line_data(spark, 600)
    tr, te = data.filter("split = 'train'"), data.filter("split = 'test'")
    for batch in (10, 1):
        _, epoch_curve = rg.sharded_sgd(tr, te, 10.0, -20.0, 0.02, 3, batch, 0.0)
        updates = rg.sharded_sgd_updates(tr, 10.0, -20.0, 0.02, 3, batch, 0.0)
        per_epoch = {r.epoch: r.loss for r in updates.groupBy("epoch").agg(
            (F.sum(F.col("train_loss") * F.col("n_rows")) / F.sum("n_rows")).alias("loss")).collect()}
        for r in epoch_curve.collect():
            assert per_epoch[r.epoch] == pytest.approx(r.train_loss)
        assert updates.filter("epoch = 1").count() == epoch_curve.filter("epoch = 1").first().n_updates


def test_a_task_sorts_few_epochs_of_one_shard(spark):
    rows = rg.in_shards(spark.range(300).selectExpr("id AS row_id", "id / 300 AS x", "id / 300 AS y"), 3)
    ordered = rg._in_order(rows, 1, 50, 3, 17).withColumn("part", F.spark_partition_id())
    parts = ordered.groupBy("part").agg(F.countDistinct("epoch").alias("epochs"), F.countDistinct("shard").alias("shards")).collect()
    assert max(p.epochs for p in parts) <= rg.TASK_EPOCHS and {p.shards for p in parts} == {1}
    assert ordered.select("epoch", "row_id").distinct().count() == ordered.count() == 50 * 300


def test_runs_of_updates_side_by_side_give_the_composed_updates():
    rng = np.random.default_rng(8)
    for rows, batch, gamma in ((1, 1, 0.9), (3, 10, 0.5), (1007, 7, 0.9), (2500, 1, 0.0)):
        x, y = rng.random(rows), rng.random(rows)
        for found, right in zip(rg.all_updates(x, y, 0.02, batch, gamma), rg.composed(*rg.update_maps(x, y, 0.02, batch, gamma))):
            assert np.allclose(found, right, rtol=1e-9, atol=1e-12)


def test_an_epoch_is_sorted_by_one_number(spark):
    rows = rg.in_shards(spark.range(300).selectExpr("id AS row_id", "id / 300 AS x", "id / 300 AS y"), 3)
    ordered = rg._in_order(rows, 1, 9, 3, 17)
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    assert [line.count("ASC") for line in plan.splitlines() if "Sort [" in line] == [1]
    found = [(r.epoch, r.row_id) for part in ordered.rdd.glom().collect() for r in part]
    by_order = ordered.repartition(1).sortWithinPartitions("shard", "epoch", *rg.update_order(F.col("epoch"), 17)).collect()
    assert sorted(found) == sorted((r.epoch, r.row_id) for r in by_order)
    shard = {r.row_id: r.shard for r in by_order}
    for k in range(3):
        assert [f for f in found if shard[f[1]] == k] == [(r.epoch, r.row_id) for r in by_order if r.shard == k]


def test_epochs_of_small_shards_are_not_sorted_by_spark(spark, monkeypatch):
    once = _line_data(spark, 300)
    data = once.union(once)  # every row_id twice
    descents = [rg.Descent(4.0, -3.0, 0.05, 12, 10), rg.Descent(4.0, -3.0, 0.05, 12, 1, 0.9)]
    tables = lambda: [sorted(map(tuple, t.collect())) for t in rg.sharded_sgd_tables(data, data, descents, shards=3)]
    with monkeypatch.context() as patch:
        patch.setattr(rg, "MEMORY_ROWS", 10, raising=False)
        by_spark = tables()
    monkeypatch.setattr(rg, "_in_order", None)
    for found, right in zip(tables(), by_spark, strict=True):
        assert len(found) == 12 and all(f == pytest.approx(r) for f, r in zip(found, right, strict=True))
