"""Fitting the line ``y = a*x + b`` by gradient descent on Spark tables.

Full-batch trainers (plain and Adam) need only six moments of each split:
``n, sum x, sum y, sum x^2, sum x*y, sum y^2``.  One distributed aggregate
gives them, and every epoch's gradient and loss follow in closed form, so the
data is scanned once however many epochs run.

Per-row and mini-batch trainers make one update after another, in a new
pseudo-random order every epoch.  An update is an affine map of the parameters and
their velocities, so a run of updates is one small matrix whatever state it starts
from.  Train rows are cut into shards by a hash of ``row_id``; all shards and epochs
reduce their updates to matrices side by side, and applying these in order gives the
state of the sequential descent after every shard and epoch.  Losses are quadratic
forms of the state and are composed in the same way.  Test losses again come from the
six moments of the test rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ship_package

HISTORY_SCHEMA = "epoch int, a double, b double, train_loss double, test_loss double"
#: Epochs for which one task of a sharded trainer sorts its shard's rows.
TASK_EPOCHS = 9
#: Rows of a shard that a task puts in order in memory, at about 100 bytes each.
MEMORY_ROWS = 2_000_000
#: Updates that follow one another in one run; longer stretches are cut into more runs.
RUN_UPDATES = 128


def minmax_scale(df: DataFrame, cols: Sequence[str] = ("x", "y"), fit: DataFrame | None = None) -> DataFrame:
    """``(v - min) / (max - min)`` per column, with min and max taken over
    ``fit`` (default: ``df`` itself).  A constant column maps to 0."""
    fit = fit if fit is not None else df
    stats = fit.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))  # one-row side
    out = []
    for c in df.columns:
        if c in cols:
            span = F.col(f"_max_{c}") - F.col(f"_min_{c}")
            scaled = F.when(span > 0, (F.col(c) - F.col(f"_min_{c}")) / span).otherwise(F.lit(0.0))
            out.append(scaled.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def train_test_split(df: DataFrame, row_id: str = "row_id") -> DataFrame:
    """Add ``split``: ``test`` when ``row_id`` modulo 10 is 0, 1 or 2, else
    ``train``.  Depends on the row id alone."""
    return df.withColumn("split", F.when(F.pmod(F.col(row_id), F.lit(10)) < 3, F.lit("test")).otherwise(F.lit("train")))


def moments(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: ``n, sx, sy, sxx, sxy, syy``."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                  F.sum(F.col(x) * F.col(x)).alias("sxx"), F.sum(F.col(x) * F.col(y)).alias("sxy"),
                  F.sum(F.col(y) * F.col(y)).alias("syy"))


@dataclass(frozen=True)
class Moments:
    n: float
    sx: float
    sy: float
    sxx: float
    sxy: float
    syy: float

    @staticmethod
    def of(df: DataFrame) -> "Moments":
        r = moments(df).first()
        return Moments(*[float(v or 0.0) for v in r])

    def sse_half(self, a: float, b: float) -> float:
        """Sum of (y - a*x - b)^2 / 2."""
        s = (self.syy - 2 * a * self.sxy - 2 * b * self.sy + a * a * self.sxx
             + 2 * a * b * self.sx + b * b * self.n)
        return 0.5 * max(s, 0.0)

    def mean_loss(self, a: float, b: float) -> float:
        return self.sse_half(a, b) / self.n if self.n else float("nan")

    def mean_gradient(self, a: float, b: float) -> tuple[float, float]:
        """Mean of (yhat - y)*x and of (yhat - y)."""
        if not self.n:
            return 0.0, 0.0
        ga = (a * self.sxx + b * self.sx - self.sxy) / self.n
        gb = (a * self.sx + b * self.n - self.sy) / self.n
        return ga, gb


def linear_loss_gradient(df: DataFrame, a: float, b: float, x: str = "x", y: str = "y") -> DataFrame:
    """One row: ``loss`` (mean of (y - yhat)^2 / 2), summed gradients
    ``grad_a``, ``grad_b`` and ``n``."""
    err = F.lit(a) * F.col(x) + F.lit(b) - F.col(y)
    return df.agg(F.avg(err * err / 2).alias("loss"), F.sum(err * F.col(x)).alias("grad_a"),
                  F.sum(err).alias("grad_b"), F.count(F.lit(1)).alias("n"))


def _history_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def batch_gd(train: DataFrame, test: DataFrame, a0: float = 10.0, b0: float = -20.0, lr: float = 0.008,
             epochs: int = 99, reduction: str = "mean") -> DataFrame:
    """Full-batch gradient descent, one update per epoch.

    Gradients are means over the train rows (``reduction='mean'``) or sums
    (``'sum'``; a summed-gradient rate equals a mean-gradient rate times the
    row count).  ``train_loss`` uses the parameters before the update,
    ``test_loss`` (a sum) those after it.  Columns ``epoch, a, b, train_loss,
    test_loss``.
    """
    tr, te = Moments.of(train), Moments.of(test)
    scale = tr.n if reduction == "sum" else 1.0
    a, b = a0, b0
    rows = []
    for epoch in range(1, epochs + 1):
        loss = tr.mean_loss(a, b)
        ga, gb = (g * scale for g in tr.mean_gradient(a, b))
        a, b = a - lr * ga, b - lr * gb
        rows.append((epoch, a, b, loss, te.sse_half(a, b)))
    return _history_df(train.sparkSession, rows)


def adam_gd(train: DataFrame, test: DataFrame, a0: float = 0.0, b0: float = 0.0, lr: float = 0.02,
            epochs: int = 99, beta1: float = 0.9, beta2: float = 0.999, eps: float = 0.001,
            variant: str = "standard", reduction: str = "mean") -> DataFrame:
    """Full-batch Adam.

    ``variant='standard'`` is Kingma and Ba (2015) with bias correction at
    step ``t = epoch``.  ``variant='fixed_t'`` keeps the step count at 2 and
    writes the corrected moments back into the state; its steps shrink fast
    and training stalls near the start.
    """
    tr, te = Moments.of(train), Moments.of(test)
    scale = tr.n if reduction == "sum" else 1.0
    theta = [a0, b0]
    m = [0.0, 0.0]
    v = [0.0, 0.0]
    rows = []
    for epoch in range(1, epochs + 1):
        loss = tr.mean_loss(*theta)
        g = [v * scale for v in tr.mean_gradient(*theta)]
        for i in range(2):
            if variant == "fixed_t":
                m[i] = (beta1 * m[i] + (1 - beta1) * g[i]) / (1 - beta1 ** 2)
                v[i] = (beta2 * v[i] + (1 - beta2) * g[i] ** 2) / (1 - beta2 ** 2)
                theta[i] -= lr * m[i] / (math.sqrt(v[i]) + eps)
            else:
                m[i] = beta1 * m[i] + (1 - beta1) * g[i]
                v[i] = beta2 * v[i] + (1 - beta2) * g[i] ** 2
                mh = m[i] / (1 - beta1 ** epoch)
                vh = v[i] / (1 - beta2 ** epoch)
                theta[i] -= lr * mh / (math.sqrt(vh) + eps)
        rows.append((epoch, theta[0], theta[1], loss, te.sse_half(*theta)))
    return _history_df(train.sparkSession, rows)


# --- sharded sequential trainers ----------------------------------------------------

def update_order(epoch: Column, seed: int) -> list[Column]:
    """Sort key of an epoch's updates: pseudo-random, and fixed by ``seed``, the
    epoch and ``row_id``, never by partitioning or run."""
    return [F.xxhash64(F.lit(seed), epoch, "row_id"), F.col("row_id")]


def update_maps(x: np.ndarray, y: np.ndarray, lr: float, batch_size: int, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """``(maps, losses)``: one 5 x 5 matrix each for every batch of the rows.

    With the state ``s = (a, b, va, vb, 1)``, ``map @ s`` is the state after the
    batch's update ``v = gamma*v + lr*g``, ``theta -= v``, and ``s @ loss @ s`` the sum
    of the batch's half squared errors before it.
    """
    starts = np.arange(0, len(x), batch_size)
    n = np.diff(np.r_[starts, len(x)]).astype(float)
    sx, sy, sxx, sxy, syy = (np.add.reduceat(v, starts) for v in (x, y, x * x, x * y, y * y))
    maps = np.zeros((len(starts), 5, 5))
    maps[:, 2, :2] = lr * np.stack([sxx / n, sx / n], 1)
    maps[:, 3, :2] = lr * np.stack([sx / n, n / n], 1)
    maps[:, 2, 4], maps[:, 3, 4] = -lr * sxy / n, -lr * sy / n
    maps[:, 2, 2] = maps[:, 3, 3] = gamma
    maps[:, :2] = -maps[:, 2:4]
    maps[:, 0, 0] += 1
    maps[:, 1, 1] += 1
    maps[:, 4, 4] = 1
    losses = np.zeros_like(maps)
    for i, j, value in ((0, 0, sxx), (0, 1, sx), (0, 4, -sxy), (1, 1, n), (1, 4, -sy), (4, 4, syy)):
        losses[:, i, j] = losses[:, j, i] = value / 2
    return maps, losses


def composed(maps: np.ndarray, losses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One map and one loss matrix for all updates in order, joined pair by pair."""
    while len(maps) > 1:
        odd = len(maps) % 2
        first, second = maps[:len(maps) - odd:2], maps[1::2]
        joined = losses[:len(maps) - odd:2] + first.transpose(0, 2, 1) @ losses[1::2] @ first
        maps, losses = np.concatenate([second @ first, maps[len(maps) - odd:]]), np.concatenate([joined, losses[len(maps) - odd:]])
    return maps[0], losses[0]


def all_updates(x: np.ndarray, y: np.ndarray, lr: float, batch_size: int, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`composed` gives for all updates of :func:`update_maps`.

    The updates are cut into equally long runs that advance side by side, each from the
    unit states: where these end up is the run's map.  Without momentum a velocity is
    forgotten at once, so its unit states are left out.
    """
    updates = len(x) // batch_size
    runs = max(math.isqrt(updates), updates // RUN_UPDATES)
    steps = updates // runs if runs else 0
    whole = runs * steps * batch_size
    maps, losses = update_maps(x[whole:], y[whole:], lr, batch_size, gamma)
    if not whole:
        return composed(maps, losses)
    units = np.arange(5) if gamma else np.array([0, 1, 4])
    xs, ys = (np.ascontiguousarray(v[:whole].reshape(runs, steps, batch_size).transpose(1, 2, 0))[:, :, None] for v in (x, y))
    state = np.repeat(np.eye(5)[:, units, None], runs, axis=2)  # component, unit state, run
    line, velocity = state[:2], state[2:4]
    errors = np.empty((steps, batch_size, len(units), runs))
    push = np.empty(errors.shape[1:])
    for at_x, at_y, error in zip(xs, ys, errors):
        np.multiply(line[0], at_x, out=error)
        error += line[1]
        error[:, -1] -= at_y[:, 0]
        velocity *= gamma
        np.multiply(error, lr / batch_size, out=push)
        velocity[1] += push[0] if batch_size == 1 else push.sum(axis=0)
        push *= at_x
        velocity[0] += push[0] if batch_size == 1 else push.sum(axis=0)
        line -= velocity
    errors = np.ascontiguousarray(errors.reshape(-1, len(units), runs).transpose(2, 1, 0))
    run_maps, run_losses = np.zeros((2, runs, 5, 5))
    run_maps[:, :, units] = state.transpose(2, 0, 1)
    run_losses[:, units[:, None], units] = errors @ errors.transpose(0, 2, 1) / 2
    return composed(np.concatenate([run_maps, maps]), np.concatenate([run_losses, losses]))


def descend(pieces: Iterator[tuple[np.ndarray, np.ndarray]], state: np.ndarray, lr: float, batch_size: int, gamma: float):
    """Losses and sizes of all updates along ``pieces`` of x and y, from ``state``, in
    bounded pieces."""
    for x, y in _whole_batches(pieces, batch_size):
        maps, losses = update_maps(x, y, lr, batch_size, gamma)
        sizes, out = np.diff(np.r_[np.arange(0, len(x), batch_size), len(x)]), []
        for update, loss in zip(maps, losses):
            out.append(state @ loss @ state)
            state = update @ state
        yield np.array(out) / sizes, sizes


def _whole_batches(pieces: Iterator[tuple[np.ndarray, np.ndarray]], size: int):
    """All x and y of ``pieces``, cut between batches of ``size`` only."""
    x = y = np.empty(0)
    for more_x, more_y in pieces:
        x, y = np.r_[x, more_x], np.r_[y, more_y]
        whole = len(x) - len(x) % size
        if whole:
            yield x[:whole], y[:whole]
            x, y = x[whole:], y[whole:]
    if len(x):
        yield x, y


def in_shards(df: DataFrame, shards: int) -> DataFrame:
    """``df`` with one shard per partition; a row's shard depends on its id only."""
    return df.repartition(shards, "row_id")


def _each_epoch_and_shard(batches: Iterator[pa.RecordBatch]):
    """``(epoch, shard)`` with its pieces of x and y, for rows sorted by epoch and shard."""

    def pieces():
        for batch in batches:
            epoch, shard, x, y = (batch.column(c).to_numpy() for c in ("epoch", "shard", "x", "y"))
            edges = np.flatnonzero(np.r_[True, (epoch[1:] != epoch[:-1]) | (shard[1:] != shard[:-1]), True]) if len(x) else []
            for a, b in zip(edges[:-1], edges[1:]):
                yield (int(epoch[a]), int(shard[a])), (x[a:b], y[a:b])

    return ((key, (part for _, part in own)) for key, own in groupby(pieces(), key=lambda part: part[0]))


def _each_epoch_of_shard(batches: Iterator[pa.RecordBatch], piece: int = 1 << 17):
    """What :func:`_each_epoch_and_shard` gives, for the rows of one shard with their
    ``orders`` in several epochs from ``epoch`` on."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    first, shard = (held[0].column(c)[0].as_py() for c in ("epoch", "shard"))
    x, y = (np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in ("x", "y"))
    orders = [batch.column("orders").flatten().to_numpy().reshape(len(batch), -1) for batch in held]
    for at in range(orders[0].shape[1]):
        keys = np.concatenate([part[:, at] for part in orders])
        order = np.argsort(keys)
        if (np.diff(keys[order]) == 0).any():  # equal keys keep their order; a stable sort takes three times as long
            order = np.argsort(keys, kind="stable")
        yield (first + at, shard), ((x[own], y[own]) for own in (order[k:k + piece] for k in range(0, len(order), piece)))


@dataclass(frozen=True)
class Descent:
    """Settings of one mini-batch, stochastic or momentum descent."""

    a: float = 10.0
    b: float = -20.0
    lr: float = 0.02
    epochs: int = 99
    batch_size: int = 1
    gamma: float = 0.0


def shard_starts(train: DataFrame, descents: Sequence[Descent], seed: int, shards: int, epochs_at_once: int = 50):
    """Yield ``(descent, epoch, starts, end, train_loss, n_updates)`` of every epoch of
    each of the ``descents``, which is given by its place.

    ``starts`` maps each shard to the state and the number of updates before its own;
    ``end`` is the state after the last shard.  All descents take the rows in the same
    order, so every epoch is sorted once for all of them.  One Spark job reduces
    ``epochs_at_once`` epochs; it sends back two small matrices per descent, shard and epoch.

    Tasks put a shard's rows in order in memory, which is much faster than to pass on
    sorted rows for every epoch.  If a shard has over ``MEMORY_ROWS`` rows, Spark sorts
    them, on disk where needed.
    """
    ship_package(train.sparkSession)
    together = math.lcm(*(d.batch_size for d in descents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (epoch, shard), own in (_each_epoch_of_shard if in_memory else _each_epoch_and_shard)(batches):
            parts, seen = {k: [] for k, d in enumerate(descents) if epoch <= d.epochs}, 0
            for x, y in _whole_batches(own, together):
                seen += len(x)
                for k, own_parts in parts.items():
                    own_parts.append(all_updates(x, y, descents[k].lr, descents[k].batch_size, descents[k].gamma))
            for k, own_parts in parts.items():
                update, loss = composed(*map(np.array, zip(*own_parts)))
                found.append((k, epoch, shard, update.ravel(), loss.ravel(), seen, -(-seen // descents[k].batch_size)))
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["descent", "epoch", "shard", "update", "loss", "seen", "updates"])

    rows = in_shards(train.select("row_id", "x", "y"), shards).sortWithinPartitions("row_id").persist()
    states = [np.array([d.a, d.b, 0.0, 0.0, 1.0]) for d in descents]
    epochs = max(d.epochs for d in descents)
    try:
        largest = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        in_memory = (largest or 0) <= MEMORY_ROWS
        for first in range(1, epochs + 1, epochs_at_once):
            last = min(first + epochs_at_once - 1, epochs)
            parts = (_with_orders(rows, first, last, shards, seed) if in_memory
                     else [_in_order(rows, first, last, shards, seed).select("epoch", "shard", "x", "y")])
            schema = "descent long, epoch long, shard long, update array<double>, loss array<double>, seen long, updates long"
            found = reduce(DataFrame.unionAll, [part.mapInArrow(run, schema) for part in parts]).collect()
            for (k, epoch), own in groupby(sorted(found, key=lambda r: (r.descent, r.epoch, r.shard)), key=lambda r: (r.descent, r.epoch)):
                state, starts, total, seen, updates = states[k], {}, 0.0, 0, 0
                for part in own:
                    starts[part.shard] = state, updates
                    total += float(state @ np.reshape(part.loss, (5, 5)) @ state)
                    state = np.reshape(part.update, (5, 5)) @ state
                    seen, updates = seen + part.seen, updates + part.updates
                states[k] = state
                yield k, epoch, starts, state, total / seen, updates
    finally:
        rows.unpersist()


def sharded_sgd(train: DataFrame, test: DataFrame, a0: float = 10.0, b0: float = -20.0, lr: float = 0.02,
                epochs: int = 99, batch_size: int = 1, gamma: float = 0.0, seed: int = 17,
                shards: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mini-batch, stochastic or momentum descent over train rows in ``shards`` shards.

    Every epoch runs through the shards in order and through each shard's rows in a
    new order; a shard's last batch may be short.  The result is that of the
    sequential descent: with single rows it does not depend on how many shards share
    the work beyond the order of the rows.

    Returns ``(history, curve)``: the per-epoch history
    ``epoch, a, b, train_loss, test_loss`` and ``epoch, n_updates, train_loss``.
    """
    table = sharded_sgd_table(train, test, a0, b0, lr, epochs, batch_size, gamma, seed, shards)
    return table.drop("n_updates"), table.select("epoch", "n_updates", "train_loss")


def sharded_sgd_table(train: DataFrame, test: DataFrame, a0: float = 10.0, b0: float = -20.0, lr: float = 0.02,
                      epochs: int = 99, batch_size: int = 1, gamma: float = 0.0, seed: int = 17,
                      shards: int = 1) -> DataFrame:
    """The per-epoch table of :func:`sharded_sgd`:
    ``epoch, a, b, train_loss, test_loss, n_updates``."""
    return sharded_sgd_tables(train, test, [Descent(a0, b0, lr, epochs, batch_size, gamma)], seed, shards)[0]


def sharded_sgd_tables(train: DataFrame, test: DataFrame, descents: Sequence[Descent], seed: int = 17, shards: int = 1) -> list[DataFrame]:
    """:func:`sharded_sgd_table` of each of the ``descents``, which run side by side."""
    te, rows = Moments.of(test), [[] for _ in descents]
    for k, epoch, _, end, loss, updates in shard_starts(train, descents, seed, shards):
        a, b = map(float, end[:2])
        rows[k].append((int(epoch), a, b, loss, te.sse_half(a, b), updates))
    return [train.sparkSession.createDataFrame(own, f"{HISTORY_SCHEMA}, n_updates bigint") for own in rows]


def sharded_sgd_updates(train: DataFrame, a0: float = 10.0, b0: float = -20.0, lr: float = 0.02,
                        epochs: int = 99, batch_size: int = 1, gamma: float = 0.0, seed: int = 17,
                        shards: int = 1) -> DataFrame:
    """Training loss of every update of :func:`sharded_sgd`:
    ``epoch, step, n_rows, train_loss``, the batch-mean half squared error of update
    ``step`` of the epoch, taken before the update."""
    descent = Descent(a0, b0, lr, epochs, batch_size, gamma)
    starts = {epoch: start for _, epoch, start, *_ in shard_starts(train, [descent], seed, shards)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (epoch, shard), own in _each_epoch_and_shard(batches):
            state, step = starts[epoch][shard]
            for losses, sizes in descend(own, state, lr, batch_size, gamma):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), epoch, np.int32)), pa.array(np.arange(step, step + len(sizes))),
                                                  pa.array(sizes), pa.array(losses)], ["epoch", "step", "n_rows", "train_loss"])
                step += len(sizes)

    # With every shard's start known, all epochs and shards run side by side.
    ordered = (_every_epoch(train.select("row_id", "x", "y"), 1, epochs, shards).repartition("epoch", "shard")
               .sortWithinPartitions("epoch", "shard", *update_order(F.col("epoch"), seed)))
    return ordered.mapInArrow(run, "epoch int, step long, n_rows long, train_loss double")


def _shard(shards: int) -> Column:
    return F.pmod(F.hash("row_id"), F.lit(shards))


def _with_orders(rows: DataFrame, first: int, last: int, shards: int, seed: int) -> list[DataFrame]:
    """``epoch, shard, x, y, orders``: every row with its sort keys in the epochs from
    ``epoch`` on, ``TASK_EPOCHS`` at most.  A partition holds one shard."""
    parts = []
    for at in range(first, last + 1, TASK_EPOCHS):
        orders = [update_order(F.lit(epoch), seed)[0] for epoch in range(at, min(at + TASK_EPOCHS - 1, last) + 1)]
        parts.append(rows.select(F.lit(at).alias("epoch"), _shard(shards).alias("shard"), "x", "y", F.array(*orders).alias("orders")))
    return parts


def _every_epoch(train: DataFrame, first: int, last: int, shards: int) -> DataFrame:
    """Every row once per epoch, with the shard that :func:`in_shards` gives it."""
    return (train.withColumn("shard", _shard(shards))
            .withColumn("epoch", F.explode(F.sequence(F.lit(first), F.lit(last)))))


def _in_order(rows: DataFrame, first: int, last: int, shards: int, seed: int) -> DataFrame:
    """Every row once per epoch, in update order.  A task sorts one shard's rows for at most
    ``TASK_EPOCHS`` epochs, so sorts stay small and there are tasks for every core.

    Epoch and order make one number, since Spark sorts by a single number much faster.  It
    has 59 bits for the order; rows that agree in them all stay as they are in ``rows``."""
    order = update_order(F.col("epoch"), seed)[0]
    parts = []
    for at in range(first, last + 1, TASK_EPOCHS):
        both = F.shiftleft((F.col("epoch") - at).cast("long"), 59) + F.shiftright(order, 5)
        parts.append(_every_epoch(rows, at, min(at + TASK_EPOCHS - 1, last), shards).sortWithinPartitions(both))
    return reduce(DataFrame.unionAll, parts)


def epoch_batches(train: DataFrame, batch_size: int = 10, epochs: int = 24, seed: int = 17,
                  shards: int = 1) -> DataFrame:
    """``epoch, row_id, shard, batch, pos`` for every train row and epoch: the
    update order the sharded trainers use.

    Rows are ranked within 256 slices of each shard's order; the sizes of the slices
    before give the position in the shard, so no task sorts a whole shard.
    """
    key = ["epoch", "shard", "slice"]
    order = update_order(F.col("epoch"), seed)
    rows = _every_epoch(train.select("row_id"), 1, epochs, shards).withColumn("slice", F.shiftright(order[0], 56))
    before = Window.partitionBy("epoch", "shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1)
    return (ranked.join(starts, key).withColumn("pos", (F.col("start") + F.col("place")).cast("int"))
            .select("epoch", "row_id", "shard", F.floor(F.col("pos") / batch_size).cast("long").alias("batch"), "pos"))


def best_epoch(history: DataFrame) -> DataFrame:
    """The epoch with the lowest ``test_loss`` (earliest on ties), per
    ``optimizer`` when the history has that column:
    ``[optimizer,] epoch, a, b, test_loss``."""
    by = ["optimizer"] if "optimizer" in history.columns else []
    best = history.groupBy(*by).agg(F.min_by(F.struct("epoch", "a", "b", "test_loss"),
                                             F.struct("test_loss", "epoch")).alias("best"))
    return best.select(*by, "best.epoch", "best.a", "best.b", "best.test_loss")


def least_squares(train: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the least-squares line through the rows."""
    r = train.agg(F.regr_slope("y", "x").alias("a"), F.regr_intercept("y", "x").alias("b")).first()
    return float(r.a), float(r.b)

