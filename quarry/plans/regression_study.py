"""The regression study: load samples, scale, split, train five optimizers and
compare their best epochs on the holdout.

Samples are parsed once into a written table with a quarantine; the scaled and
split rows are written once more, and every trainer reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import regression as rg
from quarry.session import read_table, run_dir
from quarry.sources import numeric as num

# Trainer settings of the study: name -> (kind, start a, start b, lr, epochs,
# batch size, momentum).
TRAINERS = {
    "batch": ("full", 10.0, -20.0, 0.008, 99, None, 0.0),
    "minibatch": ("sharded", 10.0, -20.0, 0.02, 24, 10, 0.0),
    "stochastic": ("sharded", 10.0, -20.0, 0.02, 99, 1, 0.0),
    "momentum": ("sharded", 10.0, -20.0, 0.02, 99, 1, 0.9),
    "adam": ("adam", 0.0, 0.0, 0.02, 99, None, 0.0),
}
OPTIMIZERS = list(TRAINERS)
#: Shards that share the work of the per-row and mini-batch trainers, at every table size.
SHARDS = 16


def samples(spark: SparkSession, tables: str) -> DataFrame:
    """``row_id, x, y`` parsed from ``regression_lines`` (not written)."""
    return num.numeric_ingest(read_table(spark, tables, "regression_lines"))


def scaled_split(spark: SparkSession, tables: str, written: bool = True) -> DataFrame:
    """Scaled samples with their split: ``row_id, x, y, split``.

    Scaling is fitted on all rows, test rows included, before the split.
    """
    df = rg.train_test_split(rg.minmax_scale(samples(spark, tables)))
    if not written:
        return df
    path = run_dir(spark, "scaled_samples")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def train_tables(names: list[str], data: DataFrame) -> dict[str, DataFrame]:
    """Run trainers of the study, those in shards side by side: ``epoch, a, b,
    train_loss, test_loss, n_updates`` of each."""
    tr, te = _splits(data)
    tables, sharded = {}, {}
    for name in names:
        kind, a0, b0, lr, epochs, batch, gamma = TRAINERS[name]
        if kind == "sharded":
            sharded[name] = rg.Descent(a0, b0, lr, epochs, batch, gamma)
        else:
            fit = rg.batch_gd if kind == "full" else rg.adam_gd
            tables[name] = fit(tr, te, a0, b0, lr, epochs).withColumn("n_updates", F.lit(1).cast("bigint"))
    if sharded:
        tables |= zip(sharded, rg.sharded_sgd_tables(tr, te, list(sharded.values()), shards=SHARDS))
    return tables


def train_table(name: str, data: DataFrame) -> DataFrame:
    """Run one trainer of the study, see :func:`train_tables`."""
    return train_tables([name], data)[name]


def train(name: str, data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one trainer of the study: ``(history, curve)``."""
    t = train_table(name, data)
    return t.drop("n_updates"), t.select("epoch", "n_updates", "train_loss")


# --- jobs ---------------------------------------------------------------------------

def numeric_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the samples with their quarantine; return the samples."""
    path = run_dir(spark, "samples")
    num.write_numeric_table(read_table(spark, tables, "regression_lines"), path)
    return num.read_numeric_table(spark, path)


def minmax_scale_job(spark: SparkSession, tables: str) -> DataFrame:
    """Samples scaled to the unit range (fitted on all rows)."""
    return rg.minmax_scale(samples(spark, tables))


def train_test_split_job(spark: SparkSession, tables: str) -> DataFrame:
    """Scaled samples with their train or test split."""
    return scaled_split(spark, tables, written=False)


def linear_loss_gradient_job(spark: SparkSession, tables: str) -> DataFrame:
    """Loss and summed gradients of the line 10x - 20 over the scaled samples."""
    return rg.linear_loss_gradient(rg.minmax_scale(samples(spark, tables)), 10.0, -20.0)


def epoch_batches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shard, batch and position of every train row in each of 24 epochs."""
    tr, _ = _splits(scaled_split(spark, tables))
    return rg.epoch_batches(tr, batch_size=10, epochs=24, shards=SHARDS)


def batch_gd_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of full-batch gradient descent."""
    return train("batch", scaled_split(spark, tables))[0]


def adam_gd_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of full-batch Adam with standard bias correction."""
    return train("adam", scaled_split(spark, tables))[0]


def adam_gd_fixed_t_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of the Adam variant with the step count fixed at 2."""
    tr, te = _splits(scaled_split(spark, tables))
    return rg.adam_gd(tr, te, 0.0, 0.0, 0.02, 99, variant="fixed_t")


def minibatch_gd_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of mini-batch descent on batches of ten."""
    return train("minibatch", scaled_split(spark, tables))[0]


def stochastic_gd_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of per-row stochastic descent."""
    return train("stochastic", scaled_split(spark, tables))[0]


def momentum_gd_job(spark: SparkSession, tables: str) -> DataFrame:
    """History of per-row descent with momentum."""
    return train("momentum", scaled_split(spark, tables))[0]


def best_epoch_job(spark: SparkSession, tables: str) -> DataFrame:
    """Best epoch of the full-batch and Adam trainers."""
    data = scaled_split(spark, tables)
    hist = (train("batch", data)[0].withColumn("optimizer", F.lit("batch"))
            .unionByName(train("adam", data)[0].withColumn("optimizer", F.lit("adam"))))
    return rg.best_epoch(hist)


def all_histories(data: DataFrame, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train all five optimizers: ``(histories, curves)`` with an
    ``optimizer`` column.  With ``out`` one per-epoch table holding both is
    written there first, so every trainer runs once."""
    tables = train_tables(OPTIMIZERS, data)
    parts = [tables[name].withColumn("optimizer", F.lit(name)) for name in OPTIMIZERS]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    if out:
        both.write.mode("overwrite").parquet(f"{out}/history")
        both = data.sparkSession.read.parquet(f"{out}/history")
    hist = both.select("optimizer", "epoch", "a", "b", "train_loss", "test_loss")
    curve = both.select("optimizer", "epoch", "n_updates", "train_loss")
    return hist, curve


def update_loss_curves(data: DataFrame) -> DataFrame:
    """Training loss of every update of all five trainers:
    ``optimizer, epoch, step, n_rows, train_loss`` (full-batch trainers make
    one update per epoch, step 0)."""
    tr, _ = _splits(data)
    parts = []
    for name in OPTIMIZERS:
        kind, a0, b0, lr, epochs, batch, gamma = TRAINERS[name]
        if kind == "sharded":
            curve = rg.sharded_sgd_updates(tr, a0, b0, lr, epochs, batch, gamma, shards=SHARDS)
        else:
            n_rows = tr.agg(F.count(F.lit(1)).alias("n_rows"))
            curve = (train_table(name, data).crossJoin(n_rows)  # one-row side
                     .select("epoch", F.lit(0).cast("bigint").alias("step"), "n_rows", "train_loss"))
        parts.append(curve.select(F.lit(name).alias("optimizer"), "epoch", "step", "n_rows", "train_loss"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loss_curves(data: DataFrame, grain: str = "epoch", out: str | None = None) -> DataFrame:
    """Training loss curves of all five trainers, per ``epoch`` or per
    ``update``."""
    if grain == "update":
        return update_loss_curves(data)
    _, curve = all_histories(data, out)
    return curve.select("optimizer", "epoch", "n_updates", "train_loss")


def loss_curves_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-epoch training loss of all five trainers."""
    return loss_curves(scaled_split(spark, tables), "epoch", run_dir(spark, "loss_curves"))


def optimizer_rmse(history: DataFrame, test: DataFrame) -> DataFrame:
    """Per optimizer: best epoch, its line, test rows and holdout RMSE."""
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    return (rg.best_epoch(history).crossJoin(F.broadcast(n_test))  # one-row side
            .select("optimizer", "epoch", "a", "b", "n_test",
                    F.sqrt(2 * F.col("test_loss") / F.col("n_test")).alias("rmse")))


def optimizer_rmse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Best epoch and holdout RMSE of all five trainers."""
    data = scaled_split(spark, tables)
    hist, _ = all_histories(data, run_dir(spark, "optimizer_histories"))
    return optimizer_rmse(hist, _splits(data)[1])


def write_study(spark: SparkSession, tables: str) -> str:
    """Quarantine bad lines, write every history and the result table; return their folder."""
    base = run_dir(spark, "regression_optimizer_study")
    num.write_numeric_table(read_table(spark, tables, "regression_lines"), f"{base}/samples")
    scaled = rg.train_test_split(rg.minmax_scale(num.read_numeric_table(spark, f"{base}/samples")))
    scaled.write.mode("overwrite").parquet(f"{base}/scaled")
    data = spark.read.parquet(f"{base}/scaled")
    hist, _ = all_histories(data, base)
    optimizer_rmse(hist, _splits(data)[1]).write.mode("overwrite").parquet(f"{base}/result")
    return base


def regression_optimizer_study_job(spark: SparkSession, tables: str) -> DataFrame:
    """Best epoch and holdout RMSE of every optimizer, from a written study."""
    return spark.read.parquet(f"{write_study(spark, tables)}/result")


def estimate_missing_y(rows: DataFrame, samples: DataFrame, line: DataFrame) -> DataFrame:
    """``row_id, x, y_estimate`` for ``rows`` of ``row_id, x``.

    ``line`` is one row with ``a`` and ``b``, fitted on the unit scale of ``samples``;
    estimates are in the units of the samples.  An x beyond them is extrapolated.
    """
    units = samples.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    x = F.when(F.col("x1") > F.col("x0"), (F.col("x") - F.col("x0")) / (F.col("x1") - F.col("x0"))).otherwise(0.0)
    return (rows.crossJoin(F.broadcast(units.crossJoin(line)))  # one-row side
            .select("row_id", "x", (F.col("y0") + (F.col("a") * x + F.col("b")) * (F.col("y1") - F.col("y0"))).alias("y_estimate")))


def missing_y_estimates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The best trained line's y for sample lines that give x but no y."""
    base = write_study(spark, tables)
    line = spark.read.parquet(f"{base}/result").orderBy("rmse", "optimizer").limit(1).select("a", "b")
    return estimate_missing_y(num.rows_without_y(read_table(spark, tables, "regression_lines")),
                              num.read_numeric_table(spark, f"{base}/samples"), line)


# DuckDB statements for the exact regression results.
SCALED_SQL = num.NUMERIC_INGEST_SQL + """, mm AS (
  SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM samples
), scaled AS (
  SELECT row_id,
         CASE WHEN x1 > x0 THEN (x - x0) / (x1 - x0) ELSE 0.0 END AS x,
         CASE WHEN y1 > y0 THEN (y - y0) / (y1 - y0) ELSE 0.0 END AS y,
         CASE WHEN row_id % 10 IN (0, 1, 2) THEN 'test' ELSE 'train' END AS split
  FROM samples, mm
)
"""

MINMAX_SCALE_ORACLE_SQL = SCALED_SQL + "SELECT row_id, x, y FROM scaled"

TRAIN_TEST_SPLIT_ORACLE_SQL = SCALED_SQL + "SELECT row_id, x, y, split FROM scaled"

LINEAR_LOSS_GRADIENT_ORACLE_SQL = SCALED_SQL + """
SELECT avg((y - (10 * x - 20)) ^ 2 / 2) AS loss, sum((10 * x - 20 - y) * x) AS grad_a,
       sum(10 * x - 20 - y) AS grad_b, count(*)::BIGINT AS n FROM scaled
"""

_MOMENTS_SQL = SCALED_SQL + """, tr AS (
  SELECT count(*)::DOUBLE AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
         sum(y * y) AS syy FROM scaled WHERE split = 'train'
), te AS (
  SELECT count(*)::DOUBLE AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
         sum(y * y) AS syy FROM scaled WHERE split = 'test'
)
"""

_RECURSIVE_MOMENTS_SQL = "WITH RECURSIVE " + _MOMENTS_SQL.strip()[len("WITH"):]

_TEST_LOSS = ("0.5 * greatest(te.syy - 2 * a * te.sxy - 2 * b * te.sy + a * a * te.sxx"
              " + 2 * a * b * te.sx + b * b * te.n, 0)")
_TRAIN_LOSS = ("0.5 * greatest(tr.syy - 2 * s.a * tr.sxy - 2 * s.b * tr.sy + s.a * s.a * tr.sxx"
               " + 2 * s.a * s.b * tr.sx + s.b * s.b * tr.n, 0) / tr.n")
_GRAD_A = "(s.a * tr.sxx + s.b * tr.sx - tr.sxy) / tr.n"
_GRAD_B = "(s.a * tr.sx + s.b * tr.n - tr.sy) / tr.n"

BATCH_GD_HISTORY_SQL = _RECURSIVE_MOMENTS_SQL + f""", s(epoch, a, b, loss) AS (
  SELECT 0, 10.0::DOUBLE, -20.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT s.epoch + 1, s.a - 0.008 * {_GRAD_A}, s.b - 0.008 * {_GRAD_B}, {_TRAIN_LOSS}
  FROM s, tr WHERE s.epoch < 99
), history AS (
  SELECT epoch::INTEGER AS epoch, a, b, loss AS train_loss, {_TEST_LOSS} AS test_loss
  FROM s, te WHERE epoch >= 1
)
"""

BATCH_GD_ORACLE_SQL = BATCH_GD_HISTORY_SQL + "SELECT * FROM history"


def _adam_sql(fixed_t: bool) -> str:
    if fixed_t:
        ma = f"(0.9 * s.ma + 0.1 * {_GRAD_A}) / (1 - 0.9 ^ 2)"
        mb = f"(0.9 * s.mb + 0.1 * {_GRAD_B}) / (1 - 0.9 ^ 2)"
        va = f"(0.999 * s.va + 0.001 * ({_GRAD_A}) ^ 2) / (1 - 0.999 ^ 2)"
        vb = f"(0.999 * s.vb + 0.001 * ({_GRAD_B}) ^ 2) / (1 - 0.999 ^ 2)"
        step_a = f"0.02 * ({ma}) / (sqrt({va}) + 0.001)"
        step_b = f"0.02 * ({mb}) / (sqrt({vb}) + 0.001)"
    else:
        ma = f"(0.9 * s.ma + 0.1 * {_GRAD_A})"
        mb = f"(0.9 * s.mb + 0.1 * {_GRAD_B})"
        va = f"(0.999 * s.va + 0.001 * ({_GRAD_A}) ^ 2)"
        vb = f"(0.999 * s.vb + 0.001 * ({_GRAD_B}) ^ 2)"
        t = "(s.epoch + 1)"
        step_a = f"0.02 * ({ma} / (1 - 0.9 ^ {t})) / (sqrt({va} / (1 - 0.999 ^ {t})) + 0.001)"
        step_b = f"0.02 * ({mb} / (1 - 0.9 ^ {t})) / (sqrt({vb} / (1 - 0.999 ^ {t})) + 0.001)"
    return _RECURSIVE_MOMENTS_SQL + f""", s(epoch, a, b, ma, mb, va, vb, loss) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT s.epoch + 1, s.a - {step_a}, s.b - {step_b}, {ma}, {mb}, {va}, {vb}, {_TRAIN_LOSS}
  FROM s, tr WHERE s.epoch < 99
), history AS (
  SELECT epoch::INTEGER AS epoch, a, b, loss AS train_loss, {_TEST_LOSS} AS test_loss
  FROM s, te WHERE epoch >= 1
)
"""


ADAM_GD_HISTORY_SQL = _adam_sql(fixed_t=False)
ADAM_GD_ORACLE_SQL = ADAM_GD_HISTORY_SQL + "SELECT * FROM history"
ADAM_GD_FIXED_T_ORACLE_SQL = _adam_sql(fixed_t=True) + "SELECT * FROM history"

BEST_EPOCH_ORACLE_SQL = f"""
SELECT optimizer, epoch, a, b, test_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY optimizer ORDER BY test_loss, epoch) AS r FROM (
    SELECT 'batch' AS optimizer, * FROM ({BATCH_GD_ORACLE_SQL})
    UNION ALL
    SELECT 'adam' AS optimizer, * FROM ({ADAM_GD_ORACLE_SQL})))
WHERE r = 1
"""
