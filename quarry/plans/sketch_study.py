"""Frequency and sketch jobs over item streams, and the sketch accuracy study.

The study compares Misra-Gries, Space-Saving and Count-Min against exact
counts: for every stream, the signed error of each summary on every distinct
item, the mean absolute error over a tenth of the items, and the stream's
entropy beside it.  All streams run in one plan, keyed by stream, so streams
with equal entropy keep separate results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.operators import sketches as sk
from quarry.operators.ranking import rank_within_groups
from quarry.plans.crawler import parsed_logs
from quarry.operators.logs import repo_mentions
from quarry.session import read_table, run_dir, spread

K = 100
ALGORITHMS = ("misra_gries", "space_saving", "count_min")


def freq_items(spark: SparkSession, tables: str, written: bool = False) -> DataFrame:
    """The item streams of ``freq_stream``: ``stream_id, seq, item``.

    With ``written`` the deduplicated items are written once to the shared
    folder and read back, so several summaries reuse them without repeating
    the deduplication shuffle.
    """
    items = fq.stream_items(read_table(spark, tables, "freq_stream"))
    return saved(items, "stream_items") if written else items


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- exact frequencies -----------------------------------------------------------

def item_frequencies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Exact item counts per stream with the stream's distinct count."""
    return fq.item_frequencies(freq_items(spark, tables))


def item_probabilities_job(spark: SparkSession, tables: str) -> DataFrame:
    """Relative frequency of every item within its stream."""
    return fq.item_probabilities(freq_items(spark, tables))


def item_entropy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Length, distinct items and entropy of every stream."""
    return fq.item_entropy(freq_items(spark, tables))


def heavy_hitters_exact_job(spark: SparkSession, tables: str) -> DataFrame:
    """Items above one part in 101 of their stream."""
    return fq.heavy_hitters_exact(freq_items(spark, tables), K)


# --- summaries -------------------------------------------------------------------

def misra_gries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Misra-Gries summary of 100 counters per stream."""
    return sk.misra_gries(freq_items(spark, tables), "item", "seq", K)


def space_saving_job(spark: SparkSession, tables: str) -> DataFrame:
    """Space-Saving summary of 100 counters per stream."""
    return sk.space_saving(freq_items(spark, tables), "item", "seq", K)


def count_min_build_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count-Min cells (10 x 100) per stream."""
    return sk.count_min_build(freq_items(spark, tables))


def count_min_with_truth(items: DataFrame, by: Sequence[str], item: str = "item") -> DataFrame:
    """``by..., item, n, estimate`` for every distinct item; the sketch is built from the counts."""
    counts = counted_once(items, by, item)
    return sk.count_min_estimate(sk.count_min_build(counts, item, by=by, count="n"), counts, item, by=by)


def count_min_estimate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count-Min estimate and true count of every distinct item."""
    return count_min_with_truth(freq_items(spark, tables), ["stream_id"])


def _parity(seq: str = "seq"):
    return F.pmod(F.col(seq), F.lit(2))


def misra_gries_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Summaries of the even-seq and odd-seq rows of each stream, merged."""
    items = freq_items(spark, tables)
    parts = sk.misra_gries_pieces(items, _parity(), k=K)
    return sk.merge_misra_gries(parts, "item", K, ["stream_id"])


def space_saving_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Space-Saving summaries of the even-seq and odd-seq rows, merged."""
    items = freq_items(spark, tables)
    parts = sk.space_saving_pieces(items, _parity(), k=K)
    return sk.merge_space_saving(parts, "item", K, ["stream_id"])


def count_min_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count-Min cells of the even-seq and odd-seq rows, merged."""
    items = freq_items(spark, tables, written=True)
    cells = (sk.count_min_build(items.filter(_parity() == 0))
             .unionByName(sk.count_min_build(items.filter(_parity() == 1))))
    return sk.count_min_merge(cells)


# --- errors and the study ----------------------------------------------------------

def decile_items(counts: DataFrame, by: Sequence[str], item: str = "item", rank_by: str = "item") -> DataFrame:
    """The rows of ``counts`` for the ``ceil(d / 10)`` of each group's ``d`` items with the
    smallest values (``rank_by='item'``) or the highest counts, ties by the smaller item
    (``rank_by='frequency'``), with that number as ``n_items``.

    Items are numbered within their group by :func:`rank_within_groups`, which
    spreads a group with many distinct items over many tasks."""
    order = [F.asc(item)] if rank_by == "item" else [F.desc("n"), F.asc(item)]
    sizes = counts.groupBy(*by).agg(F.ceil(F.count("*") / F.lit(10)).cast("bigint").alias("n_items"))
    ranked = rank_within_groups(counts, by, order, "_place")
    joined = ranked.join(sizes, list(by)) if by else ranked.crossJoin(F.broadcast(sizes))  # one-row side
    return joined.filter("_place <= n_items").select(*counts.columns, "n_items")


def counted_once(items: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item") -> DataFrame:
    """``by..., item, n`` as a written table: everything that needs counts reads it."""
    return saved(fq.item_counts(items.filter(F.col(item).isNotNull()), by, item), "item_counts")


def with_estimates(chosen: DataFrame, counts: DataFrame, items: DataFrame, by: Sequence[str] = ("stream_id",),
                   item: str = "item", order: Sequence[str] | str = "seq", k: int = K,
                   algorithms: Sequence[str] = ALGORITHMS) -> DataFrame:
    """``chosen`` rows of ``counts`` with one row per algorithm: plus ``algorithm,
    estimate, error``, where ``error = true count - estimate``.

    Summaries are built over all ``items``; an item that a counter summary does not keep
    has estimate 0."""
    by = list(by)
    unknown = set(algorithms) - set(ALGORITHMS)
    if unknown:
        raise ValueError(f"unknown algorithms {sorted(unknown)}; choose from {', '.join(ALGORITHMS)}")
    out = chosen
    for name in algorithms:
        if name == "count_min":
            out = sk.count_min_estimate(sk.count_min_build(counts, item, by=by, count="n"), out, item, by=by)
        else:
            summary = sk.misra_gries if name == "misra_gries" else sk.space_saving
            out = out.join(summary(items, item, order, k, by), [*by, item], "left")
        out = out.withColumnRenamed("estimate", f"_{name}")
    found = F.array(*(F.struct(F.lit(a).alias("algorithm"), F.coalesce(f"_{a}", F.lit(0)).cast("bigint").alias("estimate"))
                      for a in algorithms))
    return out.select(*chosen.columns, F.inline(found)).withColumn("error", F.col("n") - F.col("estimate"))


def sketch_errors(items: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item",
                  order: Sequence[str] | str = "seq", k: int = K,
                  algorithms: Sequence[str] = ALGORITHMS) -> DataFrame:
    """``by..., algorithm, item, n_item, estimate, error`` for every distinct
    item and each of ``algorithms``: ``error = true count - estimate``."""
    counts = counted_once(items, by, item)
    return with_estimates(counts, counts, items, by, item, order, k, algorithms).select(
        *by, "algorithm", item, F.col("n").alias("n_item"), "estimate", "error")


def sketch_decile_error(counts: DataFrame, items: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item",
                        order: Sequence[str] | str = "seq", algorithms: Sequence[str] = ALGORITHMS,
                        rank_by: str = "item") -> DataFrame:
    """``by..., algorithm, n_items, mae``: mean absolute error over each group's decile
    items, the only items whose errors are computed.  ``counts`` counts ``items``."""
    errors = with_estimates(decile_items(counts, by, item, rank_by), counts, items, by, item, order, algorithms=algorithms)
    return errors.groupBy(*by, "algorithm").agg(F.first("n_items").alias("n_items"), F.avg(F.abs("error")).alias("mae"))


def error_vs_entropy(items: DataFrame, by: Sequence[str] = ("stream_id",), item: str = "item",
                     order: Sequence[str] | str = "seq", algorithms: Sequence[str] = ALGORITHMS) -> DataFrame:
    """``by..., algorithm, entropy_bits, mae`` for every group and algorithm:
    the data behind error-versus-entropy plots."""
    counts = counted_once(items, by, item)
    mae = sketch_decile_error(counts, items, by, item, order, algorithms)
    return mae.join(fq.entropy_from_counts(counts, by), list(by)).select(*by, "algorithm", "entropy_bits", "mae")


def sketch_errors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Signed error of each summary on every distinct item."""
    return sketch_errors(freq_items(spark, tables, written=True))


def sketch_decile_error_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute error over the smallest-valued tenth of items."""
    items = freq_items(spark, tables, written=True)
    return sketch_decile_error(counted_once(items), items)


def sketch_frequency_decile_error_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute error over the most frequent tenth of items."""
    items = freq_items(spark, tables, written=True)
    return sketch_decile_error(counted_once(items), items, rank_by="frequency")


def sketch_error_vs_entropy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Entropy beside each summary's decile error, per stream."""
    return error_vs_entropy(freq_items(spark, tables, written=True))


def sketch_accuracy_study(items: DataFrame, spec: DataFrame) -> DataFrame:
    """One row per stream: its spec, length, distinct items, entropy and the
    decile error of the three summaries."""
    counts = counted_once(items)
    mae = (sketch_decile_error(counts, items)
           .groupBy("stream_id").pivot("algorithm", list(ALGORITHMS)).agg(F.first("mae")))
    return (fq.entropy_from_counts(counts, ["stream_id"]).join(mae, "stream_id")
            .join(spec.select("stream_id", "family", "shape", "scale"), "stream_id", "left")
            .select("stream_id", "family", "shape", "scale", "n", "n_distinct", "entropy_bits",
                    F.col("misra_gries").alias("mg_mae"), F.col("space_saving").alias("ss_mae"),
                    F.col("count_min").alias("cm_mae")))


def sketch_accuracy_study_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the study table and return it."""
    items = freq_items(spark, tables, written=True)
    return saved(sketch_accuracy_study(items, read_table(spark, tables, "stream_spec")), "sketch_accuracy_study")


def event_items(events: DataFrame) -> DataFrame:
    """One item stream per event type, ordered by event id: ``event_type,
    event_id, item`` with the value truncated toward zero; every row counts."""
    return (events.filter(F.col("value").isNotNull() & F.col("event_type").isNotNull())
            .select("event_type", "event_id", F.col("value").try_cast("bigint").alias("item"))
            .filter(F.col("item").isNotNull()))


def event_sketch_error_vs_entropy_job(spark: SparkSession, tables: str) -> DataFrame:
    """The error-versus-entropy study on events, one stream per event type."""
    items = saved(event_items(read_table(spark, tables, "events")), "event_items")
    return error_vs_entropy(items, ["event_type"], "item", ["event_id"])


# --- text and log items ---------------------------------------------------------------

def document_tokens(documents: DataFrame) -> DataFrame:
    """``doc_id, pos, token``: non-empty tokens of every document, split on
    single spaces (other white space stays inside tokens)."""
    return (documents.filter(F.col("text").isNotNull())
            .select("doc_id", F.posexplode(F.split(F.col("text"), " ", -1)).alias("pos", "token"))
            .filter(F.col("token") != ""))


def token_heavy_hitters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Misra-Gries summary of 100 counters over all document tokens."""
    tokens = document_tokens(spread(read_table(spark, tables, "documents")))
    return sk.misra_gries(tokens, "token", ["doc_id", "pos"], K, by=())


def repo_mention_heavy_hitters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Space-Saving summary of 100 counters over repository mentions in log order."""
    mentions = repo_mentions(parsed_logs(spark, tables))
    return sk.space_saving(mentions, "repo", ["line_id"], K, by=())


def repo_mention_count_min_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count-Min estimate (10 x 100) of every repository's mention count."""
    return count_min_with_truth(repo_mentions(parsed_logs(spark, tables)).select("repo"), [], "repo")

