"""Frequent-item summaries: Misra-Gries, Space-Saving and Count-Min.

Misra-Gries and Space-Saving run where the rows lie: every partition keeps one
classic sequential summary per group (stream), in arrival order, and returns at
most ``k`` counters of each.  Only counters are shuffled, so a hot group costs no
more than any other and no task holds its rows.  The partial summaries are merged
in the JVM by the rules of mergeable summaries, which keep the error bounds for
any number of partitions:

* Misra-Gries (Agarwal et al., "Mergeable Summaries", 2012): sum the
  counters per item, subtract the (k+1)-th largest sum, keep the positive ones.
  ``0 <= f - estimate <= n / (k + 1)``.
* Space-Saving (Cafaro, Pulimeno and Tempesta, 2016): sum the counters per
  item, charging every full shard that lacks the item its minimum counter,
  and keep the k largest.  ``f <= estimate <= f + n / k`` for kept items.

A group that lies in one partition gets exactly the sequential summary.

Count-Min needs no order: each occurrence adds one to a bucket per hash row,
which is a plain ``groupBy().count()`` over exploded bucket numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_dir, ship_package

SHARD = "_shard"


# --- sequential summaries, run per shard on executors --------------------------

def misra_gries_continue(counters: dict, items, k: int) -> dict:
    """Continue a Misra-Gries summary (item -> count) over more items.

    A tracked item, or one that finds a free counter, is incremented;
    otherwise every counter drops by one, zeros are deleted and the item is
    not inserted.  At most ``k`` counters.

    Counters are stored as ``count + base`` where ``base`` counts the
    decrements so far, and grouped by stored value, so "every counter drops by
    one" is ``base += 1`` and deleting the zeros drops one group.
    """
    base = 0
    stored: dict = {}
    groups: dict = {}
    for x, c in counters.items():
        stored[x] = c
        groups.setdefault(c, set()).add(x)
    for x in items:
        v = stored.get(x)
        if v is not None:
            group = groups[v]
            group.discard(x)
            if not group:
                del groups[v]
            stored[x] = v + 1
            groups.setdefault(v + 1, set()).add(x)
        elif len(stored) < k:
            stored[x] = base + 1
            groups.setdefault(base + 1, set()).add(x)
        else:
            base += 1
            for y in groups.pop(base, ()):
                del stored[y]
    return {x: v - base for x, v in stored.items()}


def misra_gries_counters(items, k: int) -> dict:
    """Classic Misra-Gries over a sequence: at most ``k`` counters."""
    return misra_gries_continue({}, items, k)


def space_saving_continue(counters: dict, items, k: int) -> dict:
    """Continue a Space-Saving summary (item -> count, in insertion order).

    A tracked item is incremented; a new item takes a free counter at 1; when
    all are taken it replaces the smallest counter (the earliest inserted among
    equals) and takes that count plus one, becoming the latest inserted.
    Returns item -> count in insertion order.  The minimum is found with a heap
    of ``(count, insertion, item)`` entries; outdated entries are skipped and
    the heap is rebuilt when it grows past a few times ``k``.
    """
    import heapq

    counts = dict(counters)
    inserted = {x: i for i, x in enumerate(counts)}
    order = len(inserted)
    heap = [(c, inserted[x], x) for x, c in counts.items()]
    heapq.heapify(heap)
    for x in items:
        if x in counts:
            counts[x] += 1
            heapq.heappush(heap, (counts[x], inserted[x], x))
        elif len(counts) < k:
            counts[x] = 1
            inserted[x] = order
            heapq.heappush(heap, (1, order, x))
        else:
            while True:
                c, ins, y = heapq.heappop(heap)
                if counts.get(y) == c and inserted[y] == ins:
                    break
            del counts[y]
            del inserted[y]
            counts[x] = c + 1
            inserted[x] = order
            heapq.heappush(heap, (c + 1, order, x))
        order += 1
        if len(heap) > 4 * k + 64:
            heap = [(counts[y], inserted[y], y) for y in counts]
            heapq.heapify(heap)
    return dict(sorted(counts.items(), key=lambda kv: inserted[kv[0]]))


def space_saving_counters(items, k: int) -> dict:
    """Classic Space-Saving over a sequence: at most ``k`` counters, in
    insertion order."""
    return space_saving_continue({}, items, k)


def _partition_summaries(kind: str, k: int, by: Sequence[str], item: str):
    extend = misra_gries_continue if kind == "mg" else space_saving_continue

    def summarize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, summaries = TaskContext.get().partitionId(), {}
        for frame in frames:
            groups = frame.groupby(list(by), sort=False, dropna=False) if by else [((), frame)]
            for key, rows in groups:
                summaries[key] = extend(summaries.get(key, {}), rows[item].tolist(), k)
        for key, counters in summaries.items():
            full = kind == "ss" and len(counters) >= k
            yield pd.DataFrame({**dict(zip(by, key)), SHARD: part, item: list(counters), "count": list(counters.values()),
                                "shard_min": min(counters.values()) if full else 0})
    return summarize


def _shard_summaries(kind: str, df: DataFrame, item: str, order: Sequence[str] | str, k: int,
                     by: Sequence[str], path: str | None = None) -> DataFrame:
    """The counters of every partition's summaries: ``by..., _shard, item, count,
    shard_min``.  They are few, and written once for the merges that read them twice."""
    spark, by = df.sparkSession, list(by)
    order = [order] if isinstance(order, str) else list(order)
    ship_package(spark)
    rows = (df.select(*dict.fromkeys([*by, *order, item])).filter(F.col(item).isNotNull())
            .sortWithinPartitions(*order).select(*dict.fromkeys([*by, item])))
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in by]
                          + [T.StructField(SHARD, T.LongType()), T.StructField(item, df.schema[item].dataType),
                             T.StructField("count", T.LongType()), T.StructField("shard_min", T.LongType())])
    path = path or run_dir(spark, "summaries")
    rows.mapInPandas(_partition_summaries(kind, k, by, item), schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def top_per_group(df: DataFrame, by: Sequence[str], n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered in ``_r``.

    Grouped, this is ``row_number() <= n``, which Spark plans as a partial
    per-task limit before the shuffle; ungrouped, a ``TakeOrderedAndProject``.
    Either way no task ranks more than ``n`` rows per group from each input.
    """
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return df.orderBy(*order).limit(n).withColumn("_r", F.row_number().over(Window.orderBy(*order)))


def merge_misra_gries(summaries: DataFrame, item: str, k: int, by: Sequence[str]) -> DataFrame:
    """Merge Misra-Gries counters ``by..., item, count`` of disjoint pieces.

    Sum per item, subtract the (k+1)-th largest sum (0 if none) and keep the
    positive ones.  The result never overestimates and undercounts by at most
    ``n / (k + 1)``.  Only each group's k+1 largest sums matter, so the ranking
    is a per-group top-(k+1).
    """
    by = list(by)
    summed = summaries.groupBy(*by, item).agg(F.sum("count").alias("c"))
    top = top_per_group(summed, by, k + 1, F.desc("c"), F.asc(item))
    cut = top.filter(F.col("_r") == k + 1).select(*by, F.col("c").alias("_cut"))
    kept = top.filter(F.col("_r") <= k)
    if by:
        joined = kept.join(cut, by, "left")
    else:
        joined = kept.crossJoin(cut.agg(F.max("_cut").alias("_cut")))  # one-row side
    return (joined.select(*by, item, (F.col("c") - F.coalesce(F.col("_cut"), F.lit(0))).cast("bigint")
                          .alias("estimate"))
            .filter(F.col("estimate") > 0))


def merge_space_saving(summaries: DataFrame, item: str, k: int, by: Sequence[str]) -> DataFrame:
    """Merge Space-Saving counters ``by..., _shard, item, count, shard_min``.

    An item's estimate is the sum of its counters plus the minimum counter of
    every full shard that does not hold it; the k largest are kept, ties by
    item.  Kept items are never underestimated and overestimated by at most
    ``n / k``.
    """
    by = list(by)
    shard_mins = summaries.groupBy(*by, SHARD).agg(F.max("shard_min").alias("m"))
    total_min = shard_mins.groupBy(*by).agg(F.sum("m").alias("_mins"))
    per_item = summaries.groupBy(*by, item).agg(F.sum("count").alias("c"), F.sum("shard_min").alias("_held"))
    joined = per_item.join(total_min, by) if by else per_item.crossJoin(total_min)
    est = (F.col("c") + F.col("_mins") - F.col("_held")).cast("bigint")
    return top_per_group(joined.select(*by, item, est.alias("estimate")), by, k,
                         F.desc("estimate"), F.asc(item)).drop("_r")


def misra_gries(df: DataFrame, item: str = "item", order: Sequence[str] | str = "seq", k: int = 100,
                by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Misra-Gries summary of ``item`` per group: ``by..., item, estimate``.

    At most ``k`` rows per group; ``0 <= f - estimate <= n / (k + 1)`` and
    every item above ``n / (k + 1)`` is kept.
    """
    parts = _shard_summaries("mg", df, item, order, k, by)
    return merge_misra_gries(parts, item, k, by)


def space_saving(df: DataFrame, item: str = "item", order: Sequence[str] | str = "seq", k: int = 100,
                 by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Space-Saving summary of ``item`` per group: ``by..., item, estimate``.

    At most ``k`` rows per group; ``f <= estimate <= f + n / k`` for kept
    items and every item above ``n / k`` is kept.
    """
    parts = _shard_summaries("ss", df, item, order, k, by)
    return merge_space_saving(parts, item, k, by)


def continue_summaries(kind: str, before: DataFrame | None, rows: DataFrame, parts: str, k: int = 100) -> DataFrame:
    """The summaries ``before`` (``stream_id, item, estimate``; None for none yet)
    continued over more ``rows``, with the bounds of one summary of all rows.

    Merged counters of a full Space-Saving summary still sum up to no more than its
    rows, so the smallest bounds what it has forgotten.  ``parts`` is a folder for the
    summaries of the new rows; each call replaces them.
    """
    pieces = _shard_summaries(kind, rows, "item", "seq", k, ["stream_id"], parts)
    if before is not None:
        whole = Window.partitionBy("stream_id")  # at most k rows
        least = F.when(F.count("*").over(whole) >= k, F.min("estimate").over(whole)).otherwise(0) if kind == "ss" else F.lit(0)
        pieces = pieces.unionByName(before.select("stream_id", F.lit(-1).cast("long").alias(SHARD), "item", F.col("estimate").alias("count"),
                                                  least.cast("long").alias("shard_min")))
    return (merge_misra_gries if kind == "mg" else merge_space_saving)(pieces, "item", k, ["stream_id"])


def misra_gries_pieces(df: DataFrame, piece: Column, item: str = "item", order: Sequence[str] | str = "seq",
                       k: int = 100, by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Misra-Gries summaries built separately on disjoint pieces of every group
    (``piece`` names the piece of a row): ``by..., _piece, item, count``."""
    order = [order] if isinstance(order, str) else list(order)
    tagged = df.withColumn("_piece", piece)
    parts = _shard_summaries("mg", tagged, item, order, k, [*by, "_piece"])
    return parts.select(*by, "_piece", item, "count")


def space_saving_pieces(df: DataFrame, piece: Column, item: str = "item", order: Sequence[str] | str = "seq",
                        k: int = 100, by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Space-Saving summaries built separately on disjoint pieces of every
    group: ``by..., _shard, item, count, shard_min`` (``_shard`` names the
    piece and shard)."""
    order = [order] if isinstance(order, str) else list(order)
    tagged = df.withColumn("_piece", piece)
    parts = _shard_summaries("ss", tagged, item, order, k, [*by, "_piece"])
    return parts.select(*by, F.concat_ws(":", F.col("_piece").cast("string"), F.col(SHARD).cast("string"))
                        .alias(SHARD), item, "count", "shard_min")


# --- Count-Min ------------------------------------------------------------------

CM_WIDTH = 100
CM_DEPTH = 10
CM_SEED = 7


def count_min_buckets(item: Column, width: int = CM_WIDTH, depth: int = CM_DEPTH, seed: int = CM_SEED) -> Column:
    """``array<int>`` of the item's bucket in each hash row: a seeded 64-bit
    hash of ``(seed, row, item)`` modulo the width.  Fixed per row and item,
    independent of order and partitioning."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(seed), F.lit(r), item), F.lit(width)).cast("int")
                     for r in range(depth)])


def count_min_build(df: DataFrame, item: str = "item", width: int = CM_WIDTH, depth: int = CM_DEPTH,
                    seed: int = CM_SEED, by: Sequence[str] = ("stream_id",), count: str | None = None) -> DataFrame:
    """Count-Min cells ``by..., hash_row, bucket, n`` (non-zero cells only).

    Each occurrence adds one to one bucket per hash row, or ``count`` if that column
    already counts occurrences; the aggregate is
    combined map-side, so the shuffle carries at most ``depth * width`` rows
    per group per task.
    """
    return (df.filter(F.col(item).isNotNull())
            .select(*by, (F.col(count) if count else F.lit(1)).cast("bigint").alias("n"),
                    F.posexplode(count_min_buckets(F.col(item), width, depth, seed)).alias("hash_row", "bucket"))
            .groupBy(*by, "hash_row", "bucket").agg(F.sum("n").alias("n"))
            .select(*by, F.col("hash_row").cast("int").alias("hash_row"), "bucket", "n"))


def count_min_merge(cells: DataFrame, by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """Merge Count-Min cells built with the same hashes: sum per position."""
    return (cells.groupBy(*by, "hash_row", "bucket").agg(F.sum("n").cast("bigint").alias("n")))


def count_min_estimate(cells: DataFrame, probes: DataFrame, item: str = "item", width: int = CM_WIDTH,
                       depth: int = CM_DEPTH, seed: int = CM_SEED,
                       by: Sequence[str] = ("stream_id",)) -> DataFrame:
    """``probes`` plus ``estimate``, the point estimate of each row's item.

    The minimum over hash rows of the item's cell, 0 for a missing cell.  Never below
    the true count.  A group's merged cells become one array per hash row, read by
    position, so each probe is joined once, to ``depth * width`` numbers.
    """
    rows = (cells.groupBy(*by, "hash_row").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("held"))
            .select(*by, "hash_row", F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                                                 lambda b: F.coalesce(F.try_element_at("held", b), F.lit(0))).alias("counts")))
    sketch = rows.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("hash_row", "counts"))).alias("_sketch"))
    hashed = probes.withColumn("_buckets", count_min_buckets(F.col(item), width, depth, seed))
    joined = hashed.join(sketch, list(by), "left") if by else hashed.crossJoin(F.broadcast(sketch))  # one-row side
    held = [F.coalesce(F.get(F.try_element_at("_sketch", F.lit(r)), F.col("_buckets")[r]), F.lit(0)) for r in range(depth)]
    return joined.select(*probes.columns, F.array_min(F.array(*held)).cast("bigint").alias("estimate"))
