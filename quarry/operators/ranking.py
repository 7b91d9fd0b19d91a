"""Exact row numbers within groups, without putting a whole group in one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside one task,
which is a bottleneck for a group holding a large share of the rows.
:func:`rank_within_groups` range-partitions the rows on ``(group, order)`` (Spark
splits a hot group across many tasks by value) and writes them sorted; every row's
number is its file's offset within the group (from per-file counts, a small table)
plus its position inside the file.  :func:`greatest_before` looks back within a group
in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_dir


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def rank_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank: str = "_rank",
                       work_dir: str | None = None) -> DataFrame:
    """``df`` plus ``rank``: 1, 2, ... within each group of ``by`` in ``order``
    (which must be a total order within a group)."""
    by = list(by)
    spark = df.sparkSession
    path = work_dir or run_dir(spark, "ranked")
    sort_keys = [F.col(c) for c in by] + list(order)
    df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write.mode("overwrite").parquet(path)
    # Part files are numbered in range order; a large range may take several files.
    name = F.input_file_name()
    rows = spark.read.parquet(path).withColumn("_file", F.struct(
        F.regexp_extract(name, r"part-(\d+)[^/]*$", 1).cast("long").alias("part"),
        F.regexp_extract(name, r"-c(\d+)[^/]*$", 1).cast("long").alias("piece")))
    counts = rows.groupBy("_file", *by).agg(F.count(F.lit(1)).alias("_n"))
    before = _window(by).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", *by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_file", *by).orderBy(*order)
    return (rows.join(offsets, ["_file", *by])
            .withColumn(rank, F.col("_offset") + F.row_number().over(local))
            .drop("_file", "_offset"))


def greatest_before(df: DataFrame, by: Sequence[str], at: str, value: Column, name: str, bits: int = 16) -> DataFrame:
    """``df`` plus ``name``: the greatest ``value`` of the rows before, within each group
    of ``by`` in the order of ``at``; null if there is none.

    ``at`` is a whole number that no two rows of a group share, so a block of
    ``2 ** bits`` numbers bounds what one task sorts, however large a group is.
    """
    blocks = df.withColumns({"_value": value, "_block": F.shiftright(at, bits)})
    inside = Window.partitionBy(*by, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.groupBy(*by, "_block").agg(F.max("_value").alias("_top"))
               .select(*by, "_block", F.max("_top").over(earlier).alias("_carried")))
    return (blocks.withColumn("_inside", F.max("_value").over(inside)).join(carried, [*by, "_block"])
            .select(*df.columns, F.greatest("_inside", "_carried").alias(name)))
