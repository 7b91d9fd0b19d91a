"""A reproducible shuffle of a table into shards of equal row counts.

Every row has a global number; a Feistel network over 0..n-1 turns it into the
row's position in the shuffled order, and the position gives shard and slot.
Both can be computed for any row number without looking at the other rows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import numbered


def shuffled_position(number: Column, n: int, seed: int = 0) -> Column:
    """Position of row ``number`` in a permutation of 0..n-1 keyed by ``seed``.

    The network works on pairs (number mod a, number div a) with a*b just over
    n.  A result outside 0..n-1 is permuted again until it falls inside (cycle
    walking).  At most a-1 values lie outside, so that for n up to 4096 the 64
    repeats allowed always suffice; beyond, each repeat fails with probability
    below 1/64.
    """
    a = isqrt(max(n, 1) - 1) + 1
    b = -(-max(n, 1) // a)

    def mixed(half: Column, turn: int, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), half), F.lit(size))

    def permuted(x: Column) -> Column:
        low = F.pmod(x, F.lit(a))
        high = ((x - low) / F.lit(a)).cast("long")
        for turn in (0, 2):
            low = F.pmod(low + mixed(high, turn, a), F.lit(a))
            high = F.pmod(high + mixed(low, turn + 1, b), F.lit(b))
        return high * F.lit(a) + low

    first = permuted(number.cast("long"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(64)), first,
                         lambda x, _: F.when(x >= n, permuted(x)).otherwise(x))
    return F.when(first < n, first).otherwise(walked)


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Shard sizes differ by at most one row.  ``order`` names columns that order
    the rows; rows equal in all of them are interchangeable.  Nulls sort first,
    an empty table gives an empty result, and columns named ``shard``, ``slot``
    or ``row_number`` are replaced.
    """
    rows = numbered(df.drop("shard", "slot", "row_number"), order, "shuffle")
    position = shuffled_position(F.col("row_number"), rows.count(), seed)
    return (rows.withColumn("_position", position)
            .withColumns({"shard": F.pmod("_position", F.lit(shards)).cast("int"),
                          "slot": ((F.col("_position") - F.pmod("_position", F.lit(shards))) / F.lit(shards)).cast("long")})
            .drop("_position", "row_number"))
