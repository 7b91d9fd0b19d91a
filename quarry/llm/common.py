"""Helpers that the corpus operators share: word splitting, memoised per-word
values and row numbers that survive a lost executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from sys import getsizeof
from threading import local

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.session import run_dir, ship_package

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit;
#: bytes of non-ASCII characters stay, so ``split()`` gives words of any script.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Memo(dict):
    """Values computed on first sight of a key.

    Texts repeat their words, so a per-word value is looked up far more often
    than computed.  The table is emptied when its keys and values take up ``room``
    bytes, so long words cannot fill the memory either.
    """

    def __init__(self, make: Callable, room: int = 48 << 20):
        super().__init__()
        self.make, self.room, self.held = make, room, 0

    def __missing__(self, key):
        value = self.make(key)
        size = getsizeof(key) + getsizeof(value) + 100  # with its place in the table
        if self.held + size > self.room:
            self.clear()
            self.held = 0
        self.held += size
        self[key] = value
        return value


def word_hashes(words: list[bytes], memo: Memo) -> np.ndarray:
    """One unsigned 64-bit hash per word; ``memo`` maps a word to its hash."""
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def hash_memo() -> Memo:
    return Memo(xxhash.xxh64_intdigest)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Signed 64-bit hashes of all runs of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors.

    Workers live on after a task, and Arrow keeps the memory of its batches for reuse:
    at the end of a task that memory goes back to the other workers of the machine."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, read many times,
    and still there when an executor is lost."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(_nullable(df.schema)).parquet(path)
    table.written_to = path
    for tables in getattr(_RECORDING, "lists", ()):
        tables.append(table)
    return table


_RECORDING = local()


@contextmanager
def recorded():
    """A list of the tables that ``written`` makes meanwhile, in this thread."""
    tables: list[DataFrame] = []
    _RECORDING.lists = [*getattr(_RECORDING, "lists", ()), tables]
    try:
        yield tables
    finally:
        _RECORDING.lists = _RECORDING.lists[:-1]


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.written_to)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keyed(df: DataFrame, name: str) -> DataFrame:
    """``(key, row)``: every row of ``df`` as a struct, with a number that no other row
    has.  It is written with the rows, since it would change if their partitions were
    read in another way."""
    return written(df.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), name)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def numbered(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """``df`` with ``row_number``, 0 to n-1 in ascending ``order``.

    Rows are range-partitioned, sorted and written with their place in their
    partition; adding the sizes of the partitions before gives the number.  No
    task holds more than its own range.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumns({"_part": F.spark_partition_id(), "_place": place}), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_part").agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    # One row per written partition, so the broadcast side cannot grow with the data.
    return (ranged.join(F.broadcast(starts), "_part")
            .withColumn("row_number", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))
