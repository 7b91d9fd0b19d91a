"""A written index of whole log entries keyed by one field.

The index holds one posting per log row (no row is lost, added or nested, so
a hot key never has to fit in one value).  It is range-partitioned on
``(index_key, line_id)`` and sorted within files, so a hot key is spread over
several files while each file covers a narrow key range; a lookup reads only
the files and row groups whose key statistics contain the requested key.
Low-cardinality fields (level, stage) are also written as one directory per
key, so a lookup lists only that key's directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import repo_mentions
from quarry.sources.logs import LOG_COLUMNS

INDEX_FIELDS = ("level", "ts", "client_id", "stage")
# Fields with few distinct values, written as one directory per key.
DIRECTORY_FIELDS = ("level", "stage")


def check_index_field(field: str) -> str:
    """Refuse any field but the four indexable ones, before data is read."""
    if field not in INDEX_FIELDS:
        raise ValueError(f"cannot index on {field!r}; choose one of {', '.join(INDEX_FIELDS)}")
    return field


def index_postings(logs: DataFrame, field: str) -> DataFrame:
    """Postings ``index_key, line_id, level, ts, client_id, stage, message``."""
    check_index_field(field)
    return logs.select(F.col(field).alias("index_key"), *LOG_COLUMNS)


def index_build(logs: DataFrame, field: str, path: str) -> None:
    """Write the postings of ``field`` to ``path``, clustered by key."""
    check_index_field(field)
    clustered = (index_postings(logs, field)
                 .repartitionByRange("index_key", "line_id")
                 .sortWithinPartitions("index_key", "line_id"))
    writer = clustered.write.mode("overwrite")
    if field in DIRECTORY_FIELDS:
        writer = writer.partitionBy("index_key")
    writer.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The postings written by :func:`index_build`."""
    return spark.read.parquet(path)


def index_lookup(postings: DataFrame, key) -> DataFrame:
    """Every entry stored under ``key``, duplicates kept; empty when unknown.

    The equality filter is pushed into the Parquet scan.
    """
    return postings.filter(F.col("index_key") == F.lit(key)).select(*LOG_COLUMNS)


def index_lookup_many(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` (``index_key`` and columns of its own, few rows) with every entry under
    each key.  The keys become a filter of the scan, so only their files are read."""
    wanted = keys.collect()
    found = postings.filter(F.col("index_key").isin([r.index_key for r in wanted]))
    return found.join(F.broadcast(postings.sparkSession.createDataFrame(wanted, keys.schema)), "index_key")


def index_distinct_repos(postings: DataFrame, key) -> DataFrame:
    """One row, ``n``: distinct repositories among the entries of ``key``."""
    return repo_mentions(index_lookup(postings, key)).agg(F.count_distinct("repo").alias("n"))
