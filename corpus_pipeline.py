"""From raw documents to packed training sequences.

Each stage works on everything the stage before it kept, and its result is written
before the next one starts.  Run it with ``run(spark, tables)``, where ``tables`` is
a folder with ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from functools import wraps
from threading import local

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, pii, quality, queries, simhash
from quarry.llm.common import discard, recorded, written
from quarry.session import read_table


SPENT = local()


def stage(work):
    """A stage that first deletes what the stage before it wrote for its own use.

    That stage's result has been written by then; if ``docs`` still reads one of those
    tables, it stays."""

    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        files = " ".join(docs.inputFiles())
        discard(*(t for t in getattr(SPENT, "tables", ()) if t.written_to.rsplit("/", 1)[1] not in files))
        with recorded() as SPENT.tables:
            return work(spark, docs, tables)

    return run


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.score_documents(docs, read_table(spark, tables, "labels"), carry=tuple(c for c in docs.columns if c != "doc_id"))
    return scores.where(quality.worth_keeping()).select(docs.columns)


@stage
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


@stage
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


@stage
def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data masked and lengths brought up to date."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages applied to ``documents``; the last one's result."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
