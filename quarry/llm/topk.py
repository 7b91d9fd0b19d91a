"""Exact top-k search by inner product over sparse integer vectors.

Candidates are indexed by term: a posting list holds the rows with a weight for
the term.  A query scatters its weighted postings, term after term, into a dense
array of scores for a block of candidates, selects the best of the block, and the
blocks' selections are merged.  Every candidate is scored for every query."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import written
from quarry.session import ship_package


class Postings:
    """The posting lists of one block of candidates."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, weights: np.ndarray, size: int):
        order = np.argsort(terms, kind="stable")
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.rows = np.split(rows[order], starts[1:])
        self.weights = np.split(weights[order], starts[1:])
        self.size = size

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of one query with every candidate of the block."""
        out = np.zeros(self.size, np.int64)
        place = np.searchsorted(self.terms, terms)
        for at, term, weight in zip(place, terms, weights):
            if at < len(self.terms) and self.terms[at] == term:
                rows, held = self.rows[at], self.weights[at]
                if len(rows) == self.size:  # every candidate has the term, in row order
                    out += weight * held
                else:
                    out[rows] += weight * held
        return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, ties to the smaller id, best first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        ties = np.flatnonzero(scores == least)
        ties = ties[np.argsort(ids[ties], kind="stable")[:k - len(above)]]
        chosen = np.concatenate([above, ties])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))]


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a list column."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), column.flatten().to_numpy()


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block: int = 8_192, batch: int = 8_192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best candidates of each query.

    Both tables hold ``vec_id`` (long) and the vector as ``terms`` and ``weights``,
    arrays of longs of equal length; weights of zero may be left out, and a
    candidate with the query's own id is passed over.  Ties go to the smaller id.
    A query with fewer than ``k`` candidates gets all of them; rows with a null id
    or vector take no part; an empty table gives an empty result.  Rows that share
    an id count as one: each id is listed once, and if its rows, on either side,
    hold different vectors, with the best score among them.

    Queries are dealt into blocks of about ``batch`` rows and candidates into blocks of
    at most about ``block``.  One task scores one pair of blocks and keeps the ``k`` best
    of each query, so both tables may grow and the plan stays the same.
    """
    ship_package(candidates.sparkSession)
    asked, held = _vectors(queries, "top-k-queries"), _vectors(candidates, "top-k-candidates")
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    across, down = ceil(asked.count() / batch) or 1, max(ceil(held.count() / block), 3 * cores)

    def paired(vectors: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Every row with its block, once for each block of the other table."""
        dealt = vectors.withColumns({own: F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks)).cast("int"),
                                     other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})
        return dealt.repartition(min(across * down, 20_000), "across", "down").groupBy("across", "down")

    found = paired(asked, "across", across, "down", down).cogroup(paired(held, "down", down, "across", across)).applyInArrow(
        lambda some, others: _best_of_block(some, others, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _vectors(table: DataFrame, name: str) -> DataFrame:
    """The different whole rows of a table of vectors, written once."""
    columns = ["vec_id", "terms", "weights"]
    return written(table.select(columns).where(" and ".join(f"{c} is not null" for c in columns)).distinct(), name)


def _best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of a block of candidates for each row of a block of queries."""
    candidates = candidates.sort_by("vec_id").combine_chunks()
    ids, starts = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
    found = [(np.empty(0, np.int64),) * 3]
    if len(ids):
        terms, weights = (candidates[c].combine_chunks() for c in ("terms", "weights"))
        postings = Postings(_lists(terms)[1], _lists(terms)[0], _lists(weights)[1], len(candidates))
        for batch in queries.to_batches():
            parts = [np.split(values, np.cumsum(np.bincount(rows, minlength=len(batch)))[:-1])
                     for rows, values in (_lists(batch[c]) for c in ("terms", "weights"))]
            for query, terms, weights in zip(batch["vec_id"].to_numpy(), *parts):
                scores = postings.scores(terms, weights)
                if len(ids) < len(candidates):
                    scores = np.maximum.reduceat(scores, starts)
                own = np.searchsorted(ids, query)
                if own < len(ids) and ids[own] == query:
                    scores[own] = np.iinfo(np.int64).min
                chosen = best(scores, ids, k)
                chosen = chosen[ids[chosen] != query]
                found.append((np.full(len(chosen), query), ids[chosen], scores[chosen]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
