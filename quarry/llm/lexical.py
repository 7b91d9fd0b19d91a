"""Ranked word search in whole-number arithmetic.

The words that are searched for are dealt to a few owners, the rarest to the first
and the most common to the last.  Items travel in bundles from owner to owner; a
bundle carries, for one slice of the documents, each item's scores so far.  Every
owner adds what its own words contribute, and drops documents that the words still
to come cannot lift among the best.  No task ever holds more than one bundle, one
slice and one owner's postings for them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import map_arrow, words_of, written

OWNERS = 4
NO_ID = (1 << 63) - 1


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, distinct words and their counts of every text that has words.

    The empty word, with count 0, stands for the text itself."""
    for batch in batches:
        ids, totals, terms, counts = [], [], [], []
        for k, text in enumerate(batch.column(1)):
            found = Counter(words_of(text.as_py() or ""))
            if found:
                ids.append(k)
                totals.append(found.total())
                terms.append(["", *(w.decode("utf-8", "replace") for w in found)])
                counts.append([0, *found.values()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.string())),
             pa.array(counts, pa.list_(pa.int64()))], ["id", "words", "terms", "counts"])


def term_counts(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, words, row, term, count)`` for every distinct word of every text."""
    kind = rows.schema[id_column].dataType.simpleString()
    lists = map_arrow(rows.select(id_column, text_column), _term_lists, f"id {kind}, words long, terms array<string>, counts array<long>")
    return (lists.withColumn("row", F.monotonically_increasing_id())
            .select("id", "words", "row", F.inline(F.arrays_zip("terms", "counts")))
            .withColumnsRenamed({"terms": "term", "counts": "count"}))


def add_contributions(owner: int, k: int, bundle: pa.Table, postings: pa.Table) -> pa.Table:
    """``bundle`` after one owner: scores with its words added, hopeless rows dropped."""
    postings = postings.sort_by("number")
    number, row, name, share = (postings.column(c).to_numpy() for c in ("number", "row", "id", "share"))
    carried = [bundle.column(c).combine_chunks() for c in ("rows", "ids", "scores")]
    every = np.r_[row, carried[0].flatten().to_numpy()]
    known, first = np.unique(every, return_index=True)
    names = np.r_[name, carried[1].flatten().to_numpy()][first]
    place = np.searchsorted(known, row)
    kept = []
    for item, terms in enumerate(bundle.column("terms").to_pylist()):
        scores = np.zeros(len(known), np.int64)
        scores[np.searchsorted(known, carried[0][item].values.to_numpy())] = carried[2][item].values.to_numpy()
        for term in terms:
            if term["owner"] == owner:
                a, b = np.searchsorted(number, term["number"]), np.searchsorted(number, term["number"], "right")
                scores[place[a:b]] += term["weight"] * share[a:b]
        found = np.flatnonzero(scores)
        if len(found) > k:
            rest = sum(term["most"] for term in terms if term["owner"] > owner)
            least = np.partition(scores[found], -k)[-k]
            found = found[scores[found] + rest >= least]
        if owner == OWNERS - 1:
            found = found[np.lexsort((known[found], names[found], -scores[found]))[:k]]
        kept.append((known[found], names[found], scores[found]))
    lists = pa.list_(pa.int64())
    for c, column in enumerate(("rows", "ids", "scores")):
        bundle = bundle.set_column(bundle.schema.get_field_index(column), column, pa.array([e[c] for e in kept], lists))
    return bundle


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", item_column: str = "item_id",
                   text_column: str = "text", slice_rows: int = 10_000, bundle_items: int = 256) -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` best documents of every item.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Over the N documents that have words, L words in all, a word found in d of them
    weighs floor(1000 ln((2N + 2) / (2d + 1))).  Where it occurs t times among a
    document's n words it adds weight * (10^9 t div (1000 t + 8 m)), with
    m = 10 + 90 n N div L.  Each distinct word of an item counts once.

    Only scores above 0 are listed; an item with fewer such documents gets all of
    them, and equal scores go by ascending id, rows without an id last.  Ids of
    documents are longs.  Repeated documents are ranked one by one; items that share
    an id are one item with the words of all.  Null texts have no words, and an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    asked = written(term_counts(items, item_column, text_column).where("term != ''").select("id", "term").distinct(), "asked-words")
    bundles = max(1, -(-asked.select("id").distinct().count() // bundle_items))
    asked = asked.withColumn("bundle", F.pmod(F.xxhash64("id"), F.lit(bundles)))
    words = written(asked.groupBy("term").agg(F.collect_set("bundle").alias("bundles"))
                    .union(spark.createDataFrame([("", [])], "term string, bundles array<long>"))
                    .withColumn("number", F.monotonically_increasing_id()), "words")
    # Spark broadcasts the searched words if their table is small, and shuffles both sides if not.
    postings = written(term_counts(docs, id_column, text_column).join(words.select("term", "number"), "term")
                       .select("number", "row", F.coalesce("id", F.lit(NO_ID)).alias("id"), "words", "count"), "postings")
    total = postings.where("count = 0").agg(F.count("*").alias("texts"), F.coalesce(F.sum("words"), F.lit(1)).alias("words")).first()

    postings = postings.where("count > 0").withColumn(
        "share", F.expr(f"(1000000000 * count) div (1000 * count + 8 * (100 - 90 + ((90 * words * {total.texts}L) div {total.words}L)))"))
    weight = F.floor(1000 * F.log((2 * F.lit(total.texts) + 2) / (2 * F.col("found") + 1)))
    rarity = F.floor(F.log(F.lit(total.texts) / F.col("found")) / F.log(F.lit(4.0)))
    weighed = (postings.groupBy("number").agg(F.count("*").alias("found"), F.max("share").alias("top"))
               .select("number", weight.alias("weight"), (weight * F.col("top")).alias("most"),
                       F.greatest(F.lit(0), OWNERS - 1 - rarity).cast("int").alias("owner")))
    weighed = written(words.join(weighed, "number"), "weighed-words")

    slices = max(1, -(-total.texts // slice_rows))
    nothing = F.array().cast("array<long>")
    state = (asked.join(weighed, "term").groupBy("id", "bundle")
             .agg(F.collect_list(F.struct("number", "weight", "most", "owner")).alias("terms"))
             .select(F.col("id").alias("item"), "bundle", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "terms",
                     nothing.alias("rows"), nothing.alias("ids"), nothing.alias("scores")))
    schema = state.schema
    for owner in range(OWNERS):
        held = weighed.where(F.col("owner") == owner).select("number", F.explode("bundles").alias("bundle"))
        own = postings.join(held, "number").select("bundle", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"),
                                                   "number", "row", "id", "share")
        state = state.groupBy("bundle", "slice").cogroup(own.groupBy("bundle", "slice")).applyInArrow(
            partial(add_contributions, owner, k), schema)
    best = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows")
    return (state.select("item", F.inline(F.arrays_zip("rows", "ids", "scores"))).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("item", "rank", F.nullif("ids", F.lit(NO_ID)).alias("id"), F.col("scores").alias("score")))
