"""Benchmark passages in training texts, found by rare word runs and confirmed by
alignment.

One pass over the texts cuts out the passages that share a word run with any
benchmark item.  Of an item's runs the rarest ones in the corpus are its seeds;
they pair passages with items, and a Smith-Waterman alignment of the words scores
each pair, so edited and paraphrased copies count as well."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import gram_hashes, hash_memo, map_arrow, word_hashes, words_of, written

#: Bits of the filter that is sent to all tasks: 2 MB, whatever the benchmark's size.
FILTER_BITS = 24


def filter_places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each word run in the filter."""
    bits, mask = grams.view(np.uint64), np.uint64((1 << FILTER_BITS) - 1)
    return (bits & mask).astype(np.int64), (bits >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def run_length(words: int, size: int, least_score: float) -> int:
    """How many words a run of an item of ``words`` words has: ``size``, or for items under
    twice that the longest run that every copy scoring ``least_score`` must still hold.

    An added word costs one point and breaks the item once more, so a copy falls into at
    most one run more than the points it may lose."""
    if words >= 2 * size:
        return size
    return max(1, min(size, math.ceil(words / (math.floor((1 - least_score) * words + 1e-9) + 1))))


def item_runs(items: DataFrame, size: int, least_score: float) -> DataFrame:
    """``(item_id, words, count, size, grams)`` of every item; ``words`` as one string,
    ``size`` the number of words in each of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in batches:
            words = [words_of(text or "") for text in batch.column(1).to_pylist()]
            sizes = [run_length(len(w), size, least_score) for w in words]
            grams = [gram_hashes(word_hashes(w, memo), k).tolist() for w, k in zip(words, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b" ".join(w).decode("utf-8", "replace") for w in words], pa.string()),
                 pa.array(map(len, words), pa.int32()), pa.array(sizes, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                ["item_id", "words", "count", "size", "grams"])

    kind = items.schema["item_id"].dataType.simpleString()
    return map_arrow(items.select("item_id", "text"), run, f"item_id {kind}, words string, count int, size int, grams array<long>")


def shared_passages(docs: DataFrame, bits: bytes, reach: int, sizes: list[int], id_column: str, text_column: str) -> DataFrame:
    """``(id, first_word, words, hits)``: the parts of texts around word runs of
    any of the ``sizes`` that pass the filter.  ``reach`` words are kept on both sides; hits are (gram, place)."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, memo = np.unpackbits(np.frombuffer(sent.value, np.uint8)).view(bool), hash_memo()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                words = words_of(text.as_py() or "")
                hashes, places, found = word_hashes(words, memo), [], []
                for size in sizes:
                    grams = gram_hashes(hashes, size)
                    low, high = filter_places(grams)
                    places.append(np.flatnonzero(known[low] & known[high]))
                    found.append(grams[places[-1]])
                order = np.argsort(np.concatenate(places), kind="stable")
                places, found = np.concatenate(places)[order], np.concatenate(found)[order]
                cuts = np.flatnonzero(np.diff(places) > 2 * reach) + 1
                for at, grams in zip(np.split(places, cuts), np.split(found, cuts)) if len(places) else []:
                    start = max(0, int(at[0]) - reach)
                    inside = b" ".join(words[start:int(at[-1]) + max(sizes) + reach]).decode("utf-8", "replace")
                    rows.append((row, start, inside, [{"gram": g, "place": p} for g, p in zip(grams.tolist(), at.tolist())]))
            if rows:
                at, starts, inside, found = zip(*rows)
                hit = pa.struct([("gram", pa.int64()), ("place", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(starts, pa.int32()), pa.array(inside, pa.string()),
                     pa.array(found, pa.list_(hit))], ["id", "first_word", "words", "hits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(docs.select(id_column, text_column), run,
                     f"id {kind}, first_word int, words string, hits array<struct<gram:long,place:int>>")


def alignment_scores(items: list[list[bytes]], passages: list[list[bytes]]) -> np.ndarray:
    """The best local alignment of each item with its passage, per item word.

    An equal word counts 1, a changed, added or missing word -1.  All pairs are
    aligned together, one item word at a time; gaps along the passage are a
    running maximum.
    """
    numbers: dict[bytes, int] = {}
    number = lambda word: numbers.setdefault(word, len(numbers))
    wide, long_ = max(map(len, passages)), max(map(len, items))
    table, asked = np.full((len(items), wide), -1), np.full((len(items), long_), -2)
    for row, (item, passage) in enumerate(zip(items, passages)):
        table[row, :len(passage)] = [number(w) for w in passage]
        asked[row, :len(item)] = [number(w) for w in item]
    slope = np.arange(wide + 1)
    score, best = np.zeros((len(items), wide + 1), np.int64), np.zeros(len(items), np.int64)
    for step in range(long_):
        open_ = np.maximum(score - 1, 0)
        open_[:, 1:] = np.maximum(open_[:, 1:], score[:, :-1] + np.where(table == asked[:, step:step + 1], 1, -1))
        score = np.maximum.accumulate(open_ + slope, axis=1) - slope
        best = np.maximum(best, score.max(1))
    return best / np.array([max(len(item), 1) for item in items])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       size: int = 5, least_score: float = 0.8) -> DataFrame:
    """``(id, item_id, score, first_word)``: which texts hold which benchmark items.

    ``benchmark`` has ``item_id`` and ``text``.  A word run has ``size`` words,
    in short items fewer: of items under twice ``size`` every copy is found, also of a
    single word.  ``score`` is the alignment score over the item's
    words, 1.0 for an exact copy; pairs below ``least_score`` are left out.
    ``first_word`` is the number of the word where the passage with the copy starts.
    Null and empty texts match nothing, rows sharing an id count as one document,
    and empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = written(item_runs(benchmark, size, least_score), "benchmark-runs")
    short = F.col("count") < 2 * size
    runs = items.select("item_id", short.alias("short"), F.posexplode("grams").alias("at", "gram"))
    mask = (1 << FILTER_BITS) - 1
    places = F.array(F.col("gram").bitwiseAND(F.lit(mask)), F.shiftrightunsigned("gram", 64 - FILTER_BITS))
    # At most one row per bit of the filter reaches the driver.
    table = np.zeros(1 << FILTER_BITS, bool)
    table[runs.select(F.explode(places).alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    longest = items.agg(F.max("count")).first()[0] or 0
    sizes = [r.size for r in items.select("size").distinct().orderBy("size").collect()] or [size]  # at most ``size`` rows
    passages = written(shared_passages(docs, np.packbits(table).tobytes(), longest, sizes, id_column, text_column)
                       .withColumn("passage", F.monotonically_increasing_id()), "shared-passages")
    hits = passages.select("passage", "first_word", F.explode("hits").alias("hit")).select(
        "passage", "hit.gram", (F.col("hit.place") - F.col("first_word")).alias("place"))
    seen = runs.join(hits.groupBy("gram").agg(F.count("*").alias("uses")), "gram")
    along = Window.partitionBy("item_id").orderBy("at")
    # Of any two neighbouring runs the rarer one is a seed; a short item may keep a single run.
    before, after = F.lag("uses").over(along), F.lead("uses").over(along)
    next_to = (F.lag("at").over(along) == F.col("at") - 1, F.lead("at").over(along) == F.col("at") + 1)
    rare = (F.coalesce(~next_to[0] | (F.col("uses") < before), F.lit(True))
            | F.coalesce(~next_to[1] | (F.col("uses") <= after), F.lit(True)))
    seeds = seen.withColumn("rare", F.col("short") | rare).where("rare").select("gram", "item_id", "at")
    pairs = (hits.join(seeds, "gram").groupBy("passage", "item_id")
             .agg(F.min(F.col("place") - F.col("at")).alias("low"), F.max(F.col("place") - F.col("at")).alias("high")))
    ready = (pairs.join(passages.select("passage", F.col("id"), "first_word", F.col("words").alias("passage_words")), "passage")
             .join(items.select("item_id", "words", "count"), "item_id")
             .select("id", "item_id", "first_word", "low", "high", "words", "passage_words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                items_, inside, starts = [], [], []
                for first, low, high, words, passage in zip(*(c.to_pylist() for c in part.columns[2:])):
                    item = words.encode().split()
                    slack = len(item) // 4 + 1
                    start = max(0, low - slack)
                    items_.append(item)
                    inside.append(passage.encode().split()[start:high + len(item) + slack])
                    starts.append(first + start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(alignment_scores(items_, inside)), pa.array(starts, pa.int64())],
                    ["id", "item_id", "score", "first_word"])

    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    scored = map_arrow(ready, run, f"id {kinds[0]}, item_id {kinds[1]}, score double, first_word long")
    return (scored.where(F.col("score") >= least_score).groupBy("id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("first_word", "score").alias("first_word"))
            .withColumnRenamed("id", id_column))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Equal texts hold the same items, so rows are told apart by two hashes of their
    text; missing or shared ids make no difference.  Null texts stay.
    """
    keys = [F.xxhash64(text_column), F.xxhash64(F.lit(1), text_column)]
    texts = docs.select(F.struct(keys[0].alias("k1"), keys[1].alias("k2")).alias("key"), F.col(text_column).alias("text"))
    leaks = find_contamination(texts, benchmark, id_column="key", text_column="text").select("key.k1", "key.k2").distinct()
    return docs.join(leaks, (keys[0] == leaks.k1) & (keys[1] == leaks.k2), "left_anti")
