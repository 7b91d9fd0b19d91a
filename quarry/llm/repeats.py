"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places is a repeat, and every
byte it covers goes.  Suffix arrays find repeats exactly; most text never gets
that far:

1. Every window of ``length`` bytes is labelled with the least hash of the short
   grams inside it.  Equal windows have equal labels, and neighbouring windows
   mostly share one, so a text becomes a few runs of windows.
2. Runs whose label occurs once in the corpus hold no repeat.  Where all runs of a
   label are the same bytes, all of them are repeats.
3. The other runs are gathered by label, equal ones once, into shards.  Each shard
   sorts its suffixes and reads repeats off the neighbours' common prefixes.
4. A label with too many runs for one shard is cut.  Its shards deal out the hashes
   of their distinct windows, sorted and by ranges of the hash, and binary search in
   each range finds the windows that lie in several shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import discard, map_arrow, written
from quarry.llm.suffixes import common_prefixes, suffix_order

#: Windows of a long text that are labelled at a time.
STRETCH = 1 << 20
FOUND = ["label", "digest", "from", "to", "window_range", "windows", "digests", "starts"]


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every place on, by doubling."""
    hashes, done = data.astype(np.uint64), 1

    def joined(apart: int) -> np.ndarray:
        out = hashes[:len(hashes) - apart] * np.uint64(0x9E3779B97F4A7C15) + hashes[apart:]
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ out >> np.uint64(32)

    while done < size:
        step = min(done, size - done)
        hashes, done = joined(step), done + step
    return hashes


def labelled_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Label, first window, number of windows and inner repetition of every run.

    Inner repetition marks runs in which the labelling gram occurs again, so that
    two windows of the same run can be equal.
    """
    gram = 1 << (max(length // 4, 1)).bit_length() - 1
    hashes, width = string_hashes(data, gram), length - gram + 1
    least, done = hashes, 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:len(least) - step], least[step:]), done + step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    sizes = np.diff(np.r_[starts, len(least)])
    first = np.lib.stride_tricks.sliding_window_view(hashes, width)[starts].argmin(1)
    return least[starts].view(np.int64), starts, sizes, sizes - 1 > first


def _runs(length: int):
    """A task that reads (key, key, text) and gives a row per run of windows."""
    names = ["k1", "k2", "label", "digest", "start", "size", "inner"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, text in zip(*(batch.column(k) for k in range(3))):
                text = memoryview(text.as_buffer() or b"")
                for at in range(0, len(text) - length + 1, STRETCH):
                    part = text[at:at + STRETCH + length - 1]
                    label, start, size, inner = labelled_runs(np.frombuffer(part, np.uint8), length)
                    digest = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(start.tolist(), (start + size + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(k1, len(label)), pa.repeat(k2, len(label)), pa.array(label), pa.array(np.array(digest, np.uint64).view(np.int64)),
                         pa.array(start + at), pa.array(size), pa.array(inner)], names)

    return run


def _cut_out(length: int):
    """A task that reads texts with a list of runs and gives the bytes of each run.

    Equal texts next to each other are read once."""
    names = ["label", "shard", "digest", "copied", "shards", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for k1, k2, text, runs in zip(*(batch.column(k) for k in range(4))):
                if (key := (k1.as_py(), k2.as_py())) == last:
                    continue
                last = key
                text = text.as_py()
                rows = runs.values
                content = [text[a:a + n + length - 1] for a, n in zip(rows.field("start").to_pylist(), rows.field("size").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(rows.field(n) for n in names[:-1]), pa.array(content, pa.binary())], names)

    return run


def repeats_in_shard(runs: list[tuple[int, int, bool, int, bytes]], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of the distinct runs (label, digest, copied, shards, content).

    A run that is copied elsewhere is repeated whole.  For labels cut into several
    shards, rows with the windows that others may know follow, one per range."""
    data = np.frombuffer(b"\xff".join(r[4] for r in runs) + b"\xff", np.uint8)  # no text holds byte FF
    sizes = np.array([len(r[4]) for r in runs])
    begins = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    order = suffix_order(data)
    same = common_prefixes(data, order) >= length
    repeated = np.zeros(len(data) + 1, bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) - 1]] = True
    owner = np.repeat(np.arange(len(runs)), sizes + 1)
    whole = np.arange(len(data)) + length <= (begins + sizes)[owner]
    copied, shards = (np.array([r[k] for r in runs]) for k in (2, 3))
    repeated[:-1] = whole & (repeated[:-1] | copied[owner])
    edges = np.flatnonzero(np.diff(np.r_[False, repeated].astype(np.int8)))
    first, last = edges[::2], edges[1::2] + length - 1
    labels, digests = (np.array([r[k] for r in runs], np.int64) for k in (0, 1))
    place = lambda at: (digests[owner[at]], at - begins[owner[at]])
    nothing = pa.nulls(len(first), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(labels[owner[first]]), *map(pa.array, place(first)), pa.array(last - begins[owner[first]]),
         pa.nulls(len(first), pa.int64()), nothing, nothing, nothing], FOUND)

    once = order[~same]
    once = once[whole[once] & (shards[owner[once]] > 1)]
    if len(once):
        hashes = string_hashes(data, length)[once]
        dealt = (hashes >> np.uint64(32)).astype(np.int64) * shards[owner[once]] >> 32
        by = np.lexsort((hashes.view(np.int64), dealt, labels[owner[once]]))
        once, hashes, dealt = once[by], hashes[by].view(np.int64), dealt[by]
        label = labels[owner[once]]
        starts = np.flatnonzero(np.r_[True, (dealt[1:] != dealt[:-1]) | (label[1:] != label[:-1])])
        lists = [pa.ListArray.from_arrays(np.r_[starts, len(once)].astype(np.int32), pa.array(v)) for v in (hashes, *place(once))]
        unknown = pa.nulls(len(starts), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(label[starts]), unknown, unknown, unknown, pa.array(dealt[starts]), *lists], FOUND)


def _sorted_shards(length: int, shard_bytes: int):
    """A task that reads runs sorted by (label, shard, digest) and gives repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for label, shard, digest, copied, shards, content in zip(*(c.to_pylist() for c in batch.columns)):
                if last == (label, shard, digest):
                    continue
                if size >= shard_bytes and last[:2] != (label, shard):
                    yield from repeats_in_shard(held, length)
                    held, size = [], 0
                held.append((label, digest, copied, shards, content))
                size, last = size + len(content), (label, shard, digest)
        if held:
            yield from repeats_in_shard(held, length)

    return run


def _in_several_shards(length: int):
    """A task that reads the shards' window lists, sorted by (label, range), and gives
    the windows that occur in more than one of them."""

    def known_twice(lists: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        merged = np.sort(np.concatenate([w for w, _, _ in lists]))
        twice = [np.searchsorted(merged, w, "right") - np.searchsorted(merged, w) > 1 for w, _, _ in lists]
        return tuple(np.concatenate([part[k][t] for part, t in zip(lists, twice)]) for k in (1, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((label, span, [column[k].values.to_numpy() for column in columns]) for batch in batches for columns in [batch.columns[2:]]
                for k, (label, span) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())))
        for (label, _), group in groupby(rows, key=lambda row: row[:2]):
            digest, start = known_twice([row[2] for row in group])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), label)), pa.array(digest), pa.array(start), pa.array(start + length)], FOUND[:4])

    return run


def repeated_stretches(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``(k1, k2, stretches)``: the repeated ``from``-``to`` byte ranges of each text.

    ``texts`` has a two-part key of the text, ``k1`` and ``k2``, and its bytes, ``text``.
    """
    runs = written(map_arrow(texts, _runs(length), "k1 long, k2 long, label long, digest long, start long, size long, inner boolean"),
                   "window-runs")
    labels = (runs.groupBy("label").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ"), F.max("inner").alias("inner"))
              .where("n > 1 or inner").select("label", F.expr("differ or inner").alias("mixed")))
    shared = written(runs.join(labels, "label"), "shared-runs")
    discard(runs)

    mixed = shared.where("mixed")
    distinct = mixed.groupBy("label", "digest").agg(
        F.min(F.struct("k1", "k2", "start", "size")).alias("one"), (F.count("*") > 1).alias("copied"))
    shards = distinct.groupBy("label").agg(F.ceil(F.sum(F.col("one.size") + length) / shard_bytes).alias("shards"))
    listed = distinct.join(shards, "label").select(
        "one.k1", "one.k2", F.struct("label", F.pmod(F.col("digest"), F.col("shards")).alias("shard"), "digest", "copied",
                                     "shards", "one.start", "one.size").alias("run"))
    cuts = texts.join(listed.groupBy("k1", "k2").agg(F.collect_list("run").alias("runs")), ["k1", "k2"])
    pieces = map_arrow(cuts, _cut_out(length), "label long, shard long, digest long, copied boolean, shards long, content binary")
    dealt = pieces.repartition("label", "shard").sortWithinPartitions("label", "shard", "digest")
    stretches = "label long, digest long, from long, to long"
    lists = "window_range long, windows array<long>, digests array<long>, starts array<long>"
    found = written(map_arrow(dealt, _sorted_shards(length, shard_bytes), f"{stretches}, {lists}"), "repeats-in-shards")
    crossing = (found.where("window_range is not null").select("label", "window_range", "windows", "digests", "starts")
                .repartition("label", "window_range").sortWithinPartitions("label", "window_range"))
    parts = (found.where("window_range is null").select("label", "digest", "from", "to")
             .union(map_arrow(crossing, _in_several_shards(length), stretches)))

    stretch = lambda first, last: F.struct(first.alias("from"), last.alias("to")).alias("stretch")
    whole = shared.where("not mixed").select("k1", "k2", stretch(F.col("start"), F.col("start") + F.col("size") + length - 1))
    partly = mixed.join(parts, ["label", "digest"]).select("k1", "k2", stretch(F.col("start") + F.col("from"), F.col("start") + F.col("to")))
    return whole.union(partly).groupBy("k1", "k2").agg(F.collect_set("stretch").alias("stretches"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated stretches, a row at a time."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, stretches in zip(batch.column(1), batch.column(2)):
            text, parts, at, runs = text.as_py(), [], 0, 0
            if stretches.is_valid:
                rows = stretches.values
                for first, last in sorted(zip(rows.field("from").to_pylist(), rows.field("to").to_pylist())):
                    if first > at or not runs:
                        parts.append(text[at:first])
                        runs += 1
                    at = max(at, last)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                         ["id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200,
                   shard_bytes: int = 1 << 20) -> DataFrame:
    """``(id, kept, n_removed, n_spans)`` for every row of ``docs``.

    ``kept`` holds the text's UTF-8 bytes without those covered by a string of
    ``length`` bytes that also starts elsewhere, in any text or the same one;
    overlaps count and strings never cross texts.  ``n_removed`` counts the bytes
    that went and ``n_spans`` the separate stretches they formed.

    A null text counts as empty.  Rows are told apart by their text alone, so
    repeated rows and missing or shared ids are no special case: two rows with one
    long text repeat each other.  Other columns are not read.  An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    stretches = repeated_stretches(texts.select("k1", "k2", "text"), length, shard_bytes)
    rows = texts.join(stretches, ["k1", "k2"], "left").select("id", "text", "stretches")
    return map_arrow(rows, _without, f"id {rows.schema['id'].dataType.simpleString()}, kept binary, n_removed long, n_spans long")
