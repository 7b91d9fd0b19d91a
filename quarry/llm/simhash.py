"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has one bit per bit position of its text's shingle hashes.  Two
texts are linked when their fingerprints differ in few bits.  Candidates share
whole bands of bits; inside such a bucket the fingerprints lie in 64 vertical
bit planes, so one word operation compares 64 pairs at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import keyed, map_arrow, written
from quarry.llm.components import connected_components

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Buckets up to this size compare every row with its next neighbours in step.
SMALL_BUCKET = 64


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as lower case and white space separates words.  A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += part.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(docs.select(id_column, text_column), run, f"id {kind}, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of packed bits, plane b holding bit b of every fingerprint; one
    spare word at the end lets a shifted plane be read."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    width = -(-n // 64) + 1
    planes = np.zeros((64, width * 8), np.uint8)
    planes[:, :-(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    return planes.view(np.uint64)


def lanes_within(radius: int, live: np.ndarray, plane_difference) -> np.ndarray:
    """The lanes of ``live`` whose fingerprints differ in at most ``radius`` bits.

    ``plane_difference(b, at)`` gives the XOR of plane b for the words ``at``.
    Differences are added to vertical counters with carry-save steps.  Counters
    start so that the (radius+1)-th difference overflows; a word all of whose
    lanes have overflowed is abandoned.
    """
    size = (radius + 1).bit_length()
    start = (1 << size) - 1 - radius
    at, alive = np.flatnonzero(live), live[live != 0]
    counters = [np.full(len(at), ALL if start >> k & 1 else np.uint64(0)) for k in range(size)]
    for b in range(64):
        carry = plane_difference(b, at)
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive = alive & ~carry
        if b % 8 == 7:
            keep = alive != 0
            if not keep.all():
                at, alive, counters = at[keep], alive[keep], [c[keep] for c in counters]
            if not len(at):
                break
    out = np.zeros_like(live)
    out[at] = alive
    return out


def _packed(flags: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(width * 8, np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[:len(packed)] = packed
    return out.view(np.uint64)


def _unpacked(lanes: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the set lanes below ``n``."""
    words = np.flatnonzero(lanes)
    bits = np.unpackbits(lanes[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    found = words[row] * 64 + bit
    return found[found < n]


def links_in_step(prints: np.ndarray, left: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs (index, index) of rows in the same bucket.

    ``left`` holds how many rows of its bucket follow each row.  For each step d
    every row is compared with the row d places on, 64 rows a word.
    """
    n, planes = len(prints), bit_planes(prints)
    first, second = [], []
    for d in range(1, int(left.max(initial=0)) + 1):
        word, bit = divmod(d, 64)

        def difference(b, at, word=word, bit=bit):
            plane = np.concatenate([planes[b], np.zeros(word + 2, np.uint64)])
            shifted = plane[at + word] >> np.uint64(bit)
            if bit:
                shifted |= plane[at + word + 1] << np.uint64(64 - bit)
            return plane[at] ^ shifted

        found = _unpacked(lanes_within(radius, _packed(left >= d, planes.shape[1]), difference), n)
        first.append(found)
        second.append(found + d)
    return (np.concatenate(first), np.concatenate(second)) if first else (np.empty(0, int), np.empty(0, int))


def links_by_flood(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every component of one large bucket to its first row.

    Rows reached already leave the comparison, so that a dense group costs little.
    """
    n = len(prints)
    planes = bit_planes(prints)
    unseen = _packed(np.ones(n, bool), planes.shape[1])
    member, root = [], []
    for start in range(n):
        if not unseen[start >> 6] >> np.uint64(start & 63) & np.uint64(1):
            continue
        queue = [start]
        unseen[start >> 6] &= ~(np.uint64(1) << np.uint64(start & 63))
        while queue:
            value = int(prints[queue.pop()])
            near = lanes_within(radius, unseen,
                                lambda b, at, value=value: planes[b][at] ^ (ALL if value >> b & 1 else np.uint64(0)))
            found = _unpacked(near, n)
            unseen &= ~near
            queue.extend(found.tolist())
            member.extend(found.tolist())
            root.extend([start] * len(found))
    return np.array(member, int), np.array(root, int)


def bucket_links(radius: int):
    """A task that reads rows (bucket, fingerprint) sorted by bucket and gives links."""

    def emit(bucket: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        left = np.repeat(starts + sizes, sizes) - 1 - np.arange(len(bucket))
        few = np.repeat(sizes <= SMALL_BUCKET, sizes)
        pairs = [(prints[few], *links_in_step(prints[few], left[few], radius))]
        pairs += [(p := prints[s:s + n], *links_by_flood(p, radius)) for s, n in zip(starts, sizes) if n > SMALL_BUCKET]
        for values, a, b in pairs:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            bucket = np.r_[bucket, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            others = np.flatnonzero(bucket != bucket[-1])
            whole = int(others[-1]) + 1 if len(others) else 0
            if whole > 1 << 16:
                yield from emit(bucket[:whole], prints[:whole])
                bucket, prints = bucket[whole:], prints[whole:]
        if len(bucket):
            yield from emit(bucket, prints)

    return run


def band_masks(bands: int, agreeing: int) -> list[int]:
    """Bit masks of every choice of ``agreeing`` bands out of ``bands``."""
    edges = [64 * k // bands for k in range(bands + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(masks, agreeing)]


def near_fingerprints(prints: DataFrame, radius: int, bands: int | None = None, chunk: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    Split into ``bands`` bands (radius + 2 by default), two such fingerprints
    agree in at least bands - radius of them, so one row per choice of that many
    bands finds every pair.  More bands make buckets smaller and rows more; use
    them for billions of documents.  Buckets of over ``chunk`` rows are dealt out
    as pairs of pieces, so none must fit in one task and no pair is lost.
    """
    bands = bands or radius + 2
    masks = band_masks(bands, bands - radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                        for k, m in enumerate(signed)))
    rows = (prints.select("fingerprint").distinct().select("fingerprint", F.explode(choices).alias("bucket"))
            .withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1"))
    pieces = F.ceil(F.col("size") / F.lit(chunk)).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                        lambda other: F.xxhash64("bucket", F.least("mine", other), F.greatest("mine", other)))
    # The rows are few bytes but much work, so their partitions are not merged by size.
    wide = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.withColumn("pieces", pieces).withColumn("mine", mine)
             .select(F.explode(F.when(F.col("pieces") == 1, F.array("bucket")).otherwise(meets)).alias("bucket"),
                     "fingerprint")
             .repartition(wide, "bucket").sortWithinPartitions("bucket"))
    return map_arrow(dealt, bucket_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                    radius: int = 3, bands: int | None = None) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is a long; ``component_id`` is the smallest id reachable over
    links of at most ``radius`` differing bits, the row's own id included.  Null
    and empty texts have fingerprint 0 and are linked like any other.  Repeated
    rows stay.  A row without an id joins no other id to its group; its component
    is named by the group's smallest id, null if there is none.  An empty table
    gives an empty result.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    named = written(fingerprint_groups(prints, radius, bands), "fingerprint-groups")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint_groups(prints: DataFrame, radius: int, bands: int | None = None) -> DataFrame:
    """``(fingerprint, component_id)`` of every distinct fingerprint of ``prints``."""
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    nodes = connected_components(near_fingerprints(prints, radius, bands))
    named = groups.join(nodes, groups.fingerprint == nodes.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                     radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest id.

    Rows are told apart by a key of their own, so different texts that share an id
    all stay.  A row without an id stays only if no row of its group has one."""
    rows = keyed(docs, "keyed-documents")
    # Structs compare field by field: rows with an id come first.
    own = F.col("row")[id_column]
    place = F.struct(own.isNull().alias("missing"), own.alias("id"), F.col("key").alias("key"))
    prints = written(fingerprints(rows.select(place.alias("place"), F.col("row")[text_column].alias("text")), "place", "text", shingle), "fingerprints")
    kept = fingerprint_groups(prints, radius).select(F.col("component_id.key").alias("key")).distinct()
    # The kept keys grow with the table, so they are never broadcast.
    return rows.join(kept.hint("merge"), "key", "left_semi").select("row.*")
