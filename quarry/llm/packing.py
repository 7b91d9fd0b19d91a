"""Packing of tokenised documents into sequences of a fixed number of tokens.

Packing needs only the number of pieces of each length, a histogram no larger
than the sequence length.  Long pieces are planned by linear grouping: groups of
equally many pieces share one rounded-up size, and sequences are filled with
combinations of these few sizes.  The actual pieces then take the places, and
short pieces fill the remaining room by best fit.  The plan says which ranks of
each length go where, so every piece finds its place from its own rank."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import map_arrow, written

#: How byte-level vocabularies split text before merging bytes, if no blanks follow each other.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

#: Several blanks in a row, of the characters that ``\s`` stands for in :data:`SPLIT`.
BLANKS = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,})")


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in the ``tokenizers``
    JSON format.  Its ids rise in merge order, so they are also the merge ranks."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): number for token, number in content["model"]["vocab"].items()
            if token not in special}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings that are one token wherever a text holds them, and their ids."""
    added = json.loads(tokenizer_json)["added_tokens"]
    for token in added:
        if any(token.get(option) for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in added}


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    Texts are first split at the ``added`` tokens, which have their own ids.  Where
    several blanks precede a word, the last one belongs to the word; they are cut there,
    so that the pattern needs no look-ahead, which would make it much slower.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self.encode = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]

    def __call__(self, text: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.split(text)):  # every second part is an added token
            if k % 2:
                ids.append(self.added[part])
            else:
                for cut in self.cuts(part):
                    ids += self.encode(cut)
        return np.array(ids, np.uint32).tobytes()

    @staticmethod
    def cuts(text: str) -> Iterator[str]:
        """``text`` cut before the last of several blanks that a word follows."""
        first, *others = BLANKS.split(text)
        yield first
        for blanks, words in zip(others[::2], others[1::2]):
            if words:
                yield blanks[:-1]
                yield blanks[-1] + words
            else:
                yield blanks


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(byte_vocabulary(tokenizer_json), added_tokens(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Every document's tokens, ``end_id`` last, in pieces of at most ``capacity``:
    ``(id, piece, start, length, ids)``, written once.

    Only longer documents are cut; the first piece takes what is over.  A null or
    empty text is its end token alone.  Repeated rows give repeated pieces.
    """
    added_tokens(tokenizer_json)  # refuses what is not supported before any work
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encoder(text.as_py() or "") + end
                    total = len(tokens) // 4
                    first = total % capacity or capacity
                    cuts = [0, *range(first, total, capacity)]
                    rows += [row] * len(cuts)
                    pieces += range(len(cuts))
                    starts += cuts
                    lengths += np.diff([*cuts, total]).tolist()
                    ids.append(tokens)
                offsets = np.cumsum([0, *lengths], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                    ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids array<int>"
    pieces = written(map_arrow(docs.select(id_column, text_column), run, schema), "token-pieces")
    return pieces.withColumnRenamed("id", id_column)


class Plan:
    """Bins of one capacity, kept as classes of equally filled bins.

    A class is ``(bins, contents)``; an entry ``(length, rank, copies)`` of its
    contents puts ``copies`` pieces of ``length`` in each bin and takes
    ``bins * copies`` consecutive ranks of that length.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, list]]] = defaultdict(list)

    def add(self, bins: int, contents: list) -> None:
        self.by_room[self.capacity - sum(length * copies for length, _, copies in contents)].append((bins, contents))

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length``, each into the fullest bin with room."""
        rank = 0
        rooms = sorted(room for room, classes in self.by_room.items() if room >= length and classes)
        while rank < count:
            left = count - rank
            while rooms and not self.by_room[rooms[0]]:
                rooms.pop(0)
            if rooms:
                bins, contents = self.by_room[rooms[0]].pop()
                copies = min(rooms[0] // length, left)
            else:
                copies = min(self.capacity // length, left)
                bins, contents = left // copies, []
            used = min(bins, left // copies)
            if used < bins:
                self.add(bins - used, [(size, start + used * times, times) for size, start, times in contents])
            self.add(used, [*contents, (length, rank, copies)])
            rank += used * copies

    def places(self) -> np.ndarray:
        """Rows (length, first rank, bins, first sequence, offset), in that order."""
        rows, sequence = [], 0
        for room in sorted(self.by_room):
            for bins, contents in self.by_room[room]:
                offset = 0
                for length, rank, copies in contents:
                    rows.append((length, rank, bins, sequence, offset))
                    offset += length * copies
                sequence += bins
        return np.array(sorted(rows), np.int64).reshape(-1, 5)


def fullest_combination(sizes: list[int], demand: list[int], room: int) -> dict[int, int]:
    """How many of each size fill ``room`` best, as ``{index: number}``."""
    reached = np.full(room + 1, -1)  # index of the size that reached each fill last
    steps = np.zeros(room + 1, np.int64)
    reached[0] = len(sizes)
    for k, size in enumerate(sizes):
        fresh = np.arange(room + 1)
        for times in range(1, min(demand[k], room // size) + 1):
            base = fresh[times * size:] - times * size
            hit = (reached[base] >= 0) & (reached[base] != k) & (reached[times * size:] < 0)
            reached[times * size:][hit] = k
            steps[times * size:][hit] = times
        if reached[room] >= 0:
            break
    fill = int(np.flatnonzero(reached >= 0)[-1])
    chosen = {}
    while fill:
        k = int(reached[fill])
        chosen[k] = int(steps[fill])
        fill -= chosen[k] * sizes[k]
    return chosen


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 512, small: float = 0.25) -> Plan:
    """A packing of ``histogram[length]`` pieces of each length.

    Pieces over ``small * capacity`` are large.  They are sorted and cut into
    ``groups`` groups of equally many, and each group counts as its largest
    length.  Sequences start with the largest size left and take the combination
    of the other sizes that fills them best, as often as the groups allow.
    """
    plan = Plan(capacity)
    if histogram.get(capacity):
        plan.add(histogram[capacity], [(capacity, 0, 1)])
    large = sorted((n for n in histogram if small * capacity < n < capacity), reverse=True)
    total = sum(histogram[n] for n in large)
    sizes, runs = [], []  # of each group: its rounded size, and [length, first rank, count] of its pieces
    quota = -(-total // groups) if total else 0
    free = 0
    for length in large:
        rank, left = 0, histogram[length]
        while left:
            if not free:
                sizes.append(length)
                runs.append([])
                free = quota
            taken = min(free, left)
            runs[-1].append([length, rank, taken])
            rank, left, free = rank + taken, left - taken, free - taken
    demand = [sum(run[2] for run in group) for group in runs]
    for k in range(len(sizes)):
        while demand[k]:
            rest = [demand[j] - (j == k) for j in range(k, len(sizes))]
            chosen = fullest_combination(sizes[k:], rest, capacity - sizes[k])
            pattern = {k + j: times for j, times in chosen.items()}
            pattern[k] = pattern.get(k, 0) + 1
            bins = min(demand[j] // times for j, times in pattern.items())
            for j, times in pattern.items():
                demand[j] -= bins * times
            columns = [_take(runs[j], bins) for j, times in pattern.items() for _ in range(times)]
            _substitute(plan, columns, bins)
    for length in sorted((n for n in histogram if n <= small * capacity and n < capacity), reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def _take(group: list[list[int]], count: int) -> list[tuple[int, int, int]]:
    """Remove the next ``count`` pieces of a group, as runs of equal length."""
    taken = []
    while count:
        length, rank, held = group[0]
        n = min(held, count)
        taken.append((length, rank, n))
        group[0] = [length, rank + n, held - n]
        if n == held:
            group.pop(0)
        count -= n
    return taken


def _substitute(plan: Plan, columns: list[list[tuple[int, int, int]]], bins: int) -> None:
    """Fill ``bins`` bins with one piece of each column, as classes of equal bins."""
    at = [0] * len(columns)
    used = [0] * len(columns)
    while bins:
        n = min(column[i][2] - u for column, i, u in zip(columns, at, used))
        plan.add(n, [(column[i][0], column[i][1] + u, 1) for column, i, u in zip(columns, at, used)])
        bins -= n
        for c, column in enumerate(columns):
            used[c] += n
            if used[c] == column[at[c]][2]:
                at[c], used[c] = at[c] + 1, 0


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (longs) of each row's place.

    Every length is from 1 to ``capacity``.  Offsets in a sequence are gapless from
    0.  All other columns are carried along; an empty table gives an empty result.
    Pieces of equal length are interchangeable.
    """
    spark = pieces.sparkSession

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(length_column).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(ordered)])
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(ordered)) - np.repeat(starts, sizes) + seen[ordered]
            seen[ordered[starts]] += sizes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), part, np.int64)), pa.array(place)],
                                             [*batch.schema.names, "_part", "_place"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    counted = written(map_arrow(pieces, count_up, f"{columns}, _part long, _place long"), "piece-places")
    sizes = counted.groupBy(F.col(length_column).alias("_length"), "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).withColumnRenamed("_part", "_from")
    # At most ``capacity`` rows reach the driver.
    histogram = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("_rows")).collect()}
    places = spark.sparkContext.broadcast(plan_packing(histogram, capacity).places())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, bins, sequence, offset = places.value.T
        keys = (length << 48) + rank
        for batch in batches:
            lengths, ranks = batch.column(length_column).to_numpy(), batch.column("_rank").to_numpy()
            run = np.searchsorted(keys, (lengths << 48) + ranks, "right") - 1
            copy, bin_ = np.divmod(ranks - rank[run], bins[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[run] + bin_), pa.array(offset[run] + copy * lengths)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = counted.join(starts, (counted[length_column] == starts["_length"]) & (counted["_part"] == starts["_from"])).select(
        *pieces.columns, (F.col("_start") + F.col("_place")).alias("_rank"))
    return map_arrow(ranked, assign, f"{columns}, sequence_id long, offset long")
