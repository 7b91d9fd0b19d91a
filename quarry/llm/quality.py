"""Quality and toxicity scores for documents by co-training.

Two classifiers see different views of a document: the words and style of its
text, and its metadata (language, source, length).  Over a few rounds each labels
the unlabelled documents it is sure of for the other.  Held-out labels then
calibrate both views and weigh them into one score."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Memo, map_arrow, words_of

CAPITALS, DIGITS, MARKS = bytes(range(65, 91)), bytes(range(48, 58)), b"!#$%&*|<>{}=@^~_"
STYLE = 8
#: The largest number of words a text classifier looks for.
WORDS = 128


def word_memo() -> Memo:
    return Memo(xxhash.xxh32_intdigest)


def text_view(text: str, memo: Memo) -> tuple[np.ndarray, list[float]]:
    """The hashes of a text's distinct words, and figures of its style."""
    data, words = text.encode("utf-8", "surrogatepass"), words_of(text)
    size, count, distinct = max(len(data), 1), max(len(words), 1), set(words)
    share = lambda kind: 1 - len(data.translate(None, kind)) / size if data else 0.0
    style = [share(CAPITALS), share(DIGITS), min(share(MARKS) * 10, 1.0), len(distinct) / count, np.log1p(len(words)),
             len(distinct) / count ** 0.7, min(size / count / 10, 3.0), float(not words)]
    return np.fromiter(map(memo.__getitem__, distinct), np.uint32, len(distinct)), style


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], decay)
    ridge[-1] = 1e-6
    for _ in range(12):
        p = sigmoid(x @ weights)
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Sample(NamedTuple):
    """Documents on the driver: distinct word hashes one after another, where each
    document's end, its style, and its metadata as one-hot columns."""

    hashes: np.ndarray
    ends: np.ndarray
    style: np.ndarray
    metadata: np.ndarray


class Scorer(NamedTuple):
    """A fitted target: logit = combine . (text logit, metadata logit, 1)."""

    words: np.ndarray
    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def score(self, sample: Sample) -> np.ndarray:
        text = text_columns(sample, self.words) @ self.text[:-1] + self.text[-1]
        metadata = sample.metadata @ self.metadata[:-1] + self.metadata[-1]
        return sigmoid(np.c_[text, metadata, np.ones(len(text))] @ self.combine)


def text_columns(sample: Sample, words: np.ndarray) -> np.ndarray:
    """Style figures and one column for each of the sorted ``words``."""
    out = np.zeros((len(sample.ends), STYLE + len(words)))
    out[:, :STYLE] = sample.style
    if len(words) and len(sample.hashes):
        at = np.minimum(np.searchsorted(words, sample.hashes), len(words) - 1)
        hit = np.flatnonzero(words[at] == sample.hashes)
        out[np.searchsorted(sample.ends, hit, "right"), STYLE + at[hit]] = 1
    return out


def telling_words(sample: Sample, rows: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the classes, in standard errors."""
    label = np.full(len(sample.ends), -1)
    label[rows] = y
    label = np.repeat(label, np.diff(np.r_[0, sample.ends]))
    words, index = np.unique(sample.hashes[label >= 0], return_inverse=True)
    if not len(words):
        return words
    ones = np.bincount(index, label[label >= 0], len(words))
    both = np.bincount(index, minlength=len(words))
    rate = y.mean()
    z = np.abs(ones - both * rate) / np.sqrt(both * rate * (1 - rate) + 1e-9)
    z[(z < 4) | (both < 4)] = 0
    best = np.argsort(-z, kind="stable")[:WORDS]
    return np.sort(words[best[z[best] > 0]])


def co_train(sample: Sample, labels: np.ndarray, rounds: int = 3, sure: float = 0.97) -> Scorer | None:
    """Fit one 0/1 target; ``labels`` is -1 where the label is unknown.

    Every fifth labelled row is held out to calibrate.  In each round a view adds
    at most a tenth of the unlabelled rows, those it is surest of and at least
    ``sure``, to the other view's training rows.  None if only one class is known.
    """
    known, unknown = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    held = np.zeros(len(known), bool)
    held[::5] = True
    train, tuning = known[~held], known[held]
    if min(len(np.unique(labels[train])), len(np.unique(labels[tuning]))) < 2:
        return None
    words = telling_words(sample, train, labels[train])
    views = [text_columns(sample, words), sample.metadata]
    given = [labels.copy(), labels.copy()]
    for own in given:
        own[tuning] = -1
    for turn in range(rounds + 1):
        fitted = [fit_logistic(x[own >= 0], own[own >= 0]) for x, own in zip(views, given)]
        logits = [x @ w[:-1] + w[-1] for x, w in zip(views, fitted)]
        scale = [fit_logistic(logit[tuning, None], labels[tuning], 0.1) for logit in logits]
        if turn < rounds:
            for view, (logit, (a, b)) in enumerate(zip(logits, scale)):
                free = unknown[given[1 - view][unknown] < 0]
                p = sigmoid(a * logit[free] + b)
                surest = np.argsort(-np.abs(p - 0.5), kind="stable")[:len(unknown) // 10]
                surest = surest[np.maximum(p[surest], 1 - p[surest]) >= sure]
                given[1 - view][free[surest]] = p[surest] > 0.5
    combine = fit_logistic(np.c_[logits[0][tuning], logits[1][tuning]], labels[tuning], 0.1)
    return Scorer(words, fitted[0], fitted[1], combine)


class Metadata:
    """One-hot columns for the frequent values of some columns, and the length."""

    def __init__(self, columns: list[list], least: int = 20):
        self.values = []
        for column in columns:
            seen, counts = np.unique([str(v) for v in column], return_counts=True)
            self.values.append({v: k for k, v in enumerate(seen[counts >= least].tolist())})

    def table(self, columns: list[list], lengths: list) -> np.ndarray:
        parts = []
        for column, values in zip(columns, self.values):
            part = np.zeros((len(column), len(values)))
            for row, value in enumerate(column):
                if (k := values.get(str(value))) is not None:
                    part[row, k] = 1
            parts.append(part)
        size = np.log1p(np.maximum(np.array([n or 0 for n in lengths], float), 0))
        return np.hstack([*parts, np.clip(np.floor(size)[:, None] == np.arange(14), 0, 1)])


def score_documents(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...] = ("quality", "toxic"),
                    id_column: str = "doc_id", text_column: str = "text", metadata: tuple[str, ...] = ("lang", "source"),
                    length_column: str = "n_chars", sample: int = 10_000,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """``(id, carry ..., <target>_score ...)`` for every row of ``docs``: the
    probability of 1, after the id and any other columns asked for.

    ``labels`` has the id and one 0/1 column per target.  The classifiers are
    fitted on at most ``sample`` labelled and ``sample`` unlabelled documents,
    drawn evenly by a hash of the id; every document is scored.  A target with one
    known class, or too few labels to hold some out, scores as the share of ones,
    and null without any label.  Null texts count as empty, null metadata as a
    value of its own, of repeated labels the largest counts, and repeated rows stay.
    """
    drawn = lambda ids: ids.orderBy(F.xxhash64("id"), "id").limit(sample)
    told = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        *(F.max(t).cast("int").alias(t) for t in targets))
    ids = docs.select(F.col(id_column).alias("id")).where("id is not null").distinct()
    picked = drawn(ids.join(told, "id")).unionByName(drawn(ids.join(told, "id", "left_anti")), allowMissingColumns=True)
    inputs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.col(length_column).alias("length"), *(F.col(c).alias(f"m{k}") for k, c in enumerate(metadata)))
    held = [f"m{k}" for k in range(len(metadata))]
    names = [f"c{k}" for k in range(len(carry))]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo()
        for batch in batches:
            views = [text_view(text or "", memo) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array([v[0].view(np.int32) for v in views], pa.list_(pa.int32())),
                 pa.array([v[1] for v in views], pa.list_(pa.float64()))], [*batch.schema.names[2:], "words", "style"])

    # The sample's size is bounded by the limits above.
    chosen = inputs.join(F.broadcast(picked), "id").select("id", "text", "length", *held, *targets)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[2:])
    rows = map_arrow(chosen, look, f"{kinds}, words array<int>, style array<double>").toArrow()
    columns = [rows[c].to_pylist() for c in held]
    encoded = Metadata(columns)
    known = Sample(*_flat(rows["words"]), np.array(rows["style"].to_pylist(), float).reshape(-1, STYLE),
                   encoded.table(columns, rows["length"].to_pylist()))
    scorers = []
    for target in targets:
        label = np.array([-1 if v is None else int(v) for v in rows[target].to_pylist()], int)
        share = float(label[label >= 0].mean()) if (label >= 0).any() else None
        scorers.append((co_train(known, label), share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                views = [text_view(text or "", memo) for text in part.column(1).to_pylist()]
                seen = Sample(np.concatenate([v[0] for v in views]), np.cumsum([len(v[0]) for v in views]),
                              np.array([v[1] for v in views]),
                              encoded.table([part.column(c).to_pylist() for c in held], part.column("length").to_pylist()))
                scores = [pa.array(s.score(seen)) if s else pa.array([share] * len(part), pa.float64()) for s, share in scorers]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(part.column, names), *scores],
                                                 ["id", *names, *(f"{t}_score" for t in targets)])

    whole = docs.select(*(F.col(c).alias(n) for c, n in ((id_column, "id"), (text_column, "text"), (length_column, "length"))),
                        *(F.col(c).alias(n) for c, n in zip((*metadata, *carry), (*held, *names))))
    kinds = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in ((id_column, "id"), *zip(carry, names))]
    scored = map_arrow(whole, score, ", ".join([*kinds, *(f"{t}_score double" for t in targets)]))
    return scored.withColumnsRenamed({"id": id_column} | dict(zip(names, carry)))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column as unsigned numbers, and where each list ends."""
    lists = [c for c in column.chunks if len(c)]
    sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in lists] or [np.empty(0, int)])
    values = np.concatenate([c.flatten().to_numpy() for c in lists] or [np.empty(0, np.int32)])
    return values.astype(np.int32).view(np.uint32), np.cumsum(sizes)


def worth_keeping() -> Column:
    """Whether a scored document is kept: likelier good than bad, and likelier
    harmless than toxic.  A missing score speaks for keeping."""
    return (F.coalesce("quality_score", F.lit(1.0)) >= 0.5) & (F.coalesce("toxic_score", F.lit(0.0)) < 0.5)
