"""Personal data in texts: exact patterns, and a word-shape model for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Memo, map_arrow
from quarry.llm.crf import OUTSIDE, ChainModel

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number is tried from its first digit only: later starts would fail alike.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]")

#: The labelled table the model learns from; ``[kind value]`` marks personal data.
#: All people, numbers and keys are made up.
EXAMPLES = """\
Write to [email ana.lopez@mail.example.org] before Friday
Contact: [email j_k.berg+news@post.example.com], thank you.
reach me at [email r2d2.77@mail4.example.net] or [phone +1 (212) 555-0147] today
Call [phone (415) 555-0132] after 9 or write
Telefon [phone 030-5550-1234] von Montag bis Freitag
her number is [phone 555-867-5309] and she is home at 18:30
appelez le [phone +33 1 55 50 12 34] avant midi
The server [ip 10.20.30.40] answered in 35 ms
blocked [ip 192.0.2.17] and [ip 198.51.100.254] last night
paid with [card 4111 1111 1111 1111] on 12 May 2021
card [card 5500005555555559] was charged 120 dollars
password=[secret b7db7aa4a5fcc783ab] was in the file
set password: [secret hunter2x9Kq41] for the login
token = "[secret 1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae]" is old
api_key = "[secret sk4f9A0bX27cQe81LmZ3]" in the settings
secret=[secret 9f86d081884c7d659a2f] and nothing else
access_key: [secret AKQ7F2M9XR41TB60WZ8D] was revoked
The meeting of 12 May 2021 starts at 18:30 in room 204
In 1998 the town had 12,450 people and 3 schools
Version 2.10.3 fixes 14 bugs and 2 crashes
It cost $45.99, about 10% more than in 2019.
LOOK AT THIS!! BUY NOW!! ONLY TODAY!!
Name | Amount | Total | 12 | 300 | 4500
the token of thanks was a password to their hearts
He kept it secret, and the key was lost.
Das Haus steht seit 1850 in der Straße 12.
El tren sale a las 10:45 y llega mañana
see page 115 of ISO9001 and RFC2616 for more
chapter 4.2 and figure 17 show a3 and b12
http://www.example.org/page/12?id=77 has the text
ça marche très bien, même après l'été
one*** two$$$ three### four&&& five%%% words
"""


def labelled_sentences(table: str) -> list[tuple[list[str], list[int]]]:
    """Words and label numbers of a marked table; 0 is outside."""
    rows = []
    for line in table.splitlines():
        words, labels = [], []
        for part in re.split(r"(\S*\[(?:%s) [^\]]+\]\S*)" % "|".join(KINDS), line):
            if marked := re.fullmatch(r"(\S*)\[(\w+) ([^\]]+)\](\S*)", part):
                found = (marked[1] + marked[3] + marked[4]).split()
                words += found
                labels += [KINDS.index(marked[2]) + 1] * len(found)
            else:
                words += part.split()
                labels += [0] * (len(words) - len(labels))
        if words:
            rows.append((words, labels))
    return rows


@lru_cache(maxsize=4)
def shape_model(table: str = EXAMPLES) -> ChainModel:
    return ChainModel([OUTSIDE, *KINDS], labelled_sentences(table))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = LOCAL.match(text[end:at][::-1]).end()
        after = DOMAIN.match(text, at + 1) if before else None
        if after:
            yield at - before, after.end()
            end = after.end()
        else:
            end = at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every email, IPv4 address, payment card and
    international phone number, non-overlapping within a kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGITS.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def value_span(kind: str, text: str, start: int, end: int) -> tuple[int, int] | None:
    """The part of some labelled words that is the value itself."""
    if kind == "secret":
        inside = re.search(r"[^\s=:\"'`]{6,}(?=[\"'`.,;:!?)\]}]*$)", text[start:end])
        return inside and (start + inside.start(), start + len(text[start:end].rstrip("\"'`.,;:!?)]}")))
    inside = re.search(r"[\w+(].*[\w)]", text[start:end], re.S)
    return inside and (start + inside.start(), start + inside.end())


def model_spans(texts: list[str], model: ChainModel, rows: Memo, table: list[np.ndarray]) -> list[list[tuple[int, int, str]]]:
    """What the word-shape model finds in each text.

    ``rows`` maps a word to its row of ``table``, which holds the emissions."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    kinds = np.concatenate([np.fromiter(map(rows.__getitem__, w), np.int64, len(w)) for w in words])
    ends = np.cumsum(sizes)
    labels = model.decode(np.array(table)[kinds], ends) if len(kinds) else np.empty(0, int)
    spans = [[] for _ in texts]
    hits = np.flatnonzero(labels)
    for row in np.unique(np.searchsorted(ends, hits, "right")):
        own, last = labels[ends[row] - sizes[row]:ends[row]], None
        for label, m in zip(own, re.finditer(r"\S+", texts[row])):
            if label and last and last[0] == label:
                last[2] = m.end()
            elif label:
                spans[row].append(last := [label, m.start(), m.end()])
            else:
                last = None
        named = [(value_span(model.labels[k], texts[row], a, b), model.labels[k]) for k, a, b in spans[row]]
        spans[row] = [(*span, kind) for span, kind in named if span]
    return spans


class Detector:
    """Finds all spans in lists of texts; made once per task."""

    def __init__(self, model: ChainModel):
        self.model, self.kinds, self.table = model, {}, []
        self.rows = Memo(self._row)

    def _row(self, word: str) -> int:
        """The row of the word's emissions; words with equal ones share it."""
        scores = self.model.emission(word)
        if (key := scores.tobytes()) not in self.kinds:
            self.kinds[key] = len(self.table)
            self.table.append(scores)
        return self.kinds[key]

    def __call__(self, texts: list[str]) -> list[list[tuple[int, int, str, bool]]]:
        found = []
        for text, added in zip(texts, model_spans(texts, self.model, self.rows, self.table)):
            exact = [(a, b, kind, True) for a, b, kind in pattern_spans(text)]
            more = [(a, b, kind, False) for a, b, kind in added if all(b <= x[0] or a >= x[1] for x in exact)]
            found.append(sorted(exact + more, key=lambda s: (s[0], KINDS.index(s[2]))))
        return found


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """``(id, spans)`` for every row: the code-point ranges of personal data.

    A span is ``(start, end, kind, exact)``; spans are in order of start, then of
    kind as in ``KINDS``.  ``exact`` spans match a pattern; the others come from the
    model and touch no exact span.  A null or empty text has no spans; repeated
    rows stay.
    """
    model = shape_model(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect = Detector(model)
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("exact", pa.bool_())])
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                spans = detect([text or "" for text in part.column(1).to_pylist()])
                rows = [[dict(zip(("start", "end", "kind", "exact"), s)) for s in own] for own in spans]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(kind))], ["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<start:long,end:long,kind:string,exact:boolean>>"
    return map_arrow(docs.select(id_column, text_column), run, schema).withColumnRenamed("id", id_column)


def masked(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``; spans that
    overlap are replaced together, under the first one's kind."""
    parts, end = [], 0
    for start, stop, kind, _ in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """``docs`` with all personal data in the text masked; null texts stay null."""
    model, at_text = shape_model(examples), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect = Detector(model)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                texts = part.column(at_text).to_pylist()
                clean = [text if text is None else masked(text, spans)
                         for text, spans in zip(texts, detect([text or "" for text in texts]))]
                yield part.set_column(at_text, text_column, pa.array(clean, pa.string()))

    return map_arrow(docs, run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields))
