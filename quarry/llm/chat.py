"""Conversations in any known layout as canonical turns, and as templated text.

A record's nested field paths are hashed to a fingerprint of its layout.  The
fingerprint selects a declarative mapping, a SQL expression that gives an array of
``(role, text)`` turns.  Turns are rendered with role marks; the marks' own strings
inside a text are escaped, so the rendered text can be read back exactly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import map_arrow

START, END = "<|im_start|>", "<|im_end|>"
#: Inside texts every mark's opening ``<|`` becomes ``<\|``, and ``<\`` becomes ``<\\``.
ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))

TURNS = "array<struct<role:string,text:string>>"

#: Field paths of the known layouts, and the turns each one holds.  ``{}`` stands
#: for the record.
LAYOUTS = (
    (("messages[].content", "messages[].role"),
     "transform({}.messages, m -> named_struct('role', m.role, 'text', m.content))"),
    (("conversations[].from", "conversations[].value"),
     "transform({}.conversations, m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN "
     "'assistant' ELSE m.`from` END, 'text', m.value))"),
    (("turns[].role", "turns[].text"),
     "transform({}.turns, m -> named_struct('role', m.role, 'text', m.text))"),
    (("prompt", "response"),
     "array(named_struct('role', 'user', 'text', {0}.prompt), named_struct('role', 'assistant', 'text', {0}.response))"),
    (("completion", "prompt"),
     "array(named_struct('role', 'user', 'text', {0}.prompt), named_struct('role', 'assistant', 'text', {0}.completion))"),
    (("instruction", "output"),
     "array(named_struct('role', 'user', 'text', {0}.instruction), named_struct('role', 'assistant', 'text', {0}.output))"),
    (("input", "instruction", "output"),
     "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', {0}.instruction, nullif({0}.input, ''))), "
     "named_struct('role', 'assistant', 'text', {0}.output))"),
    (("instruction", "output", "system"),
     "array(named_struct('role', 'system', 'text', {0}.system), named_struct('role', 'user', 'text', {0}.instruction), "
     "named_struct('role', 'assistant', 'text', {0}.output))"),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, sorted; ``[]`` marks the elements of an array."""
    if isinstance(kind, T.StructType):
        below = [field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name) for f in kind.fields]
        return sorted(path for paths in below for path in paths)
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """The layout's fingerprint: equal for equal sets of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def turns_of(record: str, kind: T.DataType) -> Column:
    """The turns of column ``record``, whose layout is found from its type."""
    paths = field_paths(kind)
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for a record with the fields {', '.join(paths)}")
    return F.expr(mapping.format(f"`{record}`")).cast(TURNS)


def json_fingerprint(record: str) -> Column:
    """The layout fingerprint of every JSON object in column ``record``."""
    paths = (f"flatten(transform(json_object_keys(`{record}`), k -> coalesce("
             f"transform(json_object_keys(get_json_object(`{record}`, concat('$.', k, '[0]'))), f -> concat(k, '[].', f)), "
             "array(k))))")
    return F.sha2(F.concat_ws("\n", F.array_sort(F.expr(paths))).cast("binary"), 256)


def turns_of_json(record: str) -> Column:
    """The turns of JSON records whose layouts differ from row to row.

    A record that is no JSON object, or whose layout is not known, gives null.
    """
    found, out = json_fingerprint(record), F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS:
        parsed = f"from_json(`{record}`, '{_schema(paths)}')"
        out = F.when(found == fingerprint(paths), F.expr(mapping.format(parsed)).cast(TURNS)).otherwise(out)
    return out


def _schema(paths: tuple[str, ...]) -> str:
    """The DDL of a record with string fields at ``paths``."""
    inner: dict[str, list[str]] = {}
    for path in paths:
        top, _, below = path.partition("[].")
        inner.setdefault(top, []).extend([below] if below else [])
    return ", ".join(f"`{top}` " + (f"array<struct<{','.join(f'`{f}`:string' for f in fields)}>>" if fields else "string")
                     for top, fields in inner.items())


def gather_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id, record)`` of a table with one row per turn (``turn``, ``role``, ``text``).

    Turns are in order of ``turn``; rows that share it are ordered by role and text,
    and repeated rows stay.  A conversation becomes one text, so it is one group.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    turns = F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy(id_column).agg(F.struct(turns.alias("turns")).alias("record"))


def escape(text: str) -> str:
    """``text`` without any ``<|``: that becomes ``<\\|``, and ``<\\`` becomes ``<\\\\``."""
    return text.replace("<\\", "<\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return text.replace("<\\|", "<|").replace("<\\\\", "<\\")


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The templated text, and the (start, end) of each assistant text in it.

    A null role or text is empty.  A line feed in a role is written ``<\\n``.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role or "").replace("\n", "<\\n") + "\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read(formatted: str) -> list[tuple[str, str]]:
    """The turns of a templated text."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(role.replace("<\\n", "\n")), unescape(text[:-len(END) - 1])))
    return turns


def format_chats(chats: DataFrame, id_column: str, turns_column: str = "turns") -> DataFrame:
    """``(id, formatted, loss_spans)`` for a column of turns.

    ``loss_spans`` holds the code-point ranges a model learns from: the assistant's
    texts, one range per turn.  Null turns give a null text and no ranges, a
    conversation without turns an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(None, None) if turns is None else render([(t["role"], t["text"]) if t else (None, None) for t in turns])
                    for turns in batch.column(1).to_pylist()]
            spans = [s and [{"start": a, "end": b} for a, b in s] for _, s in made]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in made], pa.string()),
                                              pa.array(spans, kind)], ["id", "formatted", "loss_spans"])

    kind = chats.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>"
    return map_arrow(chats.select(id_column, turns_column), run, schema).withColumnRenamed("id", id_column)


def read_chats(formatted: DataFrame, id_column: str) -> DataFrame:
    """``(id, turns, learned, formatted_chars)`` read back from templated texts:
    the turns, and the unescaped text under each loss range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            turns = [[{"role": r, "text": t} for r, t in read(text)] for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in spans or []]
                       for text, spans in zip(texts, batch.column(2).to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind), pa.array(learned, pa.list_(pa.string())),
                                              pa.array(map(len, texts), pa.int64())],
                                             ["id", "turns", "learned", "formatted_chars"])

    kind = formatted.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, turns {TURNS}, learned array<string>, formatted_chars long"
    return map_arrow(formatted.select(id_column, "formatted", "loss_spans"), run, schema).withColumnRenamed("id", id_column)
