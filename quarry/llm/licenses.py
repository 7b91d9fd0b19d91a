"""Licence notices in texts by diagonal voting.

Every run of a few consecutive words votes for the diagonals (place in the text
minus place in the template) on which a template holds the same run.  A diagonal
with enough votes is a copy of the template; neighbouring diagonals belong to one
copy with a few words added or left out.  The words of every copy found by hashes are
compared before it is reported."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import gram_hashes, hash_memo, map_arrow, word_hashes, words_of, written

#: Words per voting run; a template has at least as many words.
GRAM = 3


class Template(NamedTuple):
    """A wording to look for.  ``coverage`` is the least share of its word runs a
    copy must hold; with 1.0 the words must stand consecutively and unchanged."""

    name: str
    label: str
    text: str
    coverage: float = 0.8


#: Short statements that name a licence.
STATEMENTS = (
    Template("mit statement", "mit", "under the MIT license", 1.0),
    Template("apache statement", "apache-2", "Apache License, Version 2", 1.0),
    Template("cc by-nc statement", "cc-by-nc", "CC BY-NC", 1.0),
)

#: Further statements, and opening sentences of common licence texts.
NOTICES = (
    Template("gpl statement", "gpl-3", "GNU General Public License, version 3", 1.0),
    Template("mit grant", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("apache notice", "apache-2", "you may not use this file except in compliance with the License. "
             "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    Template("bsd conditions", "bsd", "Redistribution and use in source and binary forms, with or without modification, "
             "are permitted provided that the following conditions are met"),
    Template("gpl notice", "gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl notice", "mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def template_grams(df: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``(gram, template, label, runs, need, slack, at)``: each word run of each
    template, and one row under the empty run that every text holds once."""
    rows = [(0, None, None, 0, 0.0, 0, 0)]
    for t in templates:
        words = words_of(t.text)
        if len(words) < GRAM:
            raise ValueError(f"template {t.name!r} has fewer than {GRAM} words")
        grams = gram_hashes(word_hashes(words, hash_memo()), GRAM).tolist()
        slack = 0 if t.coverage == 1 else len(words) // 10
        rows += [(g, t.name, t.label, len(grams), t.coverage, slack, at) for at, g in enumerate(grams)]
    return df.sparkSession.createDataFrame(
        rows, "gram long, template string, label string, runs int, need double, slack int, at int")


def text_grams(texts: DataFrame) -> DataFrame:
    """``(id, key, n_words, grams)`` of ``texts(id, key, text)``: the hash of every word
    run, and 0 at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = hash_memo()
        for batch in batches:
            counts, grams = [], []
            for text in batch["text"]:
                words = words_of(text.as_py() or "")
                counts.append(len(words))
                grams.append(np.append(gram_hashes(word_hashes(words, memo), GRAM), 0))
            ends = np.cumsum([0] + [len(g) for g in grams], dtype=np.int32)
            values = np.concatenate(grams) if grams else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, values)],
                ["id", "key", "n_words", "grams"])

    return map_arrow(texts, run, f"id {texts.schema['id'].dataType.simpleString()}, key long, n_words long, grams array<long>")


def holds(words: list[bytes], template: Template) -> bool:
    """Whether ``words`` are a copy of the template, judged by the words themselves."""
    wanted = words_of(template.text)
    if template.coverage == 1:
        return words == wanted
    runs = lambda w: [tuple(w[k:k + GRAM]) for k in range(len(w) - GRAM + 1)]
    given, needed = set(runs(words)), runs(wanted)
    return sum(run in given for run in needed) >= template.coverage * len(needed)


def compare_words(found: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``found(id, key, n_words, matches, text)`` without the text and without matches
    whose words differ from the template's."""
    known = {t.name: t for t in templates}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for text, matches in zip(batch["text"], batch["matches"]):
                words = words_of(text.as_py() or "")
                same.append([holds(words[m["first_word"]:m["last_word"] + 1], known[m["template"]]) for m in matches.as_py()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(same, pa.list_(pa.bool_()))], [*batch.schema.names[:4], "same"])

    columns = found.select("id", "key", "n_words", "matches", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema.fields[:4])
    return map_arrow(columns, run, f"{kinds}, same array<boolean>").select(
        "id", "key", "n_words", F.filter("matches", lambda m, k: F.get("same", k)).alias("matches"))


def find_templates(docs: DataFrame, templates: tuple[Template, ...] = STATEMENTS + NOTICES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per id with ``n_words`` and ``matches``, an array of ``(first_word,
    last_word, template, label, coverage)`` in that order.

    Words count from 0; a null text has none.  Copies may overlap, and all are
    reported.  Rows that share an id are searched one by one and then count as one
    document, whose matches are the union and whose ``n_words`` is the largest; without
    an id, every different text gives a row.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    votes = (text_grams(texts)
             .select("id", "key", "n_words", F.posexplode("grams").alias("place", "gram"))
             # The templates are an argument of this function, a list in memory already.
             .join(F.broadcast(template_grams(docs, templates)), "gram")
             .select("id", "key", "n_words", "template", "label", "runs", "need", "slack", "at",
                     (F.col("place") - F.col("at")).alias("diagonal"))
             .repartition("key"))
    along = Window.partitionBy("key", "template").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    copies = (votes.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("copy", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("key", "template", "copy")
              .agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("runs").alias("runs"),
                   F.first("need").alias("need"), F.size(F.collect_set("at")).alias("held"),
                   F.min(F.col("diagonal") + F.col("at")).alias("first_word"),
                   (F.max(F.col("diagonal") + F.col("at")) + F.lit(GRAM - 1)).alias("last_word")))
    coverage = F.col("held") / F.col("runs")
    match = F.when(F.col("template").isNotNull() & (coverage >= F.col("need")),
                   F.struct(F.col("first_word").cast("long").alias("first_word"),
                            F.col("last_word").cast("long").alias("last_word"), "template", "label",
                            coverage.alias("coverage")))
    voted = written(copies.groupBy("key").agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"),
                                              F.collect_list(match).alias("matches")).select("id", "key", "n_words", "matches"), "notices")
    compared = compare_words(voted.where("size(matches) > 0").join(texts.select("key", "text"), "key"), templates)
    rows = voted.where("size(matches) = 0").unionByName(compared)
    return (rows.groupBy("id", F.when(F.col("id").isNull(), F.col("key")).alias("apart"))
            .agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches"))
            .drop("apart").withColumnRenamed("id", id_column))
