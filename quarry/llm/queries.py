"""Jobs over a folder of Parquet tables: each applies one corpus operator to its
whole table and returns a compact, checkable form of the result."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import chat, decontaminate, lexical, licenses, packing, pii, quality, repair, repeats, sharding, simhash, topk, warc
from quarry.llm.common import map_arrow, written
from quarry.session import read_table


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a reproducible shuffle into eight shards of equal
    row counts, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles, in hex, and the
    smallest document id it reaches over links of at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the short licence statements; ``labels`` adds the longer notices,
    and ``score`` is the best share of a wording that the document holds.
    """
    statements = [t.name for t in licenses.STATEMENTS]
    found = licenses.find_templates(read_table(spark, tables, "documents"))
    base = F.filter("matches", lambda m: m.template.isin(statements))
    named = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.first_word")).alias("first_word"), F.array_max(F.col("base.first_word")).alias("last_word"),
        named(F.col("base")).alias("base_labels"), named(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches.coverage")), F.lit(0.0)).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation, templated and read back: its turns, the text a model
    learns from and the templated length, with digests that show the round trip."""
    gathered = chat.gather_turns(conversations)
    turns = gathered.select("conv_id", chat.turns_of("record", gathered.schema["record"].dataType).alias("turns"))
    back = chat.read_chats(chat.format_chats(turns, "conv_id"), "conv_id")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    digest = lambda parts: F.sha2(F.array_join(parts, "").cast("binary"), 256)
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
                       F.length(F.array_join("learned", "")).cast("long").alias("loss_chars"),
                       digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, tables, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The place of every piece of ``docs`` in sequences of 2,048 tokens, with the
    CRC-32 of its token ids.  The tokenizer file lies in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = packing.token_pieces(docs, tokenizer, capacity=2048)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            crc = [zlib.crc32(ids[k].values.to_numpy()) for k in range(len(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(crc, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])

    digests = map_arrow(pieces, digest, "doc_id long, piece int, start long, length long, ids_crc32 long")
    # Written first: chained, each task would keep two Python workers busy.
    return packing.pack(written(digests, "piece-digests"), capacity=2048)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 rows with the highest integer inner product for every 20th embedding.

    Components count as whole 64ths, rounded down; rows with a missing or
    non-finite component take no part."""
    vectors = read_table(spark, tables, "embeddings")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    terms = F.sequence(F.lit(0).cast("long"), F.size("weights").cast("long") - 1)
    sparse = (vectors.where(F.col("embedding").isNotNull() & whole).select("vec_id", weights.alias("weights"))
              .withColumn("terms", F.when(F.size("weights") > 0, terms).otherwise(F.array().cast("array<long>"))))
    held = F.filter(F.arrays_zip("terms", "weights"), lambda e: e.weights != 0)
    sparse = sparse.select("vec_id", held.alias("held")).select(
        "vec_id", F.col("held.terms").alias("terms"), F.col("held.weights").alias("weights"))
    return topk.top_k(sparse.where(F.col("vec_id") % 20 == 0), sparse, k=20).select("query_id", "rank", "vec_id", "score")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to ZIP-packaged web archives and read back: its payload's
    size and digest, and for a repeated payload the page that holds it."""
    archives = warc.write_archives(read_table(spark, tables, "pages"))
    return warc.read_records(warc.archive_index(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, exact or edited, with the
    alignment score and the word where the passage starts."""
    return decontaminate.find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's personal data as ``kind:start:end`` spans.

    Counts and ``base_sha256`` cover the exact patterns; ``spans`` adds what the
    word-shape model finds."""
    found = pii.find_personal_data(read_table(spark, tables, "documents"))
    exact = F.filter("spans", lambda s: s.exact)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("exact", exact).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(F.col("exact")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability of good quality and of toxic language, and
    whether both scores speak for keeping it."""
    scores = quality.score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scores.withColumn("keep", quality.worth_keeping())


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur
    more than once: bytes and stretches removed, and the digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, tables, "documents"), length=200)
    return kept.select(F.col("id").alias("doc_id"), (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    found = lexical.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """How each conversation of ``rows`` was repaired: its missing turn numbers, faults
    by kind, neighbours whose roles may not follow each other, the edits with their cost
    and a digest of the repaired turns.

    ``conversations`` lists the ids to report, also those without any row."""
    parts = repair.repair_conversations(rows)
    line = lambda t: F.concat(t.role, F.lit(":"), t.text)
    shown = parts.select("conv_id", "part", F.transform("turns", lambda t: F.struct(t.turn.alias("turn"), F.left(t.role, F.lit(1)).alias("own"), t.fault.alias("fault"))).alias("turns"),
                         "audit", "cost", F.when(F.size("repaired") > 0, F.array_join(F.transform("repaired", line), "\n")).alias("text"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = parts.schema["conv_id"].dataType.simpleString()
    found = map_arrow(shown.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _conversation_totals,
                      f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    ids = conversations.select("conv_id").distinct()
    return ids.join(found, ids.conv_id.eqNullSafe(found.conv_id), "left").select(
        ids.conv_id, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))


def _conversation_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its parts in order; only one part is held at a time."""

    def row():
        known = numbers["first"] is not None
        gaps = numbers["last"] - numbers["first"] + 1 - numbers["different"] if known else 0
        return {"conv_id": now, "gaps": gaps, **{k: faults[k] for k in repair.FAULTS[1:]}, "illegal": faults["illegal"], "cost": faults["cost"],
                "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    started = False
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if not started or part["conv_id"] != now:
                if started:
                    done.append(row())
                started, now, own, audit, digest, lines = True, part["conv_id"], None, [], hashlib.sha256(), 0
                numbers = {"first": None, "last": None, "different": 0}
                faults = dict.fromkeys([*repair.FAULTS, "illegal", "cost"], 0)
            for turn in part["turns"]:
                faults[repair.FAULTS[turn["fault"]]] += 1
                faults["illegal"] += own is not None and own + turn["own"] not in ("su", "ua", "au")
                own = turn["own"]
                if turn["turn"] is not None and turn["turn"] != numbers["last"]:
                    numbers = {"first": turn["turn"] if numbers["first"] is None else numbers["first"], "last": turn["turn"],
                               "different": numbers["different"] + 1}
            audit.append(part["audit"])
            faults["cost"] += part["cost"]
            if part["text"] is not None:
                digest.update(("\n" * (lines > 0) + part["text"]).encode("utf-8", "surrogatepass"))
                lines += 1
        if done:
            yield _rows_like(done, batch.schema.field("conv_id").type)
    if started:
        yield _rows_like([row()], batch.schema.field("conv_id").type)


def _rows_like(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    names = list(rows[0])
    types = [id_type] + [pa.int64()] * (len(names) - 3) + [pa.string()] * 2
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))
