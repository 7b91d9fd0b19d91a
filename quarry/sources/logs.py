"""Typed tables from raw crawler log lines and repository catalog CSV lines.

Both inputs arrive as text lines.  Parsing is expressed with built-in column
functions (regular expressions, ``split``, ``try_cast``) so the whole ingest
runs inside whole-stage code generation with no Python on the executors.

A parse writes one table with a ``status`` column: accepted rows carry the
typed columns, rejected rows carry the raw line and a reason.  One scan and
one regular-expression pass feed both the typed table and the quarantine;
readers select either side with a filter that Parquet evaluates in the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import with_computed

# Crawler log grammar: LEVEL, TIMESTAMP+00:00, ghtorrent-ID -- STAGE?rb: MESSAGE
# The four leading fields are runs without white space, the character before
# "rb: " is any one character and the message is the rest of the line.
LOG_LINE_PATTERN = r"(?s)^(\S+), (\S+)\+00:00, ghtorrent-(\S+) -- (\S+).rb: (.*)\z"
# The written wall-clock stamp must have exactly this shape.
LOG_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Catalog stamps: "yyyy-MM-dd HH:mm:ss".
CATALOG_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Decimal integers, optionally signed.
INT_SHAPE = r"^[+-]?[0-9]+\z"

LOG_COLUMNS = ["line_id", "level", "ts", "client_id", "stage", "message"]
CATALOG_FIELDS = [
    "id", "url", "owner_id", "name", "language",
    "created_at", "forked_from", "deleted", "updated_at",
]
CATALOG_COLUMNS = ["source_file", "line_no"] + CATALOG_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"

# Layout of the written tables, given explicitly so an empty table reads back.
LOG_TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
])
CATALOG_TABLE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("forked_from", T.StringType()),
    T.StructField("deleted", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
])


def strict_int(c: Column) -> Column:
    """A decimal integer within int range, else null."""
    return F.when(c.rlike(INT_SHAPE), c.try_cast("int"))


def strict_timestamp(c: Column, shape: str, t_separator: bool) -> Column:
    """A real calendar date-time of exactly the given shape, else null.

    The value is a ``timestamp_ntz``: the written wall-clock time, never
    shifted by the session time zone.
    """
    text = F.regexp_replace(c, "T", " ") if t_separator else c
    return F.when(c.rlike(shape), text.try_cast("timestamp_ntz"))


def parse_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields, a ``status`` and a rejection ``reason``.

    Keeps every input column; accepted rows get ``level, ts, client_id,
    stage, message``.
    """
    raw = F.col(line)
    # One regular-expression pass: a matching line is rewritten to its five
    # fields separated by newlines.  The first four fields cannot contain
    # white space, so splitting into at most five parts recovers them exactly;
    # a line that does not match is returned unchanged.
    joined = F.regexp_replace(raw, LOG_LINE_PATTERN, "$1\n$2\n$3\n$4\n$5")
    parsed = with_computed(lines, _joined=joined)
    parsed = with_computed(parsed, _parts=F.split(F.col("_joined"), "\n", 5))
    matched = F.col(line).isNotNull() & (F.col("_joined") != F.col(line))
    field = {name: F.when(matched, F.try_element_at(F.col("_parts"), F.lit(i + 1)))
             for i, name in enumerate(["level", "ts_text", "id_text", "stage", "message"])}
    parsed = parsed.select("*", *[v.alias(f"_{k}") for k, v in field.items()])
    ts = strict_timestamp(F.col("_ts_text"), LOG_TS_SHAPE, t_separator=True)
    cid = strict_int(F.col("_id_text"))
    reason = (F.when(raw.isNull() | ~matched, F.lit("grammar"))
              .when(ts.isNull(), F.lit("timestamp"))
              .when(cid.isNull(), F.lit("client_id")))
    out = parsed.select(
        *lines.columns,
        F.when(matched, F.col("_level")).alias("level"),
        ts.alias("ts"),
        cid.alias("client_id"),
        F.when(matched, F.col("_stage")).alias("stage"),
        F.when(matched, F.col("_message")).alias("message"),
        reason.alias("reason"),
    )
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))


def log_ingest(crawl_log: DataFrame) -> DataFrame:
    """Typed log rows: one per line that matches the whole log grammar.

    Columns ``line_id, level, ts, client_id, stage, message``.  Text is kept
    exactly (no trimming or case folding); repeated lines give one row each.
    """
    return parse_log_lines(crawl_log).filter(F.col("status") == ACCEPTED).select(*LOG_COLUMNS)


def log_rejects(crawl_log: DataFrame) -> DataFrame:
    """Lines that break the log grammar: ``line_id, source_file, line, reason``."""
    return (parse_log_lines(crawl_log).filter(F.col("status") == REJECTED)
            .select("line_id", "source_file", "line", "reason"))


def write_log_table(crawl_log: DataFrame, path: str) -> None:
    """Parse once and write accepted and rejected lines as one table with a
    ``status`` column."""
    parsed = parse_log_lines(crawl_log)
    accepted = F.col("status") == ACCEPTED
    (parsed.select(
        "line_id",
        F.when(~accepted, F.col("source_file")).alias("source_file"),
        F.when(~accepted, F.col("line")).alias("line"),
        "level", "ts", "client_id", "stage", "message", "reason", "status")
     .write.mode("overwrite").parquet(path))


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a table written by :func:`write_log_table`."""
    return spark.read.schema(LOG_TABLE_SCHEMA).parquet(path).filter(F.col("status") == ACCEPTED).select(*LOG_COLUMNS)


def read_log_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a table written by :func:`write_log_table`."""
    return (spark.read.schema(LOG_TABLE_SCHEMA).parquet(path).filter(F.col("status") == REJECTED)
            .select("line_id", "source_file", "line", "reason"))


def parse_catalog_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the nine typed catalog fields, a ``status`` and a ``reason``.

    The strict rule: exactly nine comma-separated fields, all non-empty,
    integer ids, owner ids and flags, and real ``yyyy-MM-dd HH:mm:ss`` stamps.
    Quotes have no meaning and fields are kept as written.
    """
    fields = F.split(F.col(line), ",", -1)
    parsed = lines.select("*", fields.alias("_f"))
    f = [F.try_element_at(F.col("_f"), F.lit(i + 1)) for i in range(9)]
    shape_ok = (F.size("_f") == 9) & F.forall("_f", lambda x: x != "")
    typed = {
        "id": strict_int(f[0]),
        "url": f[1],
        "owner_id": strict_int(f[2]),
        "name": f[3],
        "language": f[4],
        "created_at": strict_timestamp(f[5], CATALOG_TS_SHAPE, t_separator=False),
        "forked_from": f[6],
        "deleted": strict_int(f[7]),
        "updated_at": strict_timestamp(f[8], CATALOG_TS_SHAPE, t_separator=False),
    }
    checked = ["id", "owner_id", "created_at", "deleted", "updated_at"]
    reason = F.when(F.col(line).isNull() | ~shape_ok, F.lit("fields"))
    for name in checked:
        reason = reason.when(typed[name].isNull(), F.lit(name))
    out = parsed.select(
        *lines.columns,
        *[F.when(shape_ok, typed[k]).alias(k) for k in CATALOG_FIELDS],
        reason.alias("reason"),
    )
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))


def catalog_ingest(repo_catalog: DataFrame) -> DataFrame:
    """Typed catalog rows under the strict nine-field rule.

    Columns ``source_file, line_no`` then the nine catalog fields.  Header
    lines fail the integer id rule and drop out of every file.
    """
    return parse_catalog_lines(repo_catalog).filter(F.col("status") == ACCEPTED).select(*CATALOG_COLUMNS)


def catalog_rejects(repo_catalog: DataFrame) -> DataFrame:
    """Catalog lines that break the strict rule: ``source_file, line_no, line, reason``."""
    return (parse_catalog_lines(repo_catalog).filter(F.col("status") == REJECTED)
            .select("source_file", "line_no", "line", "reason"))


def write_catalog_table(repo_catalog: DataFrame, path: str) -> None:
    """Parse once and write accepted and rejected catalog lines as one table
    with a ``status`` column."""
    parsed = parse_catalog_lines(repo_catalog)
    accepted = F.col("status") == ACCEPTED
    (parsed.select(
        "source_file", "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        *CATALOG_FIELDS, "reason", "status")
     .write.mode("overwrite").parquet(path))


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a table written by :func:`write_catalog_table`."""
    return spark.read.schema(CATALOG_TABLE_SCHEMA).parquet(path).filter(F.col("status") == ACCEPTED).select(*CATALOG_COLUMNS)


def read_catalog_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a table written by :func:`write_catalog_table`."""
    return (spark.read.schema(CATALOG_TABLE_SCHEMA).parquet(path).filter(F.col("status") == REJECTED)
            .select("source_file", "line_no", "line", "reason"))
