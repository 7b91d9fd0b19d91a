"""Reports on what the crawler writes: patterns of log messages, and stack traces
put back together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import LOG_ROWS_SQL
from quarry.operators.ranking import greatest_before
from quarry.plans.crawler import parsed_logs
from quarry.session import read_table, run_dir, spread
from quarry.sources import logs as src


def fixed_words(logs: DataFrame, one_in: int = 100) -> DataFrame:
    """``stage, fixed``: for every word position, the words that at least one in
    ``one_in`` of the stage's rows have there.

    Positions that fewer rows reach are left out, so ``fixed`` has at most ``one_in``
    times as many positions as the stage's messages have words on average.  A log has
    few stages, so what is known of each goes to all tasks: no task gets a whole stage.
    """
    rows = logs.groupBy("stage").agg(F.count("*").alias("rows"))
    words = (logs.select("stage", F.posexplode(F.split("message", " ", -1)).alias("place", "word"))
             .groupBy("stage", "place", "word").agg(F.count("*").alias("n"))
             .join(F.broadcast(rows), "stage"))
    return (words.groupBy("stage", "place")
            .agg(F.sum("n").alias("reached"), F.first("rows").alias("rows"),
                 F.collect_list(F.when(F.col("n") * one_in >= F.col("rows"), F.col("word"))).alias("words"))
            .filter(F.col("reached") * one_in >= F.col("rows")).groupBy("stage")
            .agg(F.sort_array(F.collect_list(F.struct("place", "words"))).alias("fixed"))
            .select("stage", F.col("fixed.words").alias("fixed")))


def message_patterns(logs: DataFrame, one_in: int = 100) -> DataFrame:
    """``stage, pattern, n, first_ts, last_ts``: messages with every variable word
    replaced by ``*``.  A word is fixed where enough of its stage's rows have it."""
    common = lambda word, place: F.when(F.array_contains(F.get("fixed", place), word), word).otherwise("*")
    return (logs.join(F.broadcast(fixed_words(logs, one_in)), "stage")
            .select("stage", "ts", F.array_join(F.transform(F.split("message", " ", -1), common), " ").alias("pattern"))
            .groupBy("stage", "pattern")
            .agg(F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def error_traces(crawl_log: DataFrame) -> DataFrame:
    """``first_line_id, n_lines, trace`` of every run of lines that start with a tab, and
    the typed fields of the entry right before it.

    Such a run belongs to the last other line of its file.  Only entries that a trace
    follows are parsed; a rejected or missing one leaves its fields null.
    """
    inner = F.col("line").startswith("\t")
    lines = crawl_log.select("source_file", "line_id", F.when(inner, F.col("line")).alias("line"))
    entry = F.when(F.col("line").isNull(), F.col("line_id"))
    traces = (greatest_before(lines, ["source_file"], "line_id", entry, "entry").filter("line is not null")
              .groupBy("source_file", "entry")
              .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("n_lines"),
                   F.sort_array(F.collect_list(F.struct("line_id", "line"))).alias("lines"))
              .select("entry", "first_line_id", "n_lines", F.array_join("lines.line", "\n").alias("trace")))
    followed = crawl_log.join(traces.select(F.col("entry").alias("line_id")), "line_id", "left_semi")
    entries = src.log_ingest(followed).withColumnRenamed("line_id", "entry_line_id")
    return traces.join(entries, F.col("entry") == F.col("entry_line_id"), "left").select(
        "first_line_id", "n_lines", "trace", "entry_line_id", "level", "ts", "client_id", "stage", "message")


def message_patterns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Patterns of fixed and variable words in every stage's messages."""
    path = run_dir(spark, "messages")
    parsed_logs(spark, tables).select("stage", "message", "ts").write.parquet(path)
    return message_patterns(spark.read.schema("stage string, message string, ts timestamp_ntz").parquet(path))


def error_traces_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stack traces with the log entry that each one follows."""
    return error_traces(spread(read_table(spark, tables, "crawl_log")))


MESSAGE_PATTERNS_SQL = LOG_ROWS_SQL + """, words AS (
  SELECT line_id, stage, ts, unnest(string_split(message, ' ')) AS word, generate_subscripts(string_split(message, ' '), 1) AS place
  FROM typed
), marked AS (
  SELECT w.*, 100 * count(*) OVER (PARTITION BY stage, place, word) >= s.n AS fixed
  FROM words w JOIN (SELECT stage, count(*) AS n FROM typed GROUP BY stage) s USING (stage)
), patterns AS (
  SELECT line_id, stage, ts, string_agg(CASE WHEN fixed THEN word ELSE '*' END, ' ' ORDER BY place) AS pattern
  FROM marked GROUP BY ALL
)
SELECT stage, pattern, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM patterns GROUP BY stage, pattern
"""

ERROR_TRACES_SQL = LOG_ROWS_SQL + r""", placed AS (
  SELECT source_file, line_id, line, starts_with(line, chr(9)) AS inner_line,
         max(CASE WHEN NOT starts_with(line, chr(9)) THEN line_id END)
           OVER (PARTITION BY source_file ORDER BY line_id) AS entry
  FROM crawl_log
), traces AS (
  SELECT entry, min(line_id) AS first_line_id, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_id) AS trace
  FROM placed WHERE inner_line GROUP BY source_file, entry
)
SELECT first_line_id, n_lines, trace, t.line_id AS entry_line_id, level, ts, client_id, stage, message
FROM traces LEFT JOIN typed t ON entry = t.line_id
"""
