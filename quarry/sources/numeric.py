"""Numeric samples from whitespace-separated text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number(field: Column) -> Column:
    value = F.when(field.rlike(DECIMAL_NUMBER), field.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _picked(line: str, x_pos: int, y_pos: int) -> Column:
    """Columns ``enough, x, y``: whether the line has both fields, and their texts.

    They come from a generator, so a line is cut up once, however often they are used
    in later conditions.
    """
    fields = F.split(F.regexp_replace(line, r"^[ \t]+|[ \t]+$", ""), r"[ \t]+", -1)
    return F.inline_outer(F.transform(F.array(fields), lambda f: F.struct(
        ((F.size(f) >= max(x_pos, y_pos) + 1) & (f[0] != "")).alias("enough"),
        F.try_element_at(f, F.lit(x_pos + 1)).alias("x"), F.try_element_at(f, F.lit(y_pos + 1)).alias("y"))))


def parse_numeric_lines(lines: DataFrame, x_pos: int = 1, y_pos: int = 2,
                        line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Add ``x``, ``y`` (fields at zero-based positions) and a ``reason``
    (null when accepted).

    Fields are split on runs of blanks and tabs, ignoring leading and trailing
    ones.  A line needs at least ``max(x_pos, y_pos) + 1`` fields, and both
    picked fields must be finite decimal numbers.
    """
    picked = lines.select(F.col(line_no), F.col(line), _picked(line, x_pos, y_pos))
    enough, x, y = F.col("enough"), _number(F.col("x")), _number(F.col("y"))
    reason = (F.when(F.col(line).isNull() | ~enough, F.lit("fields"))
              .when(x.isNull(), F.lit("x"))
              .when(y.isNull(), F.lit("y")))
    return picked.select(F.col(line_no), F.col(line), F.when(enough, x).alias("x"),
                        F.when(enough, y).alias("y"), reason.alias("reason"))


def numeric_ingest(lines: DataFrame, x_pos: int = 1, y_pos: int = 2) -> DataFrame:
    """``row_id, x, y`` for every line that gives two numbers."""
    return (parse_numeric_lines(lines, x_pos, y_pos).filter(F.col("reason").isNull())
            .select(F.col("line_no").alias("row_id"), "x", "y"))


def numeric_rejects(lines: DataFrame, x_pos: int = 1, y_pos: int = 2) -> DataFrame:
    """``line_no, line, reason`` for every rejected line."""
    return (parse_numeric_lines(lines, x_pos, y_pos).filter(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def rows_without_y(lines: DataFrame, x_pos: int = 1, y_pos: int = 2) -> DataFrame:
    """``row_id, x`` for every line that gives x, but no number as y."""
    picked = lines.select(F.col("line_no").alias("row_id"), _picked("line", x_pos, y_pos))
    x, y = _number(F.col("x")), _number(F.col("y"))
    return picked.filter(x.isNotNull() & y.isNull()).select("row_id", x.alias("x"))


def write_numeric_table(lines: DataFrame, path: str, x_pos: int = 1, y_pos: int = 2) -> None:
    """Parse once; write samples and quarantined lines as one table with a
    ``status`` column."""
    parsed = parse_numeric_lines(lines, x_pos, y_pos)
    ok = F.col("reason").isNull()
    (parsed.select(F.col("line_no").alias("row_id"), F.when(~ok, F.col("line")).alias("line"), "x", "y", "reason",
                   F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"))
     .write.mode("overwrite").parquet(path))


NUMERIC_TABLE_SCHEMA = "row_id bigint, line string, x double, y double, reason string, status string"


def read_numeric_table(spark, path: str) -> DataFrame:
    """Samples ``row_id, x, y`` of a table written by :func:`write_numeric_table`."""
    return (spark.read.schema(NUMERIC_TABLE_SCHEMA).parquet(path)
            .filter(F.col("status") == "accepted").select("row_id", "x", "y"))


# DuckDB statement that parses regression_lines like numeric_ingest.
NUMERIC_INGEST_SQL = r"""
WITH nf AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f,
         regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t
  FROM regression_lines
), nv AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[2] AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[3] AS DOUBLE) END AS y
  FROM nf WHERE t <> '' AND len(f) >= 3
), samples AS (
  SELECT line_no AS row_id, x, y FROM nv
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)
"""

NUMERIC_INGEST_ORACLE_SQL = NUMERIC_INGEST_SQL + "SELECT row_id, x, y FROM samples"
