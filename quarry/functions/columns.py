"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **exprs: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row.

    The optimizer inlines a derived column into every expression that uses it,
    and copies inside conditional branches are evaluated separately; an
    expensive column (a regular-expression rewrite, a split of a long
    message) used many times downstream would run many times per row.
    Producing the columns from a one-element generator makes later
    expressions read them as plain columns.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
