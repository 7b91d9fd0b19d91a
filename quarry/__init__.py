"""quarry: crawler-log analytics, frequent-item summaries and gradient-descent
learning expressed as Spark DataFrame jobs.

Every operator takes and returns DataFrames; planning and execution are left
to Spark (Catalyst, adaptive execution, whole-stage code generation).  Python
runs on executors only where the computation is inherently sequential per
group: the counter summaries and the shard trainers.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
