"""Families of rows that name one parent each, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir


def family_roots(links: DataFrame) -> DataFrame:
    """``id, root_id`` for every row of ``links(id, parent)``, which holds an id once.

    The root is the ancestor without a parent, known or not; ids that lead into a circle
    of parents get the circle's smallest id.  Every round doubles how far an id looks
    ahead, so a chain of n steps takes log n joins.  Ids that have arrived take no
    further part, and each round is written to the shared folder.
    """
    spark, base = links.sparkSession, run_dir(links.sparkSession, "families")
    schema = "id int, place int, least int, open boolean"

    def kept(step: DataFrame, name: str) -> DataFrame:
        step.write.parquet(f"{base}/{name}")
        return spark.read.schema(schema).parquet(f"{base}/{name}")

    # place: the id reached so far; least: the smallest id passed on the way there.
    start = kept(links.select("id", F.coalesce("parent", "id").alias("place"), F.col("id").alias("least"),
                              F.col("parent").isNotNull().alias("open")), "step-0")
    arrived, moving, steps, before = start.filter("not open"), start.filter("open"), 1, None
    # Each round brings some id of every open chain home.  If none came, only circles and
    # the ways into them are left, and they have no more ids than are still moving.
    while (left := moving.count()) and not (left == before and steps >= left):
        known = moving.unionByName(arrived).select(F.col("id").alias("place"), F.col("place").alias("next"),
                                                   F.col("least").alias("next_least"), F.col("open").alias("next_open"))
        step = kept(moving.join(known, "place", "left").select(
            "id", F.coalesce("next", "place").alias("place"), F.least("least", "next_least").alias("least"),
            F.coalesce("next_open", F.lit(False)).alias("open")), f"step-{steps}")
        arrived, moving, steps = arrived.unionByName(step.filter("not open")), step.filter("open"), steps * 2
        before = left
    circles = moving.select(F.col("id").alias("place"), F.col("least").alias("root_id"))
    return arrived.select("id", F.col("place").alias("root_id")).unionByName(moving.join(circles, "place").select("id", "root_id"))
