"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.llm.workspace import Workspace


def _lower(work: Workspace, links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Written first: Spark splits a hot node only in a join of two shuffled tables.
    least = work.keep(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _flatten(work: Workspace, links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = work.keep(links.groupBy("u").agg(F.min("v").alias("m")), "least")
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def _is_flat(links: DataFrame) -> bool:
    ends = links.select(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns u, v).

    The component is its smallest node.  Each pass replaces links by links
    to smaller nodes until every node points at the smallest; a node's
    neighbours are only ever reduced to a minimum, never gathered, so one
    node may have any number of links.  Self-links and repeated links are
    allowed, nulls are not.
    """
    flat = work.keep(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .distinct(), "links")
    while not _is_flat(flat):
        before, flat = flat, work.keep(_flatten(work, work.keep(_lower(work, flat), "lowered")), "links")
        work.forget(before)
    return flat.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        flat.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
