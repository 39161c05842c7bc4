"""Comparing the members of a bucket without gathering a hot bucket in one
task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.llm.workspace import Workspace, small

#: Members of a bucket that are compared as one block.
BLOCK = 1024


def in_blocks(work: Workspace, members: DataFrame, sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal ``members`` (bucket, id, ...) so that any two of a bucket meet.

    ``sizes`` names the bucket of every member.  A bucket of more than two
    blocks is dealt by hash of the id; every pair of its blocks becomes a
    group of its own.  Adds ``mine`` (the member's block) and ``pair`` (the
    group within the bucket; 0 where the bucket is whole) and sorts each
    partition by bucket and pair.  A pair group i, j holds both blocks; a
    group of a single block has ``pair = i * (blocks + 1)``.
    """
    hot = work.keep(sizes.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 2 * block)
                    .select("bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "hot")
    dealt = members.join(small(hot), "bucket", "left")
    mine = F.coalesce(F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")), F.lit(0)).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda j: F.least("mine", j) * F.col("blocks") + F.greatest("mine", j)))
    dealt = dealt.withColumn("mine", mine).withColumn("pair", F.explode(pairs)).drop("blocks")
    return dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
