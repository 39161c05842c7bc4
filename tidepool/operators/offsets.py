"""Consumer offset bookkeeping: latest commits, resume points, lag and
rewinds.  Commits are few (one per checkpoint and partition), but every
step is an aggregation or a look-back that also holds for large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.operators.ordered import offset_bucket, with_previous

GROUP_KEY = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the commit with the greatest
    checkpoint_id, then committed_at, then offset."""
    best = F.max(F.struct("checkpoint_id", "committed_at", "offset")).alias("c")
    return (commits.groupBy(*GROUP_KEY).agg(best)
            .select(*GROUP_KEY, "c.offset", "c.checkpoint_id", "c.committed_at"))


def resume_offsets(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``partition, resume_offset`` of one group on one topic."""
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return latest_commits(mine).select("partition", F.col("offset").alias("resume_offset"))


def from_resume(records: DataFrame, resume: DataFrame, before: bool = False) -> DataFrame:
    """Records at or after (``before=False``) or strictly before their
    partition's resume offset.  Partitions without a resume offset give
    nothing: a restart there starts at the latest offset.

    The resume table has one row per partition, so the join broadcasts it
    when adaptive execution sees it is small.
    """
    joined = records.join(resume, "partition")
    cond = F.col("offset") < F.col("resume_offset") if before else F.col("offset") >= F.col("resume_offset")
    return joined.where(cond).drop("resume_offset")


def consumer_lag(latest: DataFrame, records: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Lag of each latest commit behind its partition's log end.

    ``records`` holds one row per record (``topic, partition, offset``).
    They are counted per bucket of offsets first.  A group then adds up the
    buckets above its commit, and only records of the bucket that holds the
    commit are compared with it one by one.
    """
    key = ["topic", "partition"]
    c = latest.select(*GROUP_KEY, F.col("offset").alias("committed_offset"), offset_bucket("offset", width).alias("own"))
    placed = records.select(*key, "offset", offset_bucket("offset", width).alias("bucket"))
    buckets = placed.groupBy(*key, "bucket").agg(F.max("offset").alias("last"), F.count("*").alias("n"))
    above = buckets.join(c, key).groupBy(*GROUP_KEY).agg(
        (F.max("last") + 1).alias("end"), F.sum(F.when(F.col("bucket") > F.col("own"), F.col("n")).otherwise(0)).alias("above"))
    near = placed.join(c.withColumnRenamed("own", "bucket"), [*key, "bucket"]).where("offset >= committed_offset") \
        .groupBy(*GROUP_KEY).agg(F.count("*").alias("near"))
    per = above.join(near, GROUP_KEY, "left").withColumn("pending", F.col("above") + F.coalesce("near", F.lit(0)))
    out = c.join(per, GROUP_KEY, "left")
    log_end = F.coalesce(F.col("end"), F.col("committed_offset"))
    return out.select(*GROUP_KEY, "committed_offset", log_end.alias("log_end_offset"),
                      (log_end - F.col("committed_offset")).alias("lag"),
                      F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending_records"))


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Checkpoints whose offset is below the previous checkpoint's."""
    per_ckpt = (commits.groupBy(*GROUP_KEY, "checkpoint_id")
                .agg(F.max(F.struct("committed_at", "offset")).alias("c"))
                .select(*GROUP_KEY, "checkpoint_id", "c.offset"))
    ordered = with_previous(per_ckpt, GROUP_KEY, ["checkpoint_id"], ["offset"],
                            offset_bucket("checkpoint_id"))
    return (ordered.where(F.col("offset") < F.col("prev_offset"))
            .select(*GROUP_KEY, "checkpoint_id", "offset", F.col("prev_offset").alias("previous_offset")))
