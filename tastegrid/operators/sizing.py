"""Broadcast and partition sizing based on query plan estimates. Does not trigger Spark jobs."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Target stored input size per task for stages that can fan out one row into hundreds.
_BYTES_PER_TASK = 256 * 1024


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def will_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def scanned_bytes(*dfs: DataFrame) -> int:
    """Return the total stored size, in bytes, of the sources scanned by `dfs`."""
    scans = [df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs]
    return sum(
        _plan_size_bytes(leaves.apply(i))
        for leaves in scans
        for i in range(leaves.size())
    )


def tasks_for(*dfs: DataFrame) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs."""
    spark = dfs[0].sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    return min(max_partitions, max(cores, scanned_bytes(*dfs) // _BYTES_PER_TASK))
