"""DataFrame size estimates from query plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size Spark uses to plan joins: based on input files, or very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcast_size(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold
