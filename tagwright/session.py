"""Session settings for running the jobs on a large cluster.

The jobs need nothing beyond stock Spark; these settings size shuffles and
file splits for inputs in the tens of terabytes and let adaptive execution
re-plan at run time (coalescing small shuffle partitions, splitting skewed
ones, turning small joins into broadcasts).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "tagwright", shuffle_partitions: int = 4000, **extra: str) -> SparkSession.Builder:
    """A session builder with the cluster settings; ``shuffle_partitions`` is the ceiling AQE coalesces from."""
    b = SparkSession.builder.appName(app_name)
    for k, v in {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **extra}.items():
        b = b.config(k, v)
    return b
