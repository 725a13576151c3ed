"""Session settings the jobs are designed for.

``recommended_conf`` lists the settings that matter for correctness (UTC
session time zone, dynamic partition overwrite) and for scale (fair scheduling of tables written at the same time, adaptive
execution with skew-join splitting and partition coalescing, scan and shuffle
partition sizes). Apply them with ``SparkSession.builder.config(map=...)`` or in
the cluster's defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, max_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster run.

    ``shuffle_partitions`` is the starting number of shuffle partitions;
    adaptive execution coalesces small ones and splits skewed ones at run time,
    so it should be sized for the largest shuffle (for example the statement
    entries of all days) at roughly 128-256 MB per partition.
    """
    mb = f"{max_partition_mb}m"
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.scheduler.mode": "FAIR",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": mb,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": mb,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": mb,
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "loanmart") -> SparkSession:
    """A local session with the recommended settings, sized for ``cores`` threads."""
    conf = recommended_conf(shuffle_partitions or cores * 2, 64)
    conf.update({"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"})
    return SparkSession.builder.master(f"local[{cores}]").appName(app).config(map=conf).getOrCreate()
