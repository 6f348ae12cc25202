"""Session settings for running the jobs at volume.

``scale_settings`` derives the SQL settings that matter for these jobs from
the input size: enough shuffle partitions that each holds about
``target_partition_bytes`` (adaptive execution then merges small ones and
splits skewed ones at run time), scan splits of the same size, and the
RocksDB state store for the stateful streams so their state spills to disk
instead of living on the JVM heap. ``apply_settings`` sets them on a session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 * MB, minimum: int = 200) -> int:
    """Shuffle partitions so that a full shuffle of the input gives ~target-sized partitions."""
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """SQL settings for an input of ``input_bytes`` on disk."""
    part = f"{target_partition_bytes // MB}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": part,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, target_partition_bytes)),
        "spark.sql.files.maxPartitionBytes": part,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each setting on the session (all are runtime SQL settings).

    A stateful stream keeps the shuffle partition count and state store of
    its first start, so apply these before a stream's first run.
    """
    for key, value in settings.items():
        spark.conf.set(key, value)
