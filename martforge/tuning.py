"""Session settings sized for the input, for running the jobs on a cluster.

Shuffle partitions are sized so that each holds about ``target_partition_bytes``
of shuffled data; AQE then coalesces small ones and splits skewed ones (a hot
customer or product), and file splits are sized to the same target.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes under a folder, as the cluster's file system reports them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


MAX_SHUFFLE_PARTITIONS = 100_000
MAX_INPUT_SPLITS = 100_000


def scale_settings(total_input_bytes: int, target_partition_bytes: int = 256 * MB,
                   expansion: float = 2.0) -> dict[str, str]:
    """Settings for an input of ``total_input_bytes`` (compressed Parquet).

    ``expansion`` is how much larger the data is once decoded and shuffled.
    Map tasks and reduce partitions are both capped, because shuffle
    bookkeeping grows with their product; beyond the caps partitions grow
    instead of multiplying.
    """
    shuffled = total_input_bytes * expansion
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(8, math.ceil(shuffled / target_partition_bytes)))
    advisory = max(target_partition_bytes, math.ceil(shuffled / partitions))
    split = max(target_partition_bytes, math.ceil(total_input_bytes / MAX_INPUT_SPLITS))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(advisory),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, folder: str, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Size the session for the raw tables under ``folder``; returns what was set."""
    settings = scale_settings(input_bytes(spark, folder), target_partition_bytes)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
