"""Choose task counts for stages that Spark cannot size from their input bytes."""

import math

from pyspark.sql import DataFrame, SparkSession

# Part file numbers are padded to five digits, so beyond this count file name order no longer matches partition order.
MAX_TASKS = 100_000


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use for a shuffle of unknown size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(
    spark: SparkSession, total_work: float, min_task_work: int, max_task_work: int
) -> int:
    """Return one task per core, adjusted to keep the work per task between ``min_task_work`` and ``max_task_work``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / min_task_work)
    )
    return min(max(parallelism, math.ceil(total_work / max_task_work), 1), MAX_TASKS)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan only if it would leave most cores idle. Use before expensive per-row work."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )
