"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default cache holds, and streams reuse them per batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Local mode runs on small datasets, where per-task overhead dominates.
_LOCAL_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Defaults applied only when the cluster configuration does not set them.
_CLUSTER_CONFIG = {
    # This also controls the output file size in a table's date partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # The monitors accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    local_config = _LOCAL_CONFIG if master and is_local(master) else {}
    builder = SparkSession.builder.appName("tallyhouse")
    builder = builder.config(map={**_COMMON_CONFIG, **local_config, **(config or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not is_local(spark.sparkContext.master):
        for key, value in _CLUSTER_CONFIG.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(master: str) -> bool:
    """Return whether the master URL specifies local mode."""
    return master.startswith("local")
