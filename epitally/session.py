"""Default Spark configuration for these workloads. User-provided values always take precedence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

WORKLOAD_DEFAULTS = {
    # Feed pages compress about 25x and each record explodes into many cells, so even small input
    # or shuffle partitions are expensive. These settings only lower the minimum partition size.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A page can reach 1 MB, so the default batch size of 4096 would exceed a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Avoid a sort when writing tables partitioned by feed.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    # Stored series are sorted within their buckets, so joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A few years of daily sketches fit in memory; the default of 128 would force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Loading ICU case mappings takes seconds per executor; the JVM's mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several hundred classes, and many of its tables share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the jobs' session; the master and resources come from ``spark-submit``.

    Each entry in ``WORKLOAD_DEFAULTS`` is applied unless it is already set. Nothing else in the
    library changes a session's SQL configuration.
    """
    builder = SparkSession.builder.appName("epitally")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in WORKLOAD_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
