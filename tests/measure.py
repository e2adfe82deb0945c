"""Helpers for inspecting Spark query plans and task I/O metrics."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

# Maps each task metric to its (group, field) in the event log.
_METRICS = {
    "inputRecords": ("Input Metrics", "Records Read"),
    "outputBytes": ("Output Metrics", "Bytes Written"),
    "shuffleWriteBytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}
_TIMEOUT_MILLIS = 120_000


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics summed over all tasks run in the block, populated on exit."""
    totals = Counter()
    with TemporaryDirectory() as tmp_dir:
        log_path = Path(tmp_dir, "events")
        with _capture_event_log(spark, log_path):
            yield totals
        events = map(json.loads, log_path.read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    assert task_metrics
    for name, (group, metric) in _METRICS.items():
        totals[name] = sum(task[group][metric] for task in task_metrics)


@contextmanager
def _capture_event_log(spark: SparkSession, file: Path) -> Iterator[None]:
    """Write Spark's event log to a single uncompressed file for the duration of the block."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(file.parent.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty(_TIMEOUT_MILLIS)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(_TIMEOUT_MILLIS)
        sc.removeSparkListener(listener)
        listener.stop()
