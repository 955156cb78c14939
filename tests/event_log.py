"""Helpers for capturing and inspecting the Spark event log in tests."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))


def count_sorts_per_write(events: list[dict], folder_name: str) -> list[int]:
    """Count the Sort nodes in the physical plan of each write whose path contains `folder_name`."""
    plans = (
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    )
    path_pattern = rf"Arguments: file:[^,]*{re.escape(folder_name)}"
    return [
        len(re.findall(r"\) Sort\b", plan))
        for plan in plans
        if re.search(path_pattern, plan)
    ]


def shuffle_bytes_written(events: list[dict]) -> int:
    """Return the total shuffle bytes written by all tasks."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def rows_read(events: list[dict]) -> int:
    """Return the total number of rows read from files by all tasks."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
