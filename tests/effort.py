"""Measure how many rows Spark reads and shuffles, using a temporary event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    largest_shuffle_rows: int = 0


@contextmanager
def measured(spark):
    """Yield ``ExecutionMetrics`` for all tasks run in the block, populated when it exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    shuffled_by_stage = Counter()
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            shuffled_by_stage[event["Stage ID"]] += task_metrics[
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]
    metrics.rows_shuffled = shuffled_by_stage.total()
    metrics.largest_shuffle_rows = max(shuffled_by_stage.values(), default=0)
