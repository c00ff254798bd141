"""Fixtures that measure shuffles and task memory, with auto-broadcast off to mimic large tables."""

import json
from contextlib import contextmanager
from dataclasses import dataclass

import pytest


@dataclass
class Work:
    shuffled_rows: int = 0
    task_megabytes: float = 0


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Return a context manager that yields a `Work`, populated from the event log on exit."""

    @contextmanager
    def capture_metrics():
        jvm, context = spark._jvm, spark._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        metrics = Work()
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        records_written = [
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        ]
        metrics.shuffled_rows = sum(records_written)
        metrics.task_megabytes = (
            max(task["Peak Execution Memory"] for task in tasks) / 1e6
        )

    return capture_metrics
