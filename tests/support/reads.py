"""Count the rows that Spark reads from files."""

import json
from pathlib import Path
from tempfile import TemporaryDirectory


def count_rows_read(spark, action):
    """Run ``action`` and count the rows its tasks read, using a dedicated event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "reads",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "reads").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
