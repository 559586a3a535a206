"""Helpers for counting scanned rows using the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import settings


def count_rows_read(
    spark: SparkSession, source: str, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows ``action`` reads from files under ``source``. ``log_dir`` must not exist."""
    log_dir.mkdir()
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in _row_counters(plan, source)
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def _row_counters(node: dict, source: str) -> Iterator[int]:
    if source in node["metadata"].get("Location", ""):
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"]
    for child in node["children"]:
        yield from _row_counters(child, source)
