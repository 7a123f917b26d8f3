"""Collect executed plans and shuffle metrics for a multi-step job from the Spark event log."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JobMetrics:
    """The nodes of all final physical plans, and the shuffle bytes and rows written across all tasks."""

    nodes: list[dict]
    shuffle_bytes: int
    shuffle_rows: int

    @property
    def plans(self) -> str:
        return "\n".join(node["simpleString"] for node in self.nodes)

    def scans(self, table: str) -> int:
        """Count the scans of a table."""
        return len(
            {
                node["metrics"][0]["accumulatorId"]
                for node in self.nodes
                if _scans_table(node, table)
            }
        )

    def shuffles(self, table: str) -> int:
        """Count the shuffles of a table's rows that occur before any join or aggregation."""
        exchanges = (node for node in self.nodes if node["nodeName"] == "Exchange")
        subtrees = (
            _walk_plan(node["children"][0], ("Exchange", "Join", "Aggregate"))
            for node in exchanges
        )
        return sum(
            any(_scans_table(node, table) for node in nodes) for nodes in subtrees
        )


def collect_job_metrics(
    spark: SparkSession, job: Callable[[], DataFrame], tmp_dir: Path
) -> JobMetrics:
    """Run a job, materialise its result and return the metrics from its event log."""
    log_dir = Path(mkdtemp(dir=tmp_dir))
    jvm = spark._jvm
    sc = spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job().write.format("noop").mode("append").save()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    nodes = [
        node
        for plan in plans.values()
        for node in _walk_plan(plan, ("ReusedExchange",))
    ]
    shuffle_writes = [metrics["Shuffle Write Metrics"] for metrics in task_metrics]
    return JobMetrics(
        nodes,
        *(
            sum(metrics[f"Shuffle {unit} Written"] for metrics in shuffle_writes)
            for unit in ("Bytes", "Records")
        ),
    )


def _walk_plan(node: dict, stop_at: tuple[str, ...]) -> Iterator[dict]:
    yield node
    if not any(name in node["nodeName"] for name in stop_at):
        for child in node["children"]:
            yield from _walk_plan(child, stop_at)


def _scans_table(node: dict, table: str) -> bool:
    return f"/{table}.parquet" in node.get("metadata", {}).get("Location", "")
