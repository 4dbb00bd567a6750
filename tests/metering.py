"""Helpers for collecting input and shuffle metrics from Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    """Totals for input rows (from files and checkpoints), shuffle write rows and bytes, and completed tasks."""

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    tasks: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Collect metrics for the stages run inside the ``with`` block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_since(min_stage_id: int) -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        any_status = gateway.jvm.java.util.ArrayList()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages_desc = (
            sc.statusStore()
            .stageList(any_status, False, False, no_quantiles, any_status)
            .iterator()
        )
        while (
            stages_desc.hasNext()
            and (stage := stages_desc.next()).stageId() >= min_stage_id
        ):
            yield stage

    metrics = WorkMetrics()
    first_stage_id = next((stage.stageId() + 1 for stage in iter_stages_since(0)), 0)
    yield metrics
    for stage in iter_stages_since(first_stage_id):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.tasks += stage.numCompleteTasks()
