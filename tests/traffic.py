"""Helpers for counting the rows that Spark tasks read from and write to files."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Row counts across all Spark jobs in a `with` block, including eager and streaming jobs."""

    read: int = 0
    written: int = 0


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for the `with` block. The counts are populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = IOMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.written += stage.outputRecords()
