"""Helpers for measuring the input rows and execution memory of Spark jobs."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of rows read from files, including scratch tables."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, job))


def measure_task_memory(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and sum its peak execution memory (sorts, aggregations, joins) in bytes."""
    return sum(stage.peakExecutionMemory() for stage in _collect_stages(spark, job))


def _collect_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = []
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        # Long sessions evict skipped stages from the status store. They ran no tasks, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    assert stages
    return stages
