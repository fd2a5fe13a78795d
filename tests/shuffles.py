"""Measure shuffle writes for the Spark jobs in a block of code, using the session's task metrics."""

import uuid
from contextlib import contextmanager, suppress
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError


@contextmanager
def shuffled(spark):
    """Yield an object whose ``rows`` and ``bytes`` are set to the shuffle write totals when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Long sessions soon evict skipped stages from the status store, but those write no shuffle data.
        # The assertion below checks that no completed stage was evicted.
        with suppress(Py4JJavaError):
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    num_completed = sum(
        jvm_sc.statusStore().job(job_id).numCompletedStages() for job_id in job_ids
    )
    assert sum(stage.status().name() == "COMPLETE" for stage in stages) == num_completed
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
