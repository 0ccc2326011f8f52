"""Helpers for measuring the bytes that Spark jobs shuffle or write to storage."""

import uuid


def measure_shuffle_bytes(spark, action):
    """Run ``action()`` and return its result and the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


def measure_stored_bytes(spark):
    """Return the cumulative bytes that a local-mode session has written to tables and checkpoints."""
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(counter.getBytesWritten() for counter in counters)
