"""Spark input metrics, for testing that jobs avoid redundant scans."""

import uuid


def count_input_rows(spark, action):
    """Run ``action`` and return the number of rows its stages read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
