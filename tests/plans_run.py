"""Test helpers for inspecting Spark execution metrics."""

import threading
import uuid
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import RDD, cloudpickle


def counted(df, metric):
    """Run the query and sum `metric` over its executed plan, grouped by node name."""

    def walk_plan(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk_plan(plan.plan())
        else:
            yield plan
            for index in range(plan.children().size()):
                yield from walk_plan(plan.children().apply(index))

    df.collect()
    totals = Counter()
    for node in walk_plan(df._jdf.queryExecution().executedPlan()):
        if node.metrics().contains(metric):
            totals[node.nodeName()] += node.metrics().apply(metric).value()
    return totals


def count_shuffled_rows(df):
    return counted(df, "shuffleRecordsWritten").total()


@contextmanager
def collected_bytes():
    """Yield a list that records the pickled size in bytes of each `RDD.collect` result on the calling thread."""

    def collect_and_record(rdd):
        rows = original_collect(rdd)
        if threading.current_thread() is calling_thread:
            sizes.append(len(cloudpickle.dumps(rows)))
        return rows

    original_collect = RDD.collect
    calling_thread = threading.current_thread()
    sizes = []
    with patch.object(RDD, "collect", collect_and_record):
        yield sizes


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of every stage that ran in the `with` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = (
        stage_id
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks
    )
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, executed_stage_ids)
