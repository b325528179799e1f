"""Simulate executor loss within a single JVM."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def losing_shuffles(spark):
    """Drop all shuffle output once, partway through the final stage of each Spark job.

    Yields a set that is populated on exit with the IDs of the stages that were retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    disrupted_stages = set()
    retried_stages = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            final_stages = {
                max(status_tracker.getJobInfo(job).stageIds)
                for job in status_tracker.getActiveJobsIds()
            }
            for stage in filter(
                None, map(status_tracker.getStageInfo, final_stages - disrupted_stages)
            ):
                if 0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks:
                    disrupted_stages.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()
    retried_stages.update(
        stage
        for stage in disrupted_stages
        if status_tracker.getStageInfo(stage).currentAttemptId
    )
