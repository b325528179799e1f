"""Tests that job results are unchanged when shuffle output is lost mid-stage, as happens on executor loss."""

import pytest

from tests.support.jobs import JOBS, check_result
from tests.support.losses import losing_shuffles


@pytest.mark.parametrize("name", ["compact_replays", "stream_current_state"])
def test_results_are_correct_after_shuffle_output_loss(
    spark, folders, settings, as_if_large, name
):
    settings(
        {"spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism)}
    )
    # A stage may finish before the injected failure takes effect, in which case the job is rerun.
    for _ in range(5):
        with losing_shuffles(spark) as retried_stages:
            result = JOBS[name](spark, folders["awkward"]).toArrow()
        check_result(name, folders["awkward"], result)
        if retried_stages:
            return
    pytest.fail("no stage was ever struck")
