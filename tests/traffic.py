"""Helpers for measuring the input and shuffle row counts of Spark actions."""

from collections.abc import Callable


def _collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo, {x for job in jobs if job for x in job.stageIds}
    )
    return [context.statusStore().lastStageAttempt(x) for x in stage_ids]


def measure_shuffle_rows(spark, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the number of shuffle rows written by each stage."""
    return [
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    ]


def measure_input_rows(spark, action: Callable[[], object]) -> list[int]:
    """Run `action` and return the number of rows read from files by each stage."""
    return [stage.inputRecords() for stage in _collect_stage_metrics(spark, action)]
