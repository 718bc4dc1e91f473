"""Store and dashboard tables: compaction, replays, pairing with a checkpoint, whole pairs of tables."""

import pytest

from sensorlake.plans import jobs
from sensorlake.session import materialize, path_exists, temporary_work
from sensorlake.sources import tables


def _values(df):
    return sorted(r.id for r in df.collect())


def test_temporary_work_removes_only_its_own_tables(spark):
    kept = materialize(spark.range(2), "kept")
    with temporary_work(spark):
        gone = materialize(spark.range(3), "gone")
        path = gone.inputFiles()[0].rsplit("/", 1)[0]
        assert gone.count() == 3
    assert kept.count() == 2 and not path_exists(spark, path)


def test_batch_jobs_replace_the_current_dashboard_table(spark, sf001, odd):
    for job, name in ((jobs.dashboard_series, "series"), (jobs.dashboard_activity, "activity")):
        earlier, later = job(spark, odd), job(spark, sf001)
        current = getattr(jobs.current_table(spark, name), name)(spark)
        assert sorted(current.collect(), key=repr) == sorted(later.collect(), key=repr)
        assert earlier.count() != later.count()  # a reader of the table before keeps its rows
