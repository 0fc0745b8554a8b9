from unittest.mock import Mock

import pytest

from tablewright.plans.restartable import Run


def test_failed_stage_is_retried_once(spark, tmp_path):
    run = Run(spark, str(tmp_path), "one")
    assert run.stage("flaky", Mock(side_effect=[OSError, 5])) == 5
    with pytest.raises(OSError):
        run.stage("broken", Mock(side_effect=[OSError, OSError, 5]))


def test_completed_stage_is_skipped_only_for_same_run_id(spark, tmp_path):
    action = Mock(side_effect=[1, 2])
    assert [
        Run(spark, str(tmp_path), run_id).stage("count", action) for run_id in "aabb"
    ] == [1, 1, 2, 2]


def test_stage_reruns_after_interrupted_overwrite_by_another_run(spark, tmp_path):
    Run(spark, str(tmp_path), "a").stage("count", lambda: 1)
    with pytest.raises(KeyboardInterrupt):
        Run(spark, str(tmp_path), "b").stage(
            "count", Mock(side_effect=KeyboardInterrupt)
        )
    assert Run(spark, str(tmp_path), "a").stage("count", lambda: 3) == 3


def test_begin_without_run_id_resumes_only_incomplete_run_with_same_settings(
    spark, tmp_path
):
    def begin_run(settings):
        return Run.begin(spark, str(tmp_path), None, settings)

    interrupted_run = begin_run("monday")
    resumed_run = begin_run("monday")
    resumed_run.finish()
    assert resumed_run == interrupted_run
    assert (
        len(
            {
                interrupted_run.run_id,
                begin_run("monday").run_id,
                begin_run("tuesday").run_id,
            }
        )
        == 3
    )
