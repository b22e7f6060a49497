"""Tests that the CLI passes its options to the correct job."""

from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest

from cartoncast import Settings, cli
from cartoncast.jobs import stock, sweep, weekly
from tests.support import assert_same_table

RUN_DATE = date(2026, 3, 3)


@pytest.fixture
def run(spark, data_dir, warehouse):
    return lambda command: cli.main(
        [*command.split(), "--data", data_dir, "--output", warehouse.root]
    )


@pytest.mark.parametrize(
    ("command", "module", "job", "last_arguments"),
    [
        ("evaluation", weekly, "run", (Settings(RUN_DATE, holdout_weeks=10),)),
        (
            "production --output-cap-multiple 2.5 --exact-ceilings false --models last_week",
            weekly,
            "run",
            (
                Settings(
                    RUN_DATE,
                    output_cap_multiple=2.5,
                    exact_ceilings=False,
                    models=("last_week",),
                ),
            ),
        ),
        (
            "scope_change --extra-scope A_B --publish-date 2026-03-04",
            weekly,
            "evaluate_then_publish",
            (
                Settings(RUN_DATE, holdout_weeks=10, extra_scope=("A_B",)),
                date(2026, 3, 4),
            ),
        ),
        (
            "sweep --holdouts 8 12",
            sweep,
            "run_sweep",
            (Settings(RUN_DATE, models=sweep.SWEEP_MODELS), [8, 12]),
        ),
        (
            "daily_stock --run-instant 2026-03-05T02:30Z",
            stock,
            "run_daily_stock",
            (datetime(2026, 3, 5, 2, 30, tzinfo=UTC), Settings(RUN_DATE)),
        ),
        (
            "backfill --house-csv house.csv",
            stock,
            "run_backfill",
            ({"house_log": "house.csv"},),
        ),
    ],
)
def test_options_are_passed_to_job(
    run, monkeypatch, command, module, job, last_arguments
):
    mock_job = Mock()
    monkeypatch.setattr(module, job, mock_job)
    run(f"{command} --run-date {RUN_DATE}")
    assert mock_job.call_args.args[-len(last_arguments) :] == last_arguments


def test_query_uses_its_own_defaults_for_omitted_options(run, warehouse, sql):
    run("query training_series --min-history-weeks 4")
    assert_same_table(
        warehouse.report("training_series").read().toArrow(), sql["training_series"]
    )


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        ("forecast", "there is no table"),
        ("production --models tea_leaves", "unknown model"),
        ("production --horizon-weeks 0", "horizon_weeks"),
        ("daily_stock --run-instant 2026-03-05T02:30", "time zone"),
    ],
)
def test_failed_job_exits_with_error_message(run, command, reason):
    with pytest.raises(SystemExit, match=reason):
        run(command)
