"""Run a job: read the raw tables in one folder, and keep the results in another."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from cartoncast.errors import CartoncastError
from cartoncast.jobs import forecasts, stock, sweep, weekly
from cartoncast.jobs.replay import replay_schedule
from cartoncast.operators.backfill import LAYOUTS
from cartoncast.plans.directory import discover_queries
from cartoncast.session import build_session
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse
from cartoncast.streaming.catalog import LIVE_TABLES, live_table

_JobHandler = Callable[[Namespace, Inputs, Warehouse, Settings], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. On a ``CartoncastError``, print the error message and exit with status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        settings = _build_settings(options)
        spark = build_session()
        options.run(
            options,
            Inputs(spark, options.data),
            Warehouse(spark, options.output),
            settings,
        )
    except CartoncastError as error:
        raise SystemExit(f"{options.job} stopped: {error}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartoncast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: _JobHandler, summary: str, **defaults: object
    ) -> ArgumentParser:
        job = subparsers.add_parser(name, help=summary, description=summary)
        job.add_argument("--data", required=True, help="folder of the raw tables")
        job.add_argument(
            "--output", required=True, help="folder of the tables that the jobs keep"
        )
        _add_settings_arguments(job, defaults)
        job.set_defaults(run=handler, **defaults)
        return job

    for weekly_job in (
        add_job(
            "production",
            _run_weekly,
            "forecast, and publish base demand with the stored winners",
        ),
        add_job(
            "evaluation",
            _run_weekly,
            "score the models on held-out weeks and choose winners",
            holdout_weeks=10,
        ),
        add_job("sku_refresh", _run_weekly, "bring the SKU labels up to date"),
    ):
        weekly_job.add_argument(
            "--full-refresh",
            action="store_true",
            help="rebuild the labels from all order lines",
        )

    job = add_job(
        "scope_change",
        _run_scope_change,
        "evaluate, then publish with the fresh winners",
        holdout_weeks=10,
    )
    job.add_argument(
        "--publish-date", type=date.fromisoformat, help="default: the run date"
    )

    add_job(
        "forecast",
        _run_forecast,
        "retrain the models on the stored weekly table and store their vintages",
    )

    job = add_job(
        "sweep",
        _run_sweep,
        "hold the contest at several holdouts",
        models=sweep.SWEEP_MODELS,
    )
    job.add_argument("--holdouts", type=int, nargs="+", default=sweep.HOLDOUTS)

    job = add_job(
        "daily_stock",
        _run_daily_stock,
        "enter the fetched stock and its cover into the history",
    )
    job.add_argument(
        "--run-instant",
        type=datetime.fromisoformat,
        help="with a UTC offset; default: now",
    )

    job = add_job(
        "backfill",
        _run_backfill,
        "fill missing dates of the stock history from the retired sheets",
    )
    for sheet in LAYOUTS:
        job.add_argument(
            f"--{sheet}-csv",
            dest=f"{sheet}_log",
            help="read this sheet from a CSV file",
        )

    job = add_job("stream", _run_stream, "keep a table current from arriving files")
    job.add_argument("table", choices=LIVE_TABLES)
    job.add_argument(
        "--interval", help="such as '1 minute'; default: stop after the files present"
    )
    job.add_argument("--files-per-batch", type=int)
    job.add_argument(
        "--release",
        action="store_true",
        help="free the table copies that the stream itself supersedes",
    )

    job = add_job(
        "replay",
        _run_replay,
        "run earlier weeks on the inputs of their time, and then the run date",
    )
    job.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        required=True,
        help="the earlier run dates",
    )
    job.add_argument(
        "--run-instant",
        type=datetime.fromisoformat,
        help="when the stock was fetched; default: now",
    )
    job.add_argument(
        "--release",
        action="store_true",
        help="free the table copies that the replay itself supersedes",
    )

    add_job(
        "unused",
        _print_unused_folders,
        "list the folders that no table and no published view needs any more",
    )

    job = add_job(
        "query",
        _run_query,
        "run a ready-made query, on its own default settings, into reports/NAME",
    )
    job.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _add_settings_arguments(
    parser: ArgumentParser, defaults: Mapping[str, object]
) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="default: today in the shop's time zone",
    )
    for setting in fields(Settings):
        if setting.name != "run_date":
            default = defaults.get(setting.name, setting.default)
            kwargs = (
                {"nargs": "+"}
                if isinstance(default, tuple)
                else {"type": _get_argument_type(default)}
            )
            group.add_argument(
                "--" + setting.name.replace("_", "-"),
                metavar="X",
                help=f"default: {default}",
                **kwargs,
            )


def _get_argument_type(default: object) -> Callable[[str], object]:
    def boolean(text: str) -> bool:
        return bool(["false", "true"].index(text.lower()))

    return boolean if isinstance(default, bool) else type(default)


def _get_settings_overrides(options: Namespace) -> dict[str, object]:
    values = (
        (setting.name, getattr(options, setting.name)) for setting in fields(Settings)
    )
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values
        if value is not None
    }


def _build_settings(options: Namespace) -> Settings:
    today = datetime.now(
        ZoneInfo(options.shop_time_zone or Settings.shop_time_zone)
    ).date()
    return Settings(**{"run_date": today, **_get_settings_overrides(options)})


def _run_weekly(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    weekly.run(
        options.job, inputs, warehouse, settings, full_refresh=options.full_refresh
    )


def _run_scope_change(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    weekly.evaluate_then_publish(
        inputs, warehouse, settings, options.publish_date or settings.run_date
    )


def _run_forecast(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    forecasts.run_models(warehouse["weekly_demand"].read(), warehouse, settings)


def _run_sweep(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    sweep.run_sweep(inputs, warehouse, settings, options.holdouts)


def _run_daily_stock(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    stock.run_daily_stock(
        inputs, warehouse, options.run_instant or datetime.now(UTC), settings
    )


def _run_backfill(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    paths = {f"{sheet}_log": getattr(options, f"{sheet}_log") for sheet in LAYOUTS}
    stock.run_backfill(
        inputs, warehouse, {name: path for name, path in paths.items() if path}
    )


def _run_stream(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    stream = live_table(
        options.table, inputs, warehouse, settings, options.files_per_batch
    )
    if options.release:
        stream = replace(stream, after_batch=warehouse.release_superseded)
    if options.interval:
        stream.start(options.interval).awaitTermination()
    else:
        stream.catch_up()


def _run_replay(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    fetched_at = options.run_instant or datetime.now(UTC)
    replay_schedule(
        inputs,
        warehouse,
        settings,
        options.dates,
        fetched_at,
        release_superseded=options.release,
    )


def _print_unused_folders(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    for folder in warehouse.unused_folders():
        print(folder)


def _run_query(
    options: Namespace, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    query = discover_queries()[options.name]
    settings_param = inspect.signature(query).parameters.get("settings")
    kwargs = (
        {
            "settings": replace(
                settings_param.default, **_get_settings_overrides(options)
            )
        }
        if settings_param
        else {}
    )
    result = query(inputs.spark, options.data, **kwargs)
    warehouse.report(options.name).replace(result).show()
