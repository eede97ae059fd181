"""Command-line interface for listing jobs, running a batch job and updating a streaming table."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from ticketrail import jobs
from ticketrail.session import build_session
from ticketrail.settings import DEFAULT_SETTINGS, Settings, StoredInputs
from ticketrail.sources.catalog import Catalog
from ticketrail.sources.folders import Folder
from ticketrail.sources.outputs import Outputs
from ticketrail.sources.scope import Dates, Stores
from ticketrail.streaming.live_tables import (
    OffPremiseShare,
    OrderCompletion,
    StationSlotLoad,
)

STREAMING_TABLES = {
    "station_slot_load": StationSlotLoad,
    "order_completion": OrderCompletion,
    "off_premise_share": OffPremiseShare,
}
_THRESHOLD_OPTIONS = {
    "limits": "what is believable",
    "caps": "which orders are kept",
    "periods": "the models' dates",
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: job
                for name, job in members
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ticketrail").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticketrail", description="Kitchen operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the list command"
    )
    run_parser.add_argument("data_dir", help="the warehouse folder")
    run_parser.add_argument(
        "--output",
        help="where to write; the job's rows go to results/<job> instead of the screen",
    )
    run_parser.add_argument(
        "--stores",
        type=_stores,
        default=DEFAULT_SETTINGS.stores,
        help="a range, 100..160, or a list, 100,102",
    )
    run_parser.add_argument(
        "--dates", type=_dates, help="business dates, such as 2019-04-01..2019-06-30"
    )
    run_parser.add_argument(
        "--input",
        type=_stored_input,
        action="append",
        default=[],
        help="an earlier output, as name=path",
    )
    run_parser.add_argument(
        "--catalog",
        help="published tables to read instead of files: a database, or database=folder",
    )
    run_parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    run_parser.add_argument(
        "--max-trees",
        type=int,
        help="grow fewer trees than the full 1,500 or 2,000, for a rough fit",
    )
    for name, description in _THRESHOLD_OPTIONS.items():
        default = getattr(DEFAULT_SETTINGS, name)
        help_text = (
            f"{description}, as a JSON object with any of {', '.join(asdict(default))}"
        )
        run_parser.add_argument(
            f"--{name}",
            type=partial(_parsed_like, default),
            default=default,
            help=help_text,
        )
    run_parser.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        help="a job parameter, as name=JSON",
    )

    follow_parser = subparsers.add_parser(
        "follow", help="merge newly arrived files into a live table"
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("table", choices=STREAMING_TABLES)
    follow_parser.add_argument(
        "inbox", help="the folder into which Parquet files arrive"
    )
    follow_parser.add_argument("table_dir", help="where the table is stored")
    follow_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    return parser


def _stores(text: str) -> Stores:
    if ".." in text:
        return Stores(*[int(bound) if bound else None for bound in text.split("..", 1)])
    return Stores(only=tuple(int(key) for key in text.split(",")))


def _dates(text: str) -> Dates:
    start, separator, end = text.partition("..")
    return Dates(
        *[
            date.fromisoformat(bound) if bound else None
            for bound in (start, end if separator else start)
        ]
    )


def _stored_input(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    valid_inputs = asdict(DEFAULT_SETTINGS.inputs)
    if name not in valid_inputs:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(valid_inputs)}")
    return name, path


def _assignment(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _parsed_like(default: Any, text: str) -> Any:
    return _coerce_to_default_type(default, json.loads(text))


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """Recursively convert a parsed JSON value to the type of `default` if that is a dataclass, date or tuple."""
    if is_dataclass(default):
        fields = {
            name: _coerce_to_default_type(getattr(default, name, None), field_value)
            for name, field_value in dict(value).items()
        }
        return type(default)(**fields)
    if isinstance(default, date) and value is not None:
        return date.fromisoformat(value)
    if isinstance(default, tuple):
        return tuple(
            _coerce_to_default_type(default[0] if default else None, element)
            for element in value
        )
    return value


def _list(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    unknown_params = [name for name, _ in options.set if name not in job_params]
    if unknown_params:
        raise SystemExit(f"{options.job} has no parameter {', '.join(unknown_params)}.")
    common_kwargs = {
        "settings": _build_settings(options),
        "output_dir": options.output,
        "dates": options.dates,
    }
    job_kwargs = {
        name: value
        for name, value in common_kwargs.items()
        if name in job_params and value is not None
    }
    job_kwargs |= {
        name: _coerce_to_default_type(job_params[name].default, value)
        for name, value in options.set
    }

    spark = build_session(f"ticketrail {options.job}")
    if options.catalog and "=" in options.catalog:
        database, path = options.catalog.split("=", 1)
        Catalog(spark, database).attach(Folder(spark, path))
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(
            Outputs(spark, options.output, options.data_dir).new_version(
                f"results/{options.job}"
            )
        )
    else:
        result_df.show(truncate=False)


def _build_settings(options: argparse.Namespace) -> Settings:
    inputs = StoredInputs(**dict(options.input))
    thresholds = {name: getattr(options, name) for name in _THRESHOLD_OPTIONS}
    settings = Settings(
        options.stores,
        inputs,
        seed=options.seed,
        max_trees=options.max_trees or None,
        **thresholds,
    )
    settings = replace(
        settings, catalog=options.catalog and options.catalog.partition("=")[0]
    )
    return (
        replace(settings, item_dates=options.dates, station_dates=options.dates)
        if options.dates
        else settings
    )


def _follow(options: argparse.Namespace) -> None:
    table = STREAMING_TABLES[options.table](
        build_session(f"ticketrail {options.table}"), options.table_dir
    )
    table.start(options.inbox, every=options.every).awaitTermination()
