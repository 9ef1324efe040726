"""Command-line interface: ``starfold JOB --data DIR [--output DIR] [--SETTING VALUE ...]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from starfold.plans import (
    baselines,
    benchmark,
    cold_start,
    collaborative,
    evaluation,
    exploration,
    forests,
    ingestion,
    serving,
    spam,
    splitting,
    tuning,
    wines,
)
from starfold.session import build_session
from starfold.sources.storage import TableStore, frees_scratch
from starfold.streaming import ratings, scoring
from starfold.streaming.sinks import Intake

JOB_MODULES = (
    ingestion,
    exploration,
    splitting,
    baselines,
    collaborative,
    cold_start,
    serving,
    benchmark,
    tuning,
    wines,
    spam,
    forests,
    evaluation,
    ratings,
    scoring,
)


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    has_job_args = required == ["spark", "data_dir"]
    return (
        has_job_args
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job_function(function)
    }


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the default value of each job setting (keyword-only parameter)."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _get_argparse_options(default: object) -> dict:
    """Infer the ``add_argument`` options for a setting from its default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+"}
    return {"type": str if default is None else type(default)}


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starfold", description="Run one job, store its result and show it."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--data",
            required=True,
            help="the folder of the input tables or delivered files",
        )
        command.add_argument(
            "--output",
            help="the folder for the results (default: under spark.checkpoint.dir)",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show (default: 20)"
        )
        for setting, default in _get_job_defaults(job).items():
            option = f"--{setting.replace('_', '-')}"
            command.add_argument(
                option,
                default=default,
                help="(default: %(default)s)",
                **_get_argparse_options(default),
            )
        if "intake" in inspect.signature(job).parameters:
            command.add_argument(
                "--poll",
                help="keep running and look for new files this often, e.g. '1 minute'",
            )
    return parser


@frees_scratch
def _run(
    job: Callable[..., DataFrame], store: TableStore, options: argparse.Namespace
) -> DataFrame:
    settings = {name: getattr(options, name) for name in _get_job_defaults(job)}
    if "poll" in options:
        settings["intake"] = Intake(poll_interval=options.poll)
    if "output_dir" in inspect.signature(job).parameters:
        return job(store.spark, options.data, store.folder, **settings)
    return store.write(options.job, job(store.spark, options.data, **settings))


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starfold").setLevel(logging.INFO)
    store = TableStore(build_session(f"starfold {options.job}"), options.output)
    try:
        result = _run(discover_jobs(modules)[options.job], store, options)
    except FileNotFoundError as exc:
        raise SystemExit(f"starfold: {exc}") from exc
    result.show(options.rows, truncate=60)
