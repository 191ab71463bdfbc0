"""Command-line interface: ``python -m ferrocast JOB --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from ferrocast.jobs.build import Build
from ferrocast.jobs.refresh import with_stored_forecast
from ferrocast.session import create_session
from ferrocast.settings import Settings
from ferrocast.sources.inputs import Inputs
from ferrocast.storage.layers import MARTS
from ferrocast.storage.scratch import scratch_scope
from ferrocast.storage.tables import Warehouse
from ferrocast.streaming.runner import Pace

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("jobs", "quality", "reports", "modelling", "streaming", "steps")
_CATALOG_JOBS = (
    "build_in_catalog",
    "full_build",
    "resume_build",
    "build_from_exports",
    "rebuild_after_overrides",
    "rebuild_after_releases",
)


def all_jobs() -> dict[str, Job]:
    """Discover all jobs, keyed by name. A job is a public function whose first parameters are ``spark, data``."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"ferrocast.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                param_names = list(inspect.signature(function).parameters)
                if not name.startswith("_") and param_names[:2] == ["spark", "data"]:
                    jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ferrocast", description="Forecast steel output and raw-material demand."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_params = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        command.add_argument("--data", help="folder that holds the input tables")
        command.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="INPUT=NAME",
            help="read this input from the catalog",
        )
        command.add_argument(
            "--output", help="warehouse folder; without it the result is only shown"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        if name in _CATALOG_JOBS:
            command.add_argument(
                "--catalog",
                metavar="PREFIX",
                help="keep the tables current in the schemas PREFIX{slv,gld,marts}",
            )
        if getattr(job, "accepts_stored", False):
            command.add_argument(
                "--stored",
                action="store_true",
                help="take the forecast from the tables in --output",
            )
        if "settings" in job_params:
            command.add_argument(
                "--settings", type=Path, help="JSON file with the assumptions to change"
            )
        if "exports" in job_params:
            command.add_argument(
                "--exports",
                help="folder of exported .csv files, in place of sheet_export_lines",
            )
        if "pace" in job_params:
            command.add_argument(
                "--every",
                help="keep running and look for new files this often, e.g. '5 minutes'",
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most new files to take in at once"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. With ``--output``, materialize the result as a mart unless the job writes its own output."""
    jobs = all_jobs()
    parser = _build_parser(jobs)
    parser.set_defaults(
        settings=None, stored=False, every=None, catalog=None, exports=None
    )
    args = parser.parse_args(argv)
    if (args.stored or args.every or args.catalog is not None) and not args.output:
        parser.error("--stored, --every and --catalog need --output")
    if not (args.data or args.table or args.exports) or not all(
        "=" in entry for entry in args.table
    ):
        parser.error("name the inputs with --data FOLDER or --table INPUT=NAME")
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("output", "exports")
        if name in job_params
    }
    if args.settings:
        options["settings"] = Settings.from_json(args.settings.read_text("utf-8"))
    if "pace" in job_params:
        options["pace"] = Pace(args.every, args.files_per_batch)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ferrocast").setLevel(logging.INFO)
    spark = create_session()
    with scratch_scope(spark):
        data = Inputs(
            spark, args.data, **dict(entry.split("=", 1) for entry in args.table)
        )
        if args.catalog is not None:
            Build.at(spark, data, args.output).register(args.catalog)
        if args.stored:
            data = with_stored_forecast(Build.at(spark, data, args.output))
        result = job(spark, data, **options)
        if args.output and "output" not in job_params:
            result = Warehouse(spark, args.output).materialize(
                result, MARTS, args.job, get_job_summary(job)
            )
        if args.show:
            result.show(args.show, truncate=40)
