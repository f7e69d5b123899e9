"""Command-line interface to run batch stages or single jobs, verify outputs and run SQL queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.batch import STAGES
from tillroll.plans.jobs import run_stages
from tillroll.plans.load import show
from tillroll.plans.verify import OK, IncompleteOutputError, check_outputs
from tillroll.plans.warehouse import ENRICHED, Warehouse
from tillroll.session import session_builder
from tillroll.sources.tables import MissingInputError
from tillroll.streaming.micro_batches import Pace

JOB_PACKAGES = (
    "sources",
    "cleaning",
    "quality",
    "plans",
    "kpis",
    "dashboard",
    "insights",
    "changes",
    "streaming",
    "models",
)

_FILTER_TYPES = {"years": int, "months": int, "states": str, "categories": str}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``jobs`` functions that require only ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        module = import_module(f"tillroll.{package}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (MissingInputError, IncompleteOutputError) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Retail sales analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet folder"
    )

    run = commands.add_parser(
        "run", help="take the exports through the five batch stages"
    )
    run.add_argument(
        "input_dir", help="folder with the customers, products and orders files"
    )
    run.add_argument("output_dir")
    stage_group = run.add_mutually_exclusive_group()
    stage_group.add_argument("--stage", choices=STAGES, help="run only this stage")
    stage_group.add_argument(
        "--resume", action="store_true", help="skip stages that have finished"
    )
    run.set_defaults(command=_run)

    verify = commands.add_parser("verify", help="check the outputs of a batch run")
    verify.add_argument("output_dir")
    verify.set_defaults(command=_verify)

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="query the tables of a batch run"
    )
    sql.add_argument("output_dir")
    sql.add_argument(
        "statement", help="Spark SQL over orders_enriched, customers and products"
    )
    sql.set_defaults(command=_sql)

    job = commands.add_parser(
        "job", parents=[output_parser], help="run one job on a data folder"
    )
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see 'tillroll jobs'"
    )
    job.add_argument(
        "data_dir", help="folder with the inputs, or the output folder of a run"
    )
    job.add_argument("--output-dir", help="where a job that stores tables puts them")
    job.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day that a model predicts"
    )
    job.add_argument(
        "--interval", help="keep a stream running, with a batch this often"
    )
    filter_group = job.add_argument_group("filter selection for publish_dashboard")
    for name, value_type in _FILTER_TYPES.items():
        filter_group.add_argument(f"--{name}", type=value_type, nargs="+")
    job.set_defaults(command=_job, reject=job.error)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run(options: argparse.Namespace) -> int:
    spark, output_dir = _spark(), options.output_dir
    results = run_stages(
        spark, options.input_dir, output_dir, options.stage, options.resume
    )
    if any(result.stage == "enrich" for result in results):
        show({ENRICHED: Warehouse(spark, output_dir).table(ENRICHED)})
    return 0


def _verify(options: argparse.Namespace) -> int:
    checks = check_outputs(Warehouse(_spark(), options.output_dir))
    for check in checks:
        row_count_text = (
            "" if check.row_count is None else f"{check.row_count:>15,} rows"
        )
        print(f"{check.output_name:<30}{check.status:<10}{row_count_text}")
    return 0 if all(check.status == OK for check in checks) else 1


def _sql(options: argparse.Namespace) -> int:
    return _output_result(
        Warehouse(_spark(), options.output_dir).sql(options.statement), options
    )


def _job(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    args_by_flag = {
        "--output-dir": ("output_dir", options.output_dir),
        "--cutoff": ("cutoff", options.cutoff),
        "--interval": ("pace", options.interval and Pace(interval=options.interval)),
        **{f"--{name}": (name, getattr(options, name)) for name in _FILTER_TYPES},
    }
    job_kwargs = {}
    for flag, (parameter, value) in args_by_flag.items():
        if value and parameter not in inspect.signature(job).parameters:
            options.reject(f"{options.name} does not take {flag}")
        elif value:
            job_kwargs[parameter] = value
    return _output_result(job(_spark(), options.data_dir, **job_kwargs), options)


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:<35}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=40)
    return 0


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
