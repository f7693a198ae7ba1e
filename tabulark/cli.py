"""Command-line interface for listing jobs, running them and saving their results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulark.catalog import JOBS
from tabulark.session import build_session
from tabulark.sources.workspace import Workspace

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse command-line arguments and run the selected command."""
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tabulark").setLevel(logging.INFO)
        spark = build_session(args.master)
        run_job(spark, args.job, args.data_dir, args.out_dir, jobs).show(args.show)


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str | None = None,
    jobs: Jobs = JOBS,
) -> DataFrame:
    """Run a job, writing its outputs and a ``<name>_result`` table to ``out_dir`` if given."""
    job = jobs[name]
    if out_dir is None:
        return job(spark, data_dir)
    kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    return Workspace(spark, out_dir).write(
        f"{name}_result", job(spark, data_dir, **kwargs)
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tabulark", description="Applied data science as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--out-dir", help="the folder in which to keep tables and models"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    return parser
