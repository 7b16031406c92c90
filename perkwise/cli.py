"""Run a job from the command line: ``python -m perkwise run campaign_report --data DIR``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from perkwise.plans.registry import JOBS
from perkwise.session import build_session


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="perkwise", description="Promotional-offer analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder of the raw Parquet tables"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, as JSON or text",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """List or run the given jobs. Each job is a function taking a Spark session, a data directory and options."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            options = list(inspect.signature(job).parameters.values())[2:]
            print(
                name,
                *(
                    f"[{option.name}={json.dumps(option.default)}]"
                    for option in options
                ),
            )
            print("   ", inspect.getdoc(job).splitlines()[0])
        return

    job, options = jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    result_df = job(build_session(args.master), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
