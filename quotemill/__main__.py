"""Command-line interface. See ``python -m quotemill --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.errors import AnalysisException

from quotemill.jobs import discover_jobs
from quotemill.plans.ingestion import import_downloads
from quotemill.session import session_builder
from quotemill.settings import (
    STUDY_END,
    STUDY_START,
    DEFAULT_RULE_SETTINGS,
    DEFAULT_STUDY_SCOPE,
    RuleSettings,
    StudyScope,
)

# Job-specific parameters, mapped to the CLI flags that set them.
_JOB_OPTIONS = {
    "output_dir": "--output-dir",
    "scope": "--symbols, --start or --end",
    "keep_open": "--keep-open",
    "clusters": "--clusters",
    "rules": "--min-support, --min-confidence, --rsi-high or --top-rules",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quotemill", description="Mine price series on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        command=_list_jobs
    )

    import_parser = subparsers.add_parser(
        "import", help="turn downloaded CSV files into daily bars"
    )
    import_parser.add_argument(
        "downloads", help="folder of files named SYMBOL.csv or SYMBOL__anything.csv"
    )
    import_parser.add_argument(
        "data_dir", help="folder in which daily_bars.parquet is made or added to"
    )
    import_parser.set_defaults(command=_run_import)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="see: quotemill list",
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output-dir", help="folder for the tables that the job stores"
    )
    run_parser.add_argument("--symbols", nargs="+", help="study only these symbols")
    run_parser.add_argument(
        "--start", type=date.fromisoformat, default=STUDY_START, help="first day"
    )
    run_parser.add_argument(
        "--end", type=date.fromisoformat, default=STUDY_END, help="first day left out"
    )
    run_parser.add_argument("--clusters", type=int, help="number of risk regimes")
    run_parser.add_argument(
        "--min-support", type=Fraction, default=DEFAULT_RULE_SETTINGS.min_support
    )
    run_parser.add_argument(
        "--min-confidence", type=Fraction, default=DEFAULT_RULE_SETTINGS.min_confidence
    )
    run_parser.add_argument(
        "--rsi-high", type=float, default=DEFAULT_RULE_SETTINGS.rsi_high
    )
    run_parser.add_argument(
        "--top-rules",
        type=int,
        default=DEFAULT_RULE_SETTINGS.count,
        help="rules per symbol",
    )
    run_parser.add_argument(
        "--keep-open", action="store_true", help="more ticks will follow"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or print this many rows"
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_import(arguments: argparse.Namespace) -> None:
    spark = session_builder("quotemill import").getOrCreate()
    import_downloads(spark, arguments.downloads, arguments.data_dir).show(
        truncate=False
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    scope = StudyScope(
        arguments.symbols and tuple(arguments.symbols), arguments.start, arguments.end
    )
    rule_settings = RuleSettings(
        arguments.min_support,
        arguments.min_confidence,
        arguments.rsi_high,
        arguments.top_rules,
    )
    options = vars(arguments) | {
        "scope": None if scope == DEFAULT_STUDY_SCOPE else scope,
        "rules": None if rule_settings == DEFAULT_RULE_SETTINGS else rule_settings,
    }
    job_kwargs = {name: options[name] for name in _JOB_OPTIONS if options[name]}
    for name in job_kwargs:
        if name not in inspect.signature(job).parameters:
            raise ValueError(f"{arguments.job} does not take {_JOB_OPTIONS[name]}")

    spark = session_builder(f"quotemill {arguments.job}").getOrCreate()
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line error on invalid arguments or input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        sys.exit(f"quotemill: {error}")


if __name__ == "__main__":
    main()
