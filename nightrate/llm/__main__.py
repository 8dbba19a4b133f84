"""Run one corpus job over a folder's `documents`, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nightrate.llm import queries
from nightrate.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Expose each job as a subcommand with its parameters as options, and run the selected job."""
    parser = argparse.ArgumentParser("python -m nightrate.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(job).parameters)[1:]
        if job.__module__ == queries.__name__ and "data_dir" in params:
            subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--output", required=True, help="a folder that doesn't exist yet"
            )
            for param in params:
                subparser.add_argument(
                    f"--{param.replace('_', '-')}", required=param == "data_dir"
                )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        output
    )


if __name__ == "__main__":
    main()
