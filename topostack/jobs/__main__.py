"""Run one job, or list them all: ``python -m topostack.jobs --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from topostack.jobs import get_jobs_by_name
from topostack.session import build_session


def format_job_list() -> str:
    """Format one line per job, with its name and the first paragraph of its docstring."""
    summaries = {
        name: inspect.getdoc(job).split("\n\n")[0]
        for name, job in get_jobs_by_name().items()
    }
    return "\n".join(
        f"{name}: {' '.join(text.split())}" for name, text in summaries.items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="topostack.jobs",
        epilog=format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=get_jobs_by_name(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, a preview is shown"
    )
    args = parser.parse_args(argv)

    result_df = get_jobs_by_name()[args.job](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
