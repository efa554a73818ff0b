"""Run one corpus job on the tables of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from crosstally.llm import jobs
from crosstally.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet, or show its first rows."""
    job_listing = "\n".join(
        f"{name:26}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "crosstally.llm",
        description=__doc__,
        epilog=job_listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    options = parser.parse_args(argv)

    result = JOBS[options.job](build_session(options.master), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
