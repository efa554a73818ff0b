"""Registry of all jobs, keyed by name.

A job is a public function in a package's ``jobs`` module. It takes a SparkSession, the input table directory and
an optional warehouse, and returns its result as a DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crosstally.analysis import jobs as analysis
from crosstally.loads import jobs as loads
from crosstally.models import jobs as models
from crosstally.plans import jobs as plans
from crosstally.quality import jobs as quality
from crosstally.reports import jobs as reports
from crosstally.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, models, quality, plans, streaming, reports, analysis)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
