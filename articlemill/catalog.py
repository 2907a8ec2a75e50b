"""Registry of jobs by name, built from the public functions of the modules below."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from articlemill.plans import (
    cleaning,
    counting,
    exchange,
    headings,
    ingest,
    profiling,
    records,
    release,
    selection,
    splitting,
)
from articlemill.streaming import jobs as streams

_PIPELINE_STEP_MODULES = (counting, selection, splitting, release, records, profiling)
_OTHER_MODULES = (ingest, cleaning, headings, exchange, streams)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_PIPELINE_STEP_MODULES, *_OTHER_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
