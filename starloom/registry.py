"""Job registry used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.analytics import jobs as analytics
from starloom.identity import jobs as identity
from starloom.learning import jobs as learning
from starloom.plans import jobs as plans
from starloom.plans import steps
from starloom.quality import jobs as quality
from starloom.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the entry point modules by name. Each takes a session and a data directory."""
    return {
        name: member
        for module in (plans, quality, analytics, identity, learning, streaming, steps)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def takes_warehouse(job: Job) -> bool:
    """Return whether a job accepts a `warehouse`, either to write its tables to or to compare a delivery against."""
    return "warehouse" in inspect.signature(job).parameters
