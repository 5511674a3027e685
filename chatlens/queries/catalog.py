"""The catalog of built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chatlens.queries import (
    corpus,
    moderation,
    sentiment,
    statistics,
    study,
    topics,
    training,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            study,
            corpus,
            moderation,
            sentiment,
            statistics,
            topics,
            training,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
