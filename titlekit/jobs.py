"""Job registry. A job is a public function that requires only ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from titlekit.plans.analytics import (
    careers,
    charts,
    league_tables,
    rankings,
    reports,
    search,
    sketches,
    trends,
)
from titlekit.plans.catalog import (
    curate,
    dimensions,
    history,
    manual_credits,
    merge,
    people,
    quality,
    records,
    year_folders,
)
from titlekit.plans.ingest import fetch, load, payloads, replay, resume, update
from titlekit.plans.models import box_office, genres, recommendations, segments
from titlekit.plans.network import collaborations, reach
from titlekit.streaming import fetches, films

Job = Callable[..., DataFrame]

_MODULES = (
    *(fetch, load, update, resume, payloads, replay),
    *(
        records,
        curate,
        merge,
        year_folders,
        dimensions,
        history,
        people,
        manual_credits,
        quality,
    ),
    *(reports, rankings, search, league_tables, trends, charts, careers, sketches),
    *(collaborations, reach),
    *(box_office, genres, segments, recommendations),
    *(films, fetches),
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(function)
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def writes_tables(job: Job) -> bool:
    """Check whether the job writes its own tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters
