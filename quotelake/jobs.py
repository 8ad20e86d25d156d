"""Built-in job discovery. Each job takes a SparkSession and a dataset directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

PACKAGES = [
    "ingest",
    "sources",
    "plans",
    "tables",
    "versioning",
    "streaming",
    "quality",
    "metadata",
    "analytics",
    "profiling",
    "models",
]

# String parsers for job arguments, keyed by the parameter's type annotation.
_PARSERS_BY_TYPE = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    Sequence[str]: str.splitlines,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"quotelake.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session and dataset directory."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def parse_job_arguments(
    job: Callable[..., DataFrame], raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse strings into keyword arguments for a job. Raise ValueError for an unknown name or invalid value."""
    parameter_types = {
        parameter.name: parameter.annotation for parameter in get_job_parameters(job)
    }
    unknown_names = sorted(raw_args.keys() - parameter_types.keys())
    if unknown_names:
        raise ValueError(
            f"{job.__name__} takes {list(parameter_types)}, not {unknown_names}"
        )
    return {
        name: _PARSERS_BY_TYPE[parameter_types[name]](value)
        for name, value in raw_args.items()
    }
