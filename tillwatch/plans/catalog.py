"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwatch.plans import (
    analysis,
    audit,
    bronze,
    deployment,
    estimates,
    gold,
    models,
    operations,
    outliers,
    privacy,
    procedures,
    profiling,
    silver,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    *(streams, procedures, bronze, profiling, silver, privacy, gold),
    *(analysis, outliers, audit, operations, estimates, models),
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return _discover_functions(_MODULES, "data_dir")


def discover_commands() -> dict[str, Job]:
    """Return the public functions in ``deployment`` whose first parameters are ``spark`` and ``folder``."""
    return _discover_functions([deployment], "folder")


def _discover_functions(
    modules: Iterable[ModuleType], second_parameter: str
) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", second_parameter]
    }
