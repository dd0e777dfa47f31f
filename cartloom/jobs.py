"""Registry of job entry points by name, for schedulers and the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartloom.plans import (
    accounts,
    analyses,
    catalog,
    commands,
    estimates,
    orders,
    predictions,
    reports,
    snapshots,
)
from cartloom.streaming import accounts as account_streams
from cartloom.streaming import catalog as catalog_streams
from cartloom.streaming import commands as command_streams
from cartloom.streaming import orders as order_streams
from cartloom.streaming import searches as search_streams

_MODULES = (
    *(
        reports,
        catalog,
        orders,
        commands,
        accounts,
        snapshots,
        analyses,
        estimates,
        predictions,
    ),
    *(catalog_streams, order_streams, command_streams, account_streams, search_streams),
)

# A job is any public function defined in one of these modules whose first parameter is named ``spark``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}
