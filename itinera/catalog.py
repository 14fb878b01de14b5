"""Every query that runs on a folder of tables, by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from itinera.analysis import queries as analysis
from itinera.plans import queries as plans
from itinera.quality import queries as quality
from itinera.streaming import queries as streaming


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of some modules of queries, by default of all.

    Each takes a session and a folder. Those that store tables also take ``output_dir``.
    """
    return {
        name: member
        for module in modules or (plans, quality, analysis, streaming)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
