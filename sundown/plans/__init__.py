"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Queries that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the matching module's queries in DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "extracts",
    "uploads",
    "streams",
    "features",
    "preparation",
    "profiles",
    "jobs",
    "imported_models",
    "evaluation",
    "feedback",
    "experiments",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given topic module, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: query
        for name, query in functions.items()
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
