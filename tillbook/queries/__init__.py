"""Ready-made queries: each takes a session and a folder of ``<table>.parquet``, with the
parameters of the 2024 year-end close filled in.

Queries that run a job give it a scratch folder that lasts as long as the application; call the job
itself to keep its output. ``sql/<query>.sql`` states the same result independently, for DuckDB.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query by name: the public functions of this package's modules."""
    topics = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = (importlib.import_module(topic.name) for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(query: str) -> str:
    """A query's result as one DuckDB statement. ``${name}`` in a file includes another file."""
    text = (
        files(__package__).joinpath("sql", f"{query}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda include: f"(\n{duckdb_sql(include[1])})", text)
