"""Run a predefined query by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matrixframe import queries
from matrixframe.jobs.outputs import RESULT_DIR, JobResult, read_published_table
from matrixframe.sources import files
from matrixframe.sources.sinks import write_table


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``matrixframe.queries``, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str,
    details_path: str | None = None,
) -> JobResult:
    """Run a predefined query and write its rows as a Parquet table.

    Any other output of the query goes to ``details_path``, by default the output's ``details`` directory. Streaming
    and incremental queries resume where they stopped when rerun with the same ``details_path``.
    """
    query = get_available_queries()[name]
    with files.new_folder(spark, output_path) as staging_dir:
        if "output_path" in inspect.signature(query).parameters:
            rows = query(
                spark, data_dir, details_path or files.join(staging_dir, "details")
            )
        else:
            rows = query(spark, data_dir)
        write_table(rows, files.join(staging_dir, RESULT_DIR))
    return JobResult(read_published_table(rows, output_path, RESULT_DIR))
