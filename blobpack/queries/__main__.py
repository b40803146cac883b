"""``python -m blobpack.queries NAME TABLES OUTPUT`` runs one query and writes its result."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from blobpack import build_session, queries
from blobpack.sources.tables import write_table


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take ``(spark, sf_dir)``, keyed by name."""
    module_names = (
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    )
    modules = (
        import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name != "__main__"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = dict(sorted(available_queries().items()))
    summaries = (
        f"  {name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="blobpack.queries",
        description="Run a job on a folder of tables, and write its result as a Parquet table.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "tables", help="the folder that holds blobs.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    write_table(queries_by_name[args.name](build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
