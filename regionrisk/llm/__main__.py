"""CLI for the corpus queries: `python -m regionrisk.llm QUERY TABLES [--save OUTPUT]`."""

import argparse
import inspect
from collections.abc import Sequence

from regionrisk.llm import queries
from regionrisk.session import build_session
from regionrisk.sources.tables import SnapshotTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and either show its first rows or save the full result."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="regionrisk.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="the folder with the Parquet tables of the corpus"
    )
    parser.add_argument("--save", help="store the whole result at this location")
    args = parser.parse_args(argv)

    spark = build_session()
    result_df = queries_by_name[args.query](spark, args.tables)
    if args.save:
        SnapshotTable(spark, args.save).replace(result_df)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
