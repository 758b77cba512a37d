"""Run a corpus query against a directory of tables: ``python -m clicktide.llm QUERY CORPUS TARGET``."""

import argparse
import inspect

from clicktide.llm import queries
from clicktide.session import build_session


def main() -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        prog="python -m clicktide.llm", description="Run one corpus query."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "corpus", help="folder with the Parquet tables that the query reads"
    )
    parser.add_argument("target", help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(args.query), args.corpus).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
