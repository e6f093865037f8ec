"""Run a predefined corpus query and save its result: `python -m deskloom.llm NAME INPUT OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deskloom.llm import queries
from deskloom.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m deskloom.llm", description="Prepare training data."
    )
    parser.add_argument("name", choices=list(QUERIES))
    parser.add_argument("input", help="folder of <table>.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.name](
        SparkSession.getActiveSession() or get_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
