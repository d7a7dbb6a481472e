"""Run a corpus query from the command line. Spark configuration comes from the environment."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def main(
    queries: Sequence[Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the selected query and write its result as Parquet. The name is omitted if there is only one query."""
    by_name = {query.__name__: query for query in queries}
    query_help = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in by_name.items()
    )
    parser = argparse.ArgumentParser(
        epilog=query_help, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.set_defaults(name=queries[0].__name__)
    if len(queries) > 1:
        parser.add_argument(
            "name", choices=by_name, metavar="name", help="one of the queries below"
        )
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"textscore {args.name}").getOrCreate()
    by_name[args.name](spark, args.data).write.parquet(args.output)
