"""Apply one corpus operator to a folder of tables and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from mealmile.llm import queries
from mealmile.session import build_session
from mealmile.sources.tables import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(function) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write the result to `<query>.parquet`, alongside any other output files."""
    parser = argparse.ArgumentParser(prog="mealmile.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; omit under spark-submit"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    query, dirs = QUERIES[args.query], [args.data_dir]
    if "output_dir" in inspect.signature(query).parameters:
        dirs.append(args.output_dir)
    result_df = query(build_session(args.master), *dirs)
    write_table(result_df, args.output_dir, args.query).show(truncate=40)


if __name__ == "__main__":
    main()
