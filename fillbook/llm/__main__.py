"""Command-line interface for the text operators: ``python -m fillbook.llm <query> --source <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from fillbook.cli import get_module_queries
from fillbook.llm import corpus_queries
from fillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a folder of Parquet inputs, and write or show its result."""
    queries = get_module_queries(corpus_queries)
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="fillbook.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("--source", required=True, help="the folder to read")
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for so many cores",
    )
    args = parser.parse_args(argv)
    result = queries[args.name](build_session(args.local), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
