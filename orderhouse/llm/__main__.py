"""Run a corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from orderhouse.llm.queries import QUERIES
from orderhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "orderhouse.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
