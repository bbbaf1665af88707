"""Run a corpus query on the tables in a data directory and write the full result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from touchtally.llm.queries import NAMED_QUERIES
from touchtally.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    queries = {query.__name__: query for query in NAMED_QUERIES}
    summaries = [
        f"  {name:24}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    ]
    parser = ArgumentParser(
        "touchtally.llm",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.epilog = "\n".join(["queries:", *summaries])
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="folder that holds each input table as <table>.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](
        start_session(f"touchtally {args.name}"), args.data_dir
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
