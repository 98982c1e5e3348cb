"""Command-line entry point: `python -m shelfline.llm <query> <corpus folder> <output folder>`."""

import argparse
import inspect

from shelfline.llm import queries
from shelfline.runtime.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="shelfline.llm", description="Training-corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "corpus_dir",
                help="folder with the documents, embeddings or pages table",
            )
            subparser.add_argument(
                "output_dir", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
