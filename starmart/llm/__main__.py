"""CLI entry point: ``python -m starmart.llm <query> <data_dir> <output_dir>``."""

import argparse

from starmart.llm import queries
from starmart.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.contaminated_documents,
    queries.spot_signature_classes,
    queries.document_licenses,
    queries.page_texts,
    queries.near_duplicate_classes,
    queries.packed_pieces,
    queries.language_model_scores,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="starmart.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
