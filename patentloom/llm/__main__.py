"""Run one text operator over a data folder, and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from patentloom.catalog import summary
from patentloom.llm import queries
from patentloom.session import build_session
from patentloom.sources.scratch import scratch_scope

QUERIES = (
    queries.near_duplicates,
    queries.token_files,
    queries.language_model_scores,
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.text_languages,
    queries.byte_pair_round_trip,
    queries.nearest_embeddings,
    queries.personal_data_spans,
    queries.benchmark_contamination,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing optional parameters as options."""
    parser = argparse.ArgumentParser(
        prog="python -m patentloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=summary(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("result_dir", help="new folder for the result")
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            subparser.add_argument(
                option, default=default, type=type(default) if default else str
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    query = options.pop("query")
    result_dir = options.pop("result_dir")
    spark = build_session()
    with scratch_scope(spark):
        query(spark, **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
