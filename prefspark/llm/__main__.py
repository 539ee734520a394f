"""CLI entry point: ``python -m prefspark.llm <query> <data_dir> <result>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from prefspark.llm import queries
from prefspark.session import build_session
from prefspark.sources.tables import write_table

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.shard_manifest,
    queries.encoded_documents,
    queries.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query, write its result to Parquet and print the first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m prefspark.llm",
        description="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir", help="folder with the Parquet tables")
    parser.add_argument(
        "result", help="path of a new Parquet table for the query's rows"
    )
    args = parser.parse_args(argv)
    write_table(
        queries_by_name[args.query](build_session(), args.data_dir), args.result
    ).show(truncate=40)


if __name__ == "__main__":
    main()
