"""Run one corpus operator on a directory of tables: ``python -m parcelbook.llm QUERY TABLES OUTPUT``."""

import argparse

from parcelbook.llm import queries
from parcelbook.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.document_shards,
    queries.token_file_digests,
    queries.kept_line_digests,
    queries.document_languages,
    queries.secret_findings,
    queries.bpe_round_trips,
    queries.benchmark_overlaps,
    queries.simhash_groups,
    queries.nearest_embeddings,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="parcelbook.llm", description="Prepare or audit a training corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="the folder of documents, pages, benchmark and embeddings"
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
