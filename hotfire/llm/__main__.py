"""Command-line interface for the corpus operators: ``python -m hotfire.llm JOB DATA OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hotfire.llm import queries
from hotfire.session import start_session

JOBS = {
    "languages": queries.document_languages,
    "fluency": queries.document_fluency,
    "quality": queries.document_quality,
    "passages": queries.repeated_passages,
    "near-duplicates": queries.near_duplicates,
    "lines": queries.similar_lines,
    "contamination": queries.benchmark_overlap,
    "embeddings": queries.similar_embeddings,
    "pieces": queries.document_pieces,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one operator on the tables in a data directory and write its output."""
    parser = argparse.ArgumentParser(
        prog="hotfire.llm", description="Apply one operator to a text corpus."
    )
    parser.add_argument("job", choices=[*JOBS, "token-store"])
    parser.add_argument(
        "data",
        help="folder with documents.parquet and the other tables that the job reads",
    )
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or start_session(f"hotfire-{args.job}")
    if args.job in JOBS:
        JOBS[args.job](spark, args.data).write.parquet(args.out)
    else:
        queries.stored_tokens(spark, args.data, args.out)


if __name__ == "__main__":
    main()
