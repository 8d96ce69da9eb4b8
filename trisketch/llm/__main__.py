"""Run a predefined text job on a directory of Parquet tables and write the full result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trisketch.llm import jobs
from trisketch.session import build_session
from trisketch.sources.paths import SharedPath
from trisketch.sources.scratch import scratch_scope

COMMANDS = {
    "extract": jobs.main_texts,
    "judge-quality": jobs.quality_verdicts,
    "dedup-lines": jobs.without_repeated_lines,
    "dedup-passages": jobs.without_repeated_passages,
    "group-near-copies": jobs.near_duplicate_components,
    "find-leaks": jobs.benchmark_leaks,
    "score": jobs.language_model_scores,
    "digest-tokens": jobs.token_digests,
    "format-chats": jobs.formatted_conversations,
    "shard": jobs.sharded_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 before starting the job if the target already exists."""
    parser = argparse.ArgumentParser(prog="trisketch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="holds the tables, each as <name>.parquet"
        )
        subparser.add_argument("target", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if SharedPath(spark, args.target).exists():
        parser.error(f"{args.target} already exists")
    with scratch_scope():
        args.job(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
