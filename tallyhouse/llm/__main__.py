"""Run a built-in corpus job on a data directory and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import create_session

JOBS = {
    "personal-data": queries.personal_data_spans,
    "mix": queries.source_mix,
    "urls": queries.url_verdicts,
    "languages": queries.predicted_languages,
    "neighbours": queries.embedding_neighbours,
    "shards": queries.shard_manifest,
    "quality": queries.quality_verdicts,
    "scores": queries.language_model_scores,
    "near-duplicates": queries.near_duplicate_classes,
    "pieces": queries.piece_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, not on a cluster",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="the heap to go with --cores (default: %(default)s)",
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, pages.parquet or embeddings.parquet",
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    options = parser.parse_args(argv)
    spark_conf = {"spark.driver.memory": options.memory} if options.cores else {}
    spark = SparkSession.getActiveSession() or create_session(options.cores, spark_conf)
    JOBS[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
