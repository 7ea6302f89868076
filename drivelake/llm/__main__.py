"""Run one corpus job on a data set, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from drivelake.llm import queries
from drivelake.session import create_session
from drivelake.sources.scratch import releasing_scratch

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_rules,
        queries.quality_grades,
        queries.line_dedup,
        queries.substring_dedup,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.token_round_trip,
        queries.shared_openings,
        queries.spelling_variants,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="drivelake.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="a folder of <table>.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or create_session()
    with releasing_scratch(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
