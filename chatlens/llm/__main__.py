"""Run a ready-made training-data job on a data folder, and store its result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from chatlens.llm.queries import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m chatlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument("result", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    args.job(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
