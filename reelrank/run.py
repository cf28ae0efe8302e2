"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit run_job.py plans.reports.movie_avg_rating /data/movielens /out/avg
    python -m reelrank.run plans.quality.domain_violations /data/movielens /out/domains

The job is named by its module path under ``reelrank`` and its function name; it is called
with the session and the table folder, and its DataFrame is written with ``mode``.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    module, _, func = name.rpartition(".")
    return getattr(importlib.import_module(f"reelrank.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.reports.genre_counts")
    parser.add_argument("tables", help="folder holding ratings.parquet, movies.parquet, ...")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from reelrank.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"reelrank {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    resolve(args.job)(spark, args.tables).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
