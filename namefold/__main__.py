"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files namefold.zip --conf spark.checkpoint.dir=<shared folder> \\
        namefold/__main__.py <job> <folder with the input tables> <output folder>

or, on one machine, ``python -m namefold <job> <input folder> <output folder>``.

``<job>`` is the name of a job function in :mod:`namefold.plans` (for example
``standard_name_mapping`` or ``survey_idf_job``). Under ``spark-submit`` the
cluster's settings are used as they are; run directly with ``python -m``, a
local session is started.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from namefold.plans import (audit_jobs, lexicon_jobs, load_jobs, official_jobs, resolution_jobs, standardization_jobs,
                            stream_jobs, survey_jobs)
from namefold.session import local_session

PLAN_MODULES = (survey_jobs, official_jobs, lexicon_jobs, audit_jobs, resolution_jobs, standardization_jobs, stream_jobs,
                load_jobs)


def find_job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="namefold", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--store", help="folder in which the similarity and linking jobs share stored tables")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if os.environ.get("SPARK_ENV_LOADED") or SparkSession.getActiveSession() is not None:
        spark = SparkSession.builder.getOrCreate()
    else:
        spark = local_session()
    shared = {"store": args.store} if args.store else {}
    job(spark, args.input_dir, **shared).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
