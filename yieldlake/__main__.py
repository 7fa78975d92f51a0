"""Run one job by name and write its result as Parquet.

    spark-submit --py-files yieldlake.zip -m yieldlake report_sections /data/funds /out/report
    python -m yieldlake screen /data/funds /out/picks --as-of 2021-03-17

The session comes from ``spark-submit`` (or a local one); ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from yieldlake import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="yieldlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet for the input tables")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--as-of", help="as-of date (yyyy-mm-dd) for jobs that take one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"yieldlake {args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    fn(spark, args.root, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
