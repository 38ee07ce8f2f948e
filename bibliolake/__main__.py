"""Run one job over a data folder from the command line.

    python -m bibliolake top_authors /data/folder --local 8      # show the result
    python -m bibliolake author_table /data/folder --out /out/authors --format parquet
    python -m bibliolake top_k_authors /data/folder --arg k=25
    python -m bibliolake load_dump_files /landing/dumps --arg out_dir=/store   # raw files to a store
    python -m bibliolake --list                                  # every job, one line each
    spark-submit --py-files bibliolake.zip bibliolake/__main__.py top_k_authors /data/folder

With ``--local N`` a local session with N cores is started; otherwise the session comes from
the launcher (``spark-submit`` settings or Spark's defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from bibliolake.plans import jobs


def job_names() -> list[str]:
    """Public functions of :mod:`bibliolake.plans.jobs` that take ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bibliolake", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36} {doc[0] if doc else ''}")
        return 0
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder of the tables, or of raw dump files for load_dump_files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--local", type=int, help="start a local session with this many cores")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, such as k=25 for top_k_authors or out_dir=/store")
    args = parser.parse_args(argv)
    params = {}
    for item in args.arg:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value

    if args.local:
        from bibliolake.session import build_session

        spark = build_session(f"local[{args.local}]", shuffle_partitions=args.local)
    else:
        spark = SparkSession.builder.appName(f"bibliolake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
