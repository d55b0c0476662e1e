"""Run one job from the command line.

    python -m examlens <job> <tables_folder> [--set NAME=VALUE] [--out PATH] [--format parquet|csv|json] [--show N] [--explain]

``--set`` gives a job's own parameters, such as ``--set store_root=/data/facts``.
Without ``--out`` the first rows are printed; ``--explain`` prints the
physical plan (to check pushed filters, pruned columns and exchanges). Jobs are the functions of
:mod:`examlens.jobs`; ``python -m examlens --list`` names them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from examlens import jobs
from examlens.session import local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m examlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a text or time parameter of the job")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = local_session(cores=args.cores, shuffle_partitions=2 * args.cores)
    df = getattr(jobs, args.job)(spark, args.tables, **dict(pair.split("=", 1) for pair in args.set))
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
