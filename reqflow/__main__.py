"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        -m reqflow daily_cycle /data/charity /data/out/status_feed

Any public job of ``reqflow.jobs`` can be named; ``--list`` shows them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reqflow.jobs import accounts, cycle, followup, fulfilment, records, worklist

_MODULES = (worklist, accounts, fulfilment, followup, records, cycle)


def available_jobs() -> dict:
    """Public ``(spark, folder)`` functions of the job modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reqflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the job's result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("give a known job, an input folder and an output folder")
    from reqflow.session import build_session, ensure_checkpoint_dir
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or build_session()
    ensure_checkpoint_dir(spark)
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
