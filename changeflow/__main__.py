"""Command line: run one job over an input folder.

    python -m changeflow list
    python -m changeflow replicate_shipments /data/cdc --out /data/out/shipments
    python -m changeflow consumer_lag /data/cdc --show 20

The session is the one ``spark-submit`` provides (or a local one); ``spark.checkpoint.dir``
must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import ddl_jobs, log_jobs, replication_jobs, review_jobs, stream_jobs, typing_jobs


def available_jobs() -> dict:
    jobs = {}
    for module in (ddl_jobs, log_jobs, replication_jobs, review_jobs, stream_jobs, typing_jobs):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow", description="Run a changeflow job over an input folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="input folder with the change log tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder; known jobs: {', '.join(sorted(jobs))}")
    from pyspark.sql import SparkSession

    from .session import build_session
    spark = SparkSession.getActiveSession() or build_session(f"changeflow-{args.job}")
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
