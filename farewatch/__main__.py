"""Run one job from the command line and write its result.

    python -m farewatch price_alerts /data/fares /data/out/alerts
    python -m farewatch price_alerts_stream /data/topics /data/out/alerts --state /data/live
    python -m farewatch --list

The input folder holds the tables as ``<table>.parquet``; the result is
written as Parquet (or ``--format``) to the output path.  Jobs that keep
state use ``spark.checkpoint.dir``, which the cluster must set.  Jobs that can
be taken up again do so from the folder given as ``--state``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farewatch.plans import jobs as batch_jobs
from farewatch.streaming import jobs as stream_jobs
from farewatch.streaming import history, outbox, replay, run

# Batch and streaming jobs that take (spark, folder) and return a DataFrame.
_STREAM_JOBS = ["subscribers_live", "subscribers_merge", "flights_ingest_stream",
                "requests_ingest_stream", "flight_windows_live", "alerts_upsert"]


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(batch_jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and params[:2] == ["spark", "folder"]:
            found[name] = fn
    for name in _STREAM_JOBS:
        found[name] = getattr(stream_jobs, name)
    for fn in (run.price_alerts_stream, run.alerts_from_first_start, replay.quarantine_replay,
               outbox.alerts_outbox, history.fare_history):
        found[fn.__name__] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--state", help="folder from which a job is taken up again")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.input or not args.output:
        parser.error("give a known job, an input folder and an output path")
    job = registry[args.job]
    kept = {"state_dir": args.state} if args.state else {}
    if kept and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state to be taken up again")
    from farewatch.session import build_session

    spark = build_session(f"farewatch-{args.job}")
    job(spark, args.input, **kept).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
