"""Run one job from the command line (or through spark-submit).

    python -m podium refresh_speaker_rating_for_id --tables /data/conf --param speaker_id=7
    spark-submit --master yarn -m ... podium/__main__.py top_sessions --tables s3a://bucket/conf \\
        --param n=10 --output s3a://bucket/reports/top_sessions

The job's result is written as Parquet to ``--output`` (a new folder), or
its first rows are printed when no output is given.
"""

from __future__ import annotations

import argparse
import json

from podium.plans import (accounts, activity, approx, attendance, digests, nightly, notifications, ratings, recommend, registrations,
                          reports, streams)
from podium.session import build_session

JOBS = {
    name: getattr(module, name)
    for module in (ratings, digests, registrations, notifications, reports, activity, approx, recommend, streams, attendance,
                   nightly, accounts)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "base_dir")
}


def parse_param(text: str) -> tuple[str, object]:
    """``key=value``; the value is read as JSON when it parses (numbers, lists), else as text."""
    key, _, raw = text.partition("=")
    try:
        return key, json.loads(raw)
    except json.JSONDecodeError:
        return key, raw


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description="Run a conference analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--output", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"podium-{args.job}")
    result = JOBS[args.job](spark, args.tables, **dict(parse_param(p) for p in args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
