"""Run one job from the command line.

    python -m plaudit <job> <data_dir> [--show N] [--master local[8]]

The data folder holds the tables as ``<table>.parquet``.  The job's result is
printed (``--show`` rows); jobs that write files report where they wrote them
through their returned, re-read tables.
"""

from __future__ import annotations

import argparse

from plaudit.jobs import JOBS
from plaudit.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="plaudit")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).show(args.show, truncate=80)


if __name__ == "__main__":
    main()
