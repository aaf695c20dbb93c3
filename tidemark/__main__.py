"""Command line: run one named job over a data folder, or the candle service.

    python -m tidemark <job> <data_dir> [--out PATH] [--show N] [--work PATH]
    python -m tidemark serve <data_dir> --work PATH

With ``--out`` the result is written as Parquet; otherwise ``--show`` rows
(default 20) are printed.  ``python -m tidemark list`` lists the jobs.  A
streaming job called again with the same ``--work`` folder reads only what has
landed since.  ``serve`` keeps candles current from ``<data_dir>/ws_frames.parquet``
until it is interrupted, and goes on from there the next time.
"""

from __future__ import annotations

import argparse

from tidemark.plans.catalog import JOBS
from tidemark.plans.tables import table_path
from tidemark.session import build_session
from tidemark.streaming.service import CandleService


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", help="job name, 'list' or 'serve'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--work", help="folder for a streaming job's results and checkpoint")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(JOBS):
            print(name)
        return
    if args.data_dir is None:
        parser.error("data_dir is required")
    if args.job == "serve" and args.work is None:
        parser.error("serve needs --work")
    spark = build_session(args.master)
    if args.job == "serve":
        service = CandleService(spark, table_path(args.data_dir, "ws_frames"), args.work)
        service.start()
        try:
            service.wait()
        except KeyboardInterrupt:
            service.stop()
        return
    df = JOBS[args.job].run(spark, args.data_dir, **({"work": args.work} if args.work else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
