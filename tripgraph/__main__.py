"""Command line: ``python -m tripgraph <job> <data_dir> [--show N] [--master URL]``.

``follow_folder`` also needs ``--landing-dir`` and ``--state-dir``.
"""

from __future__ import annotations

import argparse
import inspect

from tripgraph import jobs
from tripgraph.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripgraph", description="Run one tripgraph job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--landing-dir", help="follow_folder: where new Parquet files land")
    parser.add_argument("--state-dir", help="follow_folder: shared folder that keeps trips and outputs between runs")
    parser.add_argument("--keep-running", action="store_true", help="follow_folder: wait for more files")
    args = parser.parse_args(argv)
    options = {}
    if args.job == "follow_folder":
        if not (args.landing_dir and args.state_dir):
            parser.error("follow_folder needs --landing-dir and --state-dir")
        options = {"landing_dir": args.landing_dir, "state_dir": args.state_dir, "keep_running": args.keep_running}
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
