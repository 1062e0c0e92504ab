"""Run one job from the command line and write or show its result.

    python -m tidecast <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a job function of ``tidecast.plans`` (``python -m tidecast --list`` lists
them). With ``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed. The session is taken from ``spark-submit`` or created locally.
"""

from __future__ import annotations

import argparse
import inspect

from tidecast.plans import backtests, models, panel, pos, prices, quality, runs, streams, training

MODULES = (panel, pos, backtests, runs, prices, quality, training, models, streams)


def jobs() -> dict:
    """Public functions of the plans modules whose first two parameters are spark, data_dir."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "load_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidecast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir (see --list)")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tidecast-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
