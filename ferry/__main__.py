"""Run one ferry job from the command line.

    python -m ferry <module>.<job> <folder> [--out <path>] [--show N]

``<folder>`` holds the landed ``<table>.parquet`` files; the result is
written as parquet to ``--out`` or shown.  Example:
``python -m ferry sync.log_based_sync_job /data/landed --out /data/out/locations``.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="ferry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", help="job as <module>.<function>, e.g. changelog.hot_keys")
    ap.add_argument("folder", help="folder holding the landed <table>.parquet files")
    ap.add_argument("--out", help="write the result here as parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = ap.parse_args(argv)

    from ferry.session import builder

    module, _, name = args.job.rpartition(".")
    fn = getattr(importlib.import_module(f"ferry.jobs.{module}"), name)
    spark = builder(master=args.master).getOrCreate()
    df = fn(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
