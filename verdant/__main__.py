"""Command line: run one job over a folder of tables and write its result.

    python -m verdant JOB BASE [--out PATH] [--show N]

JOB is a job name such as ``water_refresh`` or ``social_marts_refresh``; BASE
is the folder holding ``<table>.parquet`` inputs. With ``--out`` the result is
written there as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from verdant.plans import catalog, discovery, governance, grid, profiles, release, social, water
from verdant.streaming import ingest
from verdant.streaming import water as water_streaming

MODULES = [water, social, governance, release, grid, catalog, discovery, profiles, ingest, water_streaming]


def jobs() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m verdant", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("base", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from verdant.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    result = available[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
