"""Run one job from the command line and write its result.

    python -m gridmeter JOB DATA_DIR [--out PATH] [--format parquet] [--param NAME=VALUE ...]

``JOB`` is a function of :mod:`gridmeter.jobs` (for example
``monthly_energy_flow``).  Parameters are passed as keyword arguments;
values are read as integers or floats when they look like numbers.
Without ``--out`` the first rows are printed.  Under ``spark-submit`` the
cluster's session is used; the recommended adaptive-execution settings of
:mod:`gridmeter.session` are applied on top.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from gridmeter import jobs
from gridmeter.session import configure


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Command-line arguments of a job run."""
    parser = argparse.ArgumentParser(prog="gridmeter", description="Run a metering job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one job and write or print its result; returns the exit status."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = configure(SparkSession.builder.appName(f"gridmeter-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
