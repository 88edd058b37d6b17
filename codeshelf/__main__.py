"""Run one named job from the command line.

    python -m codeshelf <job> <data_dir> [--output PATH] [--show N]

``data_dir`` holds the input Parquet tables. With ``--output`` the job's rows are written
there as Parquet (the folder must not exist yet); otherwise the first ``--show`` rows are
printed. The Spark session comes from the environment (``spark-submit`` settings or a
local session).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from codeshelf import jobs


# Helpers of the jobs module that take (spark, data_dir) but return no job result.
_NOT_JOBS = {"loaded_tables"}


def available_jobs() -> dict:
    """Public functions of ``codeshelf.jobs`` that take ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in _NOT_JOBS:
            continue
        params = inspect.signature(fn).parameters.values()
        required = [p.name for p in params if p.default is inspect.Parameter.empty]
        if required == ["spark", "data_dir"]:
            out[name.removesuffix("_job")] = fn
    for name in ("load_icd10cm", "load_poa_exempt", "load_icd10pcs", "load_hcpcs", "load_ncci_mue", "load_ncci_ptp"):
        out[name] = getattr(jobs, name)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its rows."""
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m codeshelf", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the rows to this new Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"codeshelf-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.output:
        df.write.parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
