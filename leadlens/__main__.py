"""Run one leadlens job from the command line and write its result.

    python -m leadlens <job> <source_dir> <output_dir> [--format parquet|csv|json]
    python -m leadlens --list

``<job>`` is the name of a job function in ``leadlens.plans``, for example
``country_conversion_pareto`` or ``segment_cost_grid_sweep``.  The session's
``spark.checkpoint.dir`` must name a shared folder; jobs write their own
tables, models and checkpoints below it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leadlens.plans import cost_jobs, lead_jobs, profile_jobs, propensity_jobs, sales_jobs, source_jobs

MODULES = (lead_jobs, cost_jobs, profile_jobs, propensity_jobs, sales_jobs, source_jobs)


def jobs() -> dict:
    """Every public plan function of ``(spark, source_dir)`` that returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_source = [p.name for p in params[:2]] == ["spark", "source_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_source and rest_optional and signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir or not args.output_dir:
        parser.error(f"give a job from --list, a source folder and an output folder (got {args.job!r})")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"leadlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
