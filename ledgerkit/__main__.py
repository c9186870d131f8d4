"""Run one report job from the command line.

    python -m ledgerkit period_jobs.year_to_date /data/extracts --output /data/reports/ytd
    python -m ledgerkit segment_jobs.segment_summary /data/extracts --show 20

The job is ``<module>.<function>`` under ``ledgerkit.plans``; it reads the
source extracts under ``base_dir``. With ``--output`` the result is written
as Parquet to that path (replacing what is there); otherwise the first
``--show`` rows are printed as a preview.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from ledgerkit.session import get_session


def resolve(job: str):
    module_name, _, func_name = job.partition(".")
    if not func_name:
        raise SystemExit(f"job must be <module>.<function>, got {job!r}")
    module = importlib.import_module(f"ledgerkit.plans.{module_name}")
    func = getattr(module, func_name, None)
    if func is None or not callable(func):
        raise SystemExit(f"no job {func_name!r} in ledgerkit.plans.{module_name}")
    return func


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> under ledgerkit.plans, e.g. period_jobs.year_to_date")
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each source extract")
    parser.add_argument("--as-of", help="report date yyyy-mm-dd, for jobs that take one")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to preview when not writing (default 20)")
    args = parser.parse_args(argv)

    func = resolve(args.job)
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(func).parameters:
            raise SystemExit(f"{args.job} takes no report date")
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    spark = get_session(app_name=f"ledgerkit {args.job}")
    df = func(spark, args.base_dir, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
