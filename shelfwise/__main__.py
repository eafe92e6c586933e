"""Command line: run one named job over a staging folder.

    python -m shelfwise core_books /data/staging --out /data/exports/core_books
    python -m shelfwise refresh_core /data/staging --warehouse /data/warehouse

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise.plans import jobs
from shelfwise.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run a book-curation job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("staging_root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="warehouse folder for refresh_core and compare_snapshots")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"shelfwise-{args.job}")
    kwargs = {}
    if args.warehouse and "warehouse_root" in inspect.signature(getattr(jobs, args.job)).parameters:
        kwargs["warehouse_root"] = args.warehouse
    df = getattr(jobs, args.job)(spark, args.staging_root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
