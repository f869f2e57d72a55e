"""Command line: ``python -m supplyscope <command> ...``.

Commands:

* ``refresh DATA_DIR WAREHOUSE`` — full load of the five CSV exports in
  ``DATA_DIR`` into the table store at ``WAREHOUSE`` (staging, cleansed
  tables, marts), printing the stored row counts;
* ``generate OUT_DIR`` — write synthetic CSV exports of the given size;
* ``report NAME TABLES_DIR`` — run one report over staged Parquet tables and
  print it.

An already active session (for example one started by ``spark-submit``) is
used as it is; otherwise a local session is built.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from supplyscope.session import build_session

    return build_session()


def _report(name: str):
    from supplyscope.plans import marts, quality, reports

    for module in (marts, reports, quality):
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplyscope", description="Procurement analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load CSV exports into staging, cleansed tables and marts")
    refresh.add_argument("data_dir")
    refresh.add_argument("warehouse")
    refresh.add_argument("--delimiter", default=",")
    refresh.add_argument("--encoding", default="utf-8")
    gen = sub.add_parser("generate", help="write synthetic CSV exports")
    gen.add_argument("out_dir")
    gen.add_argument("--suppliers", type=int, default=500)
    gen.add_argument("--departments", type=int, default=16)
    gen.add_argument("--contracts", type=int, default=1500)
    gen.add_argument("--lines", type=int, default=100_000)
    gen.add_argument("--receipts", type=int, default=120_000)
    gen.add_argument("--seed", type=int, default=42)
    rep = sub.add_parser("report", help="run one report over staged Parquet tables")
    rep.add_argument("name")
    rep.add_argument("tables_dir")
    rep.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "refresh":
        from supplyscope.plans.pipeline import full_refresh
        from supplyscope.sources.tables import TableStore

        full_refresh(spark, args.data_dir, TableStore(spark, args.warehouse), delimiter=args.delimiter, encoding=args.encoding).show(20, False)
    elif args.command == "generate":
        from supplyscope.plans.generate import generate_csv

        generate_csv(
            spark,
            args.out_dir,
            n_suppliers=args.suppliers,
            n_departments=args.departments,
            n_contracts=args.contracts,
            n_po_lines=args.lines,
            n_receipts=args.receipts,
            seed=args.seed,
        ).show(20, False)
    else:
        _report(args.name)(spark, args.tables_dir).show(args.rows, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
