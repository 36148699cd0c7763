"""Command line: run a named query or one of the daily jobs.

    python -m salesmart query total_vendas_por_usuario --tables /data/tables --out /data/out
    python -m salesmart build-marts --stage s3a://lake/stage --analytics s3a://lake/analytics \\
        --run-date 2020-01-09
    python -m salesmart validate --analytics s3a://lake/analytics --strict
    python -m salesmart publish --analytics s3a://lake/analytics --serving s3a://lake/serving \\
        --run-date 2020-01-09
    python -m salesmart backfill --tables /data/tables --out s3a://lake/fact_by_run_date

Spark settings (master, ``spark.checkpoint.dir``, ...) come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys

from salesmart.queries import approx, jobs as job_queries, marts, quality, reports, sellers, snapshots
from salesmart.session import build_session

QUERY_MODULES = (marts, reports, quality, snapshots, sellers, job_queries, approx)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", help="write the result as Parquet here instead of printing it")
    b = sub.add_parser("build-marts", help="build the seven mart tables from one day's stage snapshots")
    b.add_argument("--stage", required=True)
    b.add_argument("--analytics", required=True)
    b.add_argument("--run-date", required=True)
    v = sub.add_parser("validate", help="check every declared constraint of the written mart tables")
    v.add_argument("--analytics", required=True)
    v.add_argument("--strict", action="store_true", help="exit with an error when any is broken")
    p = sub.add_parser("publish", help="publish the mart tables atomically to the serving zone")
    p.add_argument("--analytics", required=True)
    p.add_argument("--serving", required=True)
    p.add_argument("--run-date", required=True)
    f = sub.add_parser("backfill", help="rebuild the fact of every snapshot run date")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--run-date", action="append", help="only these run dates (repeatable)")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"salesmart-{args.command}")
    from salesmart.plans import jobs
    from salesmart.schemas import MART_TABLES
    from salesmart.sources.tables import read_table

    if args.command == "query":
        df = find_query(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "build-marts":
        _, report = jobs.build_marts_for_day(spark, args.stage, args.analytics, args.run_date)
        report.show(truncate=False)
    elif args.command == "validate":
        from salesmart.operators.quality import ConstraintViolation, validate_marts

        root = args.analytics.rstrip("/")
        marts = {n: spark.read.parquet(f"{root}/{n}") for n in MART_TABLES}
        try:
            validate_marts(marts, strict=args.strict).show(50, truncate=False)
        except ConstraintViolation as err:
            print(err, file=sys.stderr)
            return 1
    elif args.command == "publish":
        root = args.analytics.rstrip("/")
        version = jobs.publish_marts_atomically(spark, {n: f"{root}/{n}" for n in MART_TABLES},
                                                args.serving, args.run_date)
        print(f"published version {version}")
    elif args.command == "backfill":
        jobs.backfill_fact(read_table(spark, args.tables, "venda_snapshot"), args.out, args.run_date)
    return 0


if __name__ == "__main__":
    sys.exit(main())
