"""Command-line entry for the layer jobs; the exit status carries the verdict.

    python -m quotaflow.cli ingest  --sources DIR --root LAKE
    python -m quotaflow.cli refresh --root LAKE
    python -m quotaflow.cli gate    --root LAKE          # 0 when every rule passes, else 1
    python -m quotaflow.cli gated-refresh --root LAKE    # publishes Gold only on a pass
    python -m quotaflow.cli report  --root LAKE
    python -m quotaflow.cli run-all --sources DIR --root LAKE [--gating]

``--sources`` is a folder of Parquet source tables (``sales_txns``,
``sales_reps``, ``products``).  A source that lies elsewhere is named on its own,
as ``csv:PATH``, ``sqlite:PATH`` or ``parquet:PATH``:

    python -m quotaflow.cli ingest --root LAKE --transactions csv:/landing/sales \\
        --reps sqlite:/data/reps.db --products parquet:/data/products.parquet

A missing input gives exit status 1 and a
message naming every missing table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quotaflow.plans import end_to_end, jobs


# Option for a single source -> its Bronze table.
SOURCE_OPTIONS = {"transactions": "transactions", "reps": "sales_reps", "products": "products"}


def _sources(args: argparse.Namespace) -> list[jobs.SourceSpec]:
    specs = {s.table_name: s for s in jobs.parquet_sources(args.sources)} if args.sources else {}
    for option, table in SOURCE_OPTIONS.items():
        if location := getattr(args, option):
            specs[table] = jobs.located_source(table, location)
    if missing := [option for option, table in SOURCE_OPTIONS.items() if table not in specs]:
        raise jobs.MissingInputError("locations (--sources, or one each) of", missing)
    return [specs[table] for table in SOURCE_OPTIONS.values()]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quotaflow")
    p.add_argument("command", choices=["ingest", "refresh", "gate", "gated-refresh", "report", "run-all"])
    p.add_argument("--root", required=True, help="folder of the layer tables")
    p.add_argument("--sources", help="folder of the raw Parquet sources")
    for name in SOURCE_OPTIONS:
        p.add_argument(f"--{name}", metavar="FORMAT:PATH", help=f"where the {name} lie, if not under --sources")
    p.add_argument("--gating", action="store_true", help="publish Gold only when the suite passes")
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    try:
        if args.command == "ingest":
            jobs.bronze_ingest(spark, _sources(args), args.root).show()
            return 0
        if args.command == "refresh":
            jobs.layer_refresh(spark, args.root).show()
            return 0
        if args.command == "gate":
            verdict = jobs.quality_gate(spark, args.root).first()
            print(dict(verdict.asDict()))
            return 0 if verdict["success"] else 1
        if args.command == "gated-refresh":
            row = jobs.gated_refresh(spark, args.root).first()
            print(dict(row.asDict()))
            return 0 if row["success"] else 1
        if args.command == "report":
            jobs.report_bundle(spark, args.root).show()
            return 0
        stages = end_to_end.run_all(spark, _sources(args), args.root, args.gating).collect()
        for s in stages:
            print(dict(s.asDict()))
        return 0 if all(s["ok"] for s in stages) and len(stages) == len(end_to_end.STAGES) else 1
    except jobs.MissingInputError as error:
        print(str(error), file=sys.stderr)
        return 1


def main() -> int:
    spark = SparkSession.builder.appName("quotaflow").getOrCreate()
    return run(spark, sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main())
