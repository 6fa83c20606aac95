"""Every stage in order, from raw sources to the federated top reps.

Stages: Bronze ingest, layer refresh, quality gate, report bundle, category
summary export and federated top reps.  A stage that raises an error is logged and
reported as failed, and the run stops there.  With ``gating`` on, Gold is published only after the
suite passes on the stored Silver, and a failing verdict ends the run; with it
off, a failing verdict is reported but the run goes on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import quality as dq
from quotaflow.plans import federation, jobs

LOG = logging.getLogger(__name__)
STAGES = [
    "bronze_ingest",
    "layer_refresh",
    "quality_gate",
    "report_bundle",
    "category_summary_export",
    "federated_top_reps",
]
RUN_SCHEMA = "stage_order bigint, stage string, ok boolean, rows_written bigint"


def run_all(
    spark: SparkSession,
    sources: Sequence[jobs.SourceSpec],
    root: str,
    gating: bool = False,
    rules: Sequence[dq.Rule] | None = None,
) -> DataFrame:
    """Run the stages in order; one output row per stage reached."""
    rows: list[tuple] = []
    rules = rules or dq.default_suite()

    def record(stage: str, ok: bool, written):
        rows.append((STAGES.index(stage) + 1, stage, ok, written if ok else None))
        return ok

    def attempt(stage: str, work) -> bool:
        try:
            written = work()
        except Exception:
            LOG.exception("stage %s failed", stage)
            return record(stage, False, None)
        return record(stage, True, written)

    def bronze():
        counts = jobs.bronze_ingest(spark, sources, root).collect()
        return sum(r["row_count"] for r in counts)

    def refresh():
        bronze_tables = jobs.read_bronze(spark, root)
        silver_rows = jobs.write_silver(spark, bronze_tables, root)
        if gating:
            return silver_rows
        return silver_rows + jobs.write_gold(spark, root)

    if not attempt("bronze_ingest", bronze) or not attempt("layer_refresh", refresh):
        return spark.createDataFrame(rows, RUN_SCHEMA)

    try:
        verdict = jobs.quality_gate(spark, root, rules).first()
    except jobs.MissingInputError:
        record("quality_gate", False, None)
        return spark.createDataFrame(rows, RUN_SCHEMA)
    if gating:
        if not verdict["success"]:
            record("quality_gate", False, None)
            return spark.createDataFrame(rows, RUN_SCHEMA)
        jobs.write_gold(spark, root)
    rows.append((3, "quality_gate", True, None))

    def bundle():
        out = jobs.report_bundle(spark, root).collect()
        return next(r["row_count"] for r in out if r["output"] == "Commissions")

    def export():
        products = next(s for s in sources if s.table_name == "products").read(spark)
        federation.category_summary_export(spark, products, root)
        return 1

    def federated():
        reps = next(s for s in sources if s.table_name == "sales_reps")
        record_df = federation.federated_top_reps(
            spark, lambda: jobs.read_silver(spark, root), lambda: reps.read(spark), root
        )
        if not record_df.first()["success"]:
            raise RuntimeError("neither direct nor staged federation answered")
        return 1

    for stage, work in (("report_bundle", bundle), ("category_summary_export", export),
                        ("federated_top_reps", federated)):
        if not attempt(stage, work):
            break
    return spark.createDataFrame(rows, RUN_SCHEMA)
