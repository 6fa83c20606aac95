"""Invariants: partition independence, Gold sums equal Silver's, reruns change only the audit time."""

import os
import tempfile

from pyspark.sql import functions as F

from quotaflow.operators import commissions as cm
from quotaflow.operators import enrich
from quotaflow.plans import jobs
from quotaflow.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from quotaflow.sources.tables import read_sources


def _rounded(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) and v == v else ("nan" if isinstance(v, float) else v)
                         for v in r))
    return sorted(out, key=lambda t: tuple((x is not None, str(x)) for x in t))


def test_gold_does_not_depend_on_partitioning(spark, data_root):
    s = read_sources(spark, os.path.join(data_root, "odd"))
    a = cm.build_gold(enrich.build_silver(s.txns, s.reps, s.products))
    b = cm.build_gold(enrich.build_silver(s.txns.repartition(7), s.reps.repartition(3), s.products.repartition(5)))
    assert _rounded(a, GOLD_COLUMNS) == _rounded(b, GOLD_COLUMNS)


def test_gold_totals_equal_silver_totals(spark, data_root):
    s = read_sources(spark, os.path.join(data_root, "odd"))
    silver = enrich.build_silver(s.txns, s.reps, s.products)
    gold = cm.build_gold(silver)
    clean = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    left = silver.agg(F.sum(clean), F.count("txn_id")).first()
    right = gold.agg(F.sum(F.nanvl(F.col("total_sales"), F.lit(None).cast("double"))), F.sum("num_transactions")).first()
    nan_groups = gold.filter(F.isnan("total_sales")).count()
    assert right[1] == left[1]
    if nan_groups == 0:
        assert abs(left[0] - right[0]) <= 1e-9 * abs(left[0])


def test_rerun_changes_only_ingested_at(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.bronze_ingest(spark, jobs.parquet_sources(small_dir), root)
    jobs.layer_refresh(spark, root)
    cols = [c for c in SILVER_COLUMNS if c != "ingested_at"]
    first_rows = _rounded(jobs.read_silver(spark, root), cols)
    stamps = {r[0] for r in jobs.read_silver(spark, root).select("ingested_at").distinct().collect()}
    jobs.layer_refresh(spark, root)
    assert _rounded(jobs.read_silver(spark, root), cols) == first_rows
    assert len(stamps) == 1
