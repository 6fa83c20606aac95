"""Cross-source SQL: direct and staged federation agree, staging replaces views, records nest."""

import os
import tempfile

from pyspark.sql import functions as F

from quotaflow.operators import enrich, ranking
from quotaflow.plans import federation, jobs
from quotaflow.sources.tables import read_sources


def _rows(record):
    return [tuple(r) for r in record.first()["rows"]]


def test_direct_and_staged_federation_give_the_top_reps(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.bronze_ingest(spark, jobs.parquet_sources(sf_dir), root)
    jobs.layer_refresh(spark, root)
    s = read_sources(spark, sf_dir)
    direct = federation.federated_top_reps(spark, lambda: jobs.read_silver(spark, root), lambda: s.reps, root)
    assert direct.first()["mode"] == federation.DIRECT_MODE and direct.first()["staged_silver_rows"] is None

    def broken_reps():
        raise RuntimeError("rep database unreachable")

    calls = {"n": 0}

    def flaky_reps():
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("catalog not configured")
        return s.reps

    staged = federation.federated_top_reps(spark, lambda: jobs.read_silver(spark, root), flaky_reps, root)
    head = staged.first()
    assert head["mode"] == federation.STAGED_MODE and head["fallback_used"]
    assert head["staged_silver_rows"] == jobs.read_silver(spark, root).count()
    assert head["staged_rep_rows"] == s.reps.count()
    assert _rows(direct) == _rows(staged)
    expected = ranking.top_reps(enrich.build_silver(s.txns, s.reps, s.products), s.reps).orderBy("position")
    assert _rows(direct) == [tuple(r)[1:] for r in expected.collect()]
    failed = federation.federated_top_reps(spark, lambda: jobs.read_silver(spark, root), broken_reps, root)
    assert failed.first()["mode"] == federation.FAILED_MODE and failed.first()["rows"] == []
    saved = spark.read.json(os.path.join(root, "exports", "federated_top_reps"))
    assert "direct_error" in saved.columns


def test_staging_replaces_the_view_and_turns_nan_into_null(spark, data_root):
    products = read_sources(spark, os.path.join(data_root, "odd")).products
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    federation.typed_staging(spark, products.limit(3), root, view="staged_catalog")
    staged = federation.typed_staging(spark, products, root, view="staged_catalog")
    assert spark.table("staged_catalog").count() == products.count() == staged.count()
    assert staged.filter(F.isnan("margin_pct")).count() == 0
    assert staged.filter(F.col("margin_pct").isNull()).count() == products.filter(
        F.col("margin_pct").isNull() | F.isnan("margin_pct")).count()
