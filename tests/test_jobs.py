"""Layer jobs: early failure naming every missing input, gating, counts and exit statuses."""

import os
import tempfile

import pytest

from quotaflow import cli
from quotaflow.plans import end_to_end, jobs
from quotaflow.sources.layers import layer_exists
from quotaflow.plans.workspace import layer_path


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_names_every_missing_source_and_writes_nothing(spark, small_dir):
    root = _root()
    specs = jobs.parquet_sources(small_dir)
    broken = [specs[0], jobs.SourceSpec("sales_reps", "sqlite", "/nonexistent/reps.db", specs[1].schema),
              jobs.SourceSpec("products", "parquet", "/nonexistent/products.parquet", specs[2].schema)]
    with pytest.raises(jobs.MissingInputError) as err:
        jobs.bronze_ingest(spark, broken, root)
    assert err.value.missing[0].startswith("sales_reps") and err.value.missing[1].startswith("products")
    assert not layer_exists(spark, layer_path(root, "bronze", "transactions"))


def test_refresh_gate_and_report_require_their_inputs(spark):
    root = _root()
    with pytest.raises(jobs.MissingInputError) as err:
        jobs.layer_refresh(spark, root)
    assert err.value.missing == ["transactions", "sales_reps", "products"]
    with pytest.raises(jobs.MissingInputError):
        jobs.quality_gate(spark, root)
    with pytest.raises(jobs.MissingInputError):
        jobs.report_bundle(spark, root)
    assert cli.run(spark, ["gate", "--root", root]) == 1


def test_gated_refresh_keeps_gold_unpublished_on_failure(spark, small_dir):
    root = _root()
    jobs.bronze_ingest(spark, jobs.parquet_sources(small_dir), root)
    row = jobs.gated_refresh(spark, root).first()
    assert row.evaluated == 10 and not row.success and not row.gold_published and row.gold_rows is None
    assert not layer_exists(spark, layer_path(root, "gold", "commissions"))
    assert cli.run(spark, ["gate", "--root", root]) == 1
    assert cli.run(spark, ["gated-refresh", "--root", root]) == 1


def test_refresh_is_repeatable_and_counts_match(spark, small_dir):
    root = _root()
    landed = {r.table_name: r.row_count for r in jobs.bronze_ingest(spark, jobs.parquet_sources(small_dir), root).collect()}
    first = {(r.layer, r.table_name): r.row_count for r in jobs.layer_refresh(spark, root).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in jobs.layer_refresh(spark, root).collect()}
    assert first == second
    assert first[("bronze", "transactions")] == landed["transactions"]
    silver = jobs.read_silver(spark, root)
    assert first[("silver", "sales_enriched")] == silver.count()
    assert first[("gold", "commissions")] == silver.select("rep_id", "name", "region", "tier", "quota").distinct().count()


def test_run_all_stops_at_a_failing_gate_when_gating(spark, small_dir):
    root = _root()
    rows = end_to_end.run_all(spark, jobs.parquet_sources(small_dir), root, gating=True).collect()
    assert [(r.stage, r.ok) for r in rows] == [("bronze_ingest", True), ("layer_refresh", True), ("quality_gate", False)]
    assert rows[1].rows_written == jobs.read_silver(spark, root).count()
    assert not layer_exists(spark, layer_path(root, "gold", "commissions"))
    missing = end_to_end.run_all(spark, [jobs.SourceSpec("transactions", "parquet", "/nonexistent", None)], _root())
    assert [(r.stage, r.ok) for r in missing.collect()] == [("bronze_ingest", False)]


def test_ingest_stops_on_a_mistyped_source(spark, small_dir):
    from quotaflow.operators.profile import SchemaMismatchError
    from quotaflow.schemas import REPS_SCHEMA

    root = _root()
    reps_path = os.path.join(root, "reps_as_text")
    reps = spark.read.parquet(os.path.join(small_dir, "sales_reps.parquet"))
    reps.withColumn("quota", reps["quota"].cast("string")).write.parquet(reps_path)
    specs = jobs.parquet_sources(small_dir)
    specs[1] = jobs.SourceSpec("sales_reps", "parquet", reps_path, REPS_SCHEMA)
    with pytest.raises(SchemaMismatchError):
        jobs.bronze_ingest(spark, specs, root)
    assert not layer_exists(spark, layer_path(root, "bronze", "transactions"))


def test_ingest_from_a_csv_drop_a_sqlite_table_and_parquet(spark, data_root):
    import sqlite3

    from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA
    from quotaflow.sources.files import write_csv
    from quotaflow.sources.tables import read_sources

    odd = os.path.join(data_root, "odd")
    s = read_sources(spark, odd)
    root = _root()
    csv_path = os.path.join(root, "landing", "transactions")
    write_csv(s.txns, csv_path)
    db = os.path.join(root, "landing", "reps.db")
    with sqlite3.connect(db) as con:
        con.execute("CREATE TABLE sales_reps (rep_id TEXT, name TEXT, region TEXT, tier TEXT, quota INTEGER)")
        con.executemany("INSERT INTO sales_reps VALUES (?, ?, ?, ?, ?)", [tuple(r) for r in s.reps.collect()])
    specs = [
        jobs.SourceSpec("transactions", "csv", csv_path, TXN_SCHEMA),
        jobs.SourceSpec("sales_reps", "sqlite", db, REPS_SCHEMA),
        jobs.SourceSpec("products", "parquet", os.path.join(odd, "products.parquet"), PRODUCTS_SCHEMA),
    ]
    assert [jobs.located_source(s.table_name, f"{s.fmt}:{s.path}") for s in specs] == specs
    places = [f"--transactions=csv:{csv_path}", f"--reps=sqlite:{db}", f"--products={specs[2].path}"]
    assert cli.run(spark, ["ingest", "--root", root, *places]) == 0
    assert cli.run(spark, ["ingest", "--root", root, *places[:2]]) == 1
    counts = {r.table_name: r.row_count for r in jobs.bronze_ingest(spark, specs, root).collect()}
    assert counts == {"transactions": s.txns.count(), "sales_reps": s.reps.count(), "products": s.products.count()}
    bronze = jobs.read_bronze(spark, root)
    for name, df in (("transactions", s.txns), ("sales_reps", s.reps), ("products", s.products)):
        assert bronze[name].exceptAll(df).count() == 0 and df.exceptAll(bronze[name]).count() == 0


def test_command_line_run_all_exit_status(spark, small_dir):
    assert cli.run(spark, ["run-all", "--sources", small_dir, "--root", _root()]) == 0
    assert cli.run(spark, ["run-all", "--sources", small_dir, "--root", _root(), "--gating"]) == 1
    root = _root()
    assert cli.run(spark, ["ingest", "--sources", small_dir, "--root", root]) == 0
    assert cli.run(spark, ["refresh", "--root", root]) == 0
    assert cli.run(spark, ["report", "--root", root]) == 0
