"""Physical-plan checks: pushdown, pruning, join strategy, top-n, no Python in the hot path."""

import contextlib
import io
import os
import tempfile

import pytest

from quotaflow.operators import commissions as cm
from quotaflow.operators import enrich, feed, profile, quality as dq, ranking
from quotaflow.plans import jobs
from quotaflow.sources.layers import read_layer, write_layer
from quotaflow.sources.tables import read_sources

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return read_sources(spark, small_dir)


@pytest.fixture(scope="module")
def bronze_root(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.bronze_ingest(spark, jobs.parquet_sources(small_dir), root)
    return root


def test_status_filter_and_columns_reach_the_stored_scan(spark, bronze_root):
    bronze = jobs.read_bronze(spark, bronze_root)
    gold = cm.build_gold(enrich.build_silver(bronze["transactions"], bronze["sales_reps"], bronze["products"]))
    plan = plan_of(gold)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,closed)]" in plan
    assert "ReadSchema: struct<txn_id:string,rep_id:string,product_id:string,amount:double,status:string>" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(b in plan for b in BANNED)


def test_pruned_silver_scan_reads_three_columns(spark, sources):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "silver")
    write_layer(enrich.build_silver(sources.txns, sources.reps, sources.products), path)
    plan = plan_of(read_layer(spark, path).select("txn_id", "rep_id", "amount"))
    assert "ReadSchema: struct<rep_id:string,txn_id:string,amount:double>" in plan


def test_top_reps_is_a_top_n_not_a_full_sort(sources):
    silver = enrich.build_silver(sources.txns, sources.reps, sources.products)
    plan = plan_of(ranking.top_reps(silver, sources.reps))
    assert "TakeOrderedAndProject" in plan
    assert not any(b in plan for b in BANNED)


def test_suite_is_one_pass_plus_one_grouping(sources):
    silver = enrich.build_silver(sources.txns, sources.reps, sources.products)
    plan = plan_of(dq.evaluate(silver, dq.default_suite()))
    assert not any(b in plan for b in BANNED)
    assert plan.count("Scan parquet") == 6  # three tables, each listed in the tree and in the details


def test_a_dimension_beyond_the_size_limit_is_not_broadcast(spark, sources):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = plan_of(enrich.build_silver(sources.txns, sources.reps, sources.products))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_top_reps_add_up_sales_before_the_rep_join(spark, bronze_root, sources):
    jobs.layer_refresh(spark, bronze_root)
    plan = ranking.top_reps(jobs.read_silver(spark, bronze_root), sources.reps)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join Inner" in line)
    assert any("Aggregate [rep_id" in line for line in lines[join:])


def test_latest_versions_are_grouped_only_after_their_one_shuffle(sources):
    plan = plan_of(feed.txn_latest_version(sources.txns))
    tree = plan[:plan.index("(1) ")]
    assert tree.count("Exchange") == 1 and "Aggregate" not in tree[tree.index("Exchange"):]


def test_distinct_values_are_counted_from_scans_of_one_column(sources):
    plan = plan_of(profile.profile_table("products", sources.products))
    assert all(f"ReadSchema: struct<{f.name}:{f.dataType.simpleString()}>" in plan for f in sources.products.schema.fields)
