import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotaflow.operators import commissions as cm
from quotaflow.operators.enrich import build_silver
from quotaflow.plans import jobs
from quotaflow.sources import layers, releases
from quotaflow.sources.tables import read_sources


def values(df):
    return sorted(r[0] for r in df.collect())


def failing(df):
    """Rows of which the last partition fails, so that a write stops half-way."""
    return df.withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")))


def test_a_write_that_stops_half_way_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "gold" / "t")
    assert not layers.layer_exists(spark, path)
    layers.write_layer(spark.range(3), path)
    with pytest.raises(PySparkException):
        layers.write_layer(failing(spark.range(0, 100, 1, 4)), path)
    assert values(layers.read_layer(spark, path)) == [0, 1, 2]
    layers.write_layer(layers.read_layer(spark, path).where("id > 0"), path)
    layers.write_layer(spark.range(7, 8), path, mode="append")
    assert values(layers.read_layer(spark, path)) == [1, 2, 7]
    releases.return_to(spark, path, 1)
    assert values(layers.read_layer(spark, path)) == [0, 1, 2]


def test_tables_change_together_and_only_from_the_current_release(spark, tmp_path):
    root = str(tmp_path)
    first = releases.publish(spark, root, {"a": "a/1", "b": "b/1"})
    second = releases.publish(spark, root, {"b": "b/2"}, first)
    assert second.tables == {"a": "a/1", "b": "b/2"} and releases.current_release(spark, root) == second
    with pytest.raises(releases.ConcurrentReleaseError):
        releases.publish(spark, root, {"a": "a/2"}, first)
    back = releases.return_to(spark, root, 1)
    assert (back.version, back.tables) == (1, first.tables) and releases.publish(spark, root, {"a": "a/3"}).version == 3
    with pytest.raises(ValueError):
        releases.return_to(spark, root, 9)


def test_gold_changes_are_reported_again_after_a_crash(spark, small_dir, tmp_path, monkeypatch):
    s, root = read_sources(spark, small_dir), str(tmp_path)
    old = cm.build_gold(build_silver(s.txns.where("received_at < '2024-06-01'"), s.reps, s.products)).checkpoint()
    new = cm.build_gold(build_silver(s.txns, s.reps, s.products))
    assert {r["change"] for r in jobs.publish_gold(spark, old, root).collect()} == {"added"}
    write = jobs.write_layer

    def crash(df, path, *args, **kwargs):
        if path.endswith("commissions"):
            raise RuntimeError("crash")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_layer", crash)
    with pytest.raises(RuntimeError):
        jobs.publish_gold(spark, new, root)
    monkeypatch.undo()
    wanted = cm.gold_changes(old, new)
    assert jobs.publish_gold(spark, new, root).exceptAll(wanted).isEmpty() and "changed" in {r["change"] for r in wanted.collect()}
    assert jobs.publish_gold(spark, new, root).isEmpty()
