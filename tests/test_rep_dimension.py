"""Rep dimension: normalisation, identity clusters against a brute-force union-find, tier grid."""

import os

from quotaflow.operators import reps as reps_ops
from quotaflow.sources.tables import read_sources


def _brute_clusters(rows):
    ids = sorted({r[0] for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_attrs = {}
    for rid, name, region, tier, quota in rows:
        if None in (name, region, tier, quota):
            continue
        by_attrs.setdefault((name, region, tier, quota), []).append(rid)
    for members in by_attrs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_identity_clusters_match_union_find(spark):
    # Made-up reps: two chains linked through shared attribute sets, plus singletons.
    rows = [
        ("A", "x", "N", "Mid", 1), ("B", "x", "N", "Mid", 1), ("B", "y", "S", "Mid", 2),
        ("C", "y", "S", "Mid", 2), ("D", "z", "S", "Mid", 3), ("E", None, "S", "Mid", 3),
        ("F", "w", "N", "Senior", 4), ("G", "w", "N", "Senior", 4), ("H", "q", None, None, None),
        ("C", "v", "C", "Junior", 9), ("I", "v", "C", "Junior", 9),
    ]
    df = spark.createDataFrame(rows, "rep_id string, name string, region string, tier string, quota bigint")
    got = {r.rep_id: (r.cluster_id, r.cluster_size) for r in reps_ops.rep_identity_clusters(df).collect()}
    assert got == _brute_clusters(rows)


def test_identity_clusters_on_dirty_reps(spark, data_root):
    reps = read_sources(spark, os.path.join(data_root, "odd")).reps
    rows = [tuple(r) for r in reps.collect()]
    got = {r.rep_id: (r.cluster_id, r.cluster_size) for r in reps_ops.rep_identity_clusters(reps).collect()}
    assert got == _brute_clusters(rows)


def test_normalising_twice_changes_nothing(spark, data_root):
    reps = read_sources(spark, os.path.join(data_root, "odd")).reps
    once = reps_ops.normalized_reps(reps)
    twice = reps_ops.normalized_reps(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    clean = reps_ops.rep_dimension_clean(reps)
    assert clean.count() == clean.dropDuplicates().count()
    assert {r.tier for r in clean.collect()} >= {"Junior", "Mid", "Senior"}
