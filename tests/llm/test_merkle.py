import hashlib
import random

from pyspark.sql import functions as F

from quotaflow.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for every leaf the sibling digests from the leaf up."""
    level, paths, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for leaf, place in enumerate(places):
            run, slot = runs[place // fanout], place % fanout
            paths[leaf] = paths[leaf] + run[:slot] + run[slot + 1:]
            places[leaf] = place // fanout
        level = [sha(*run) for run in runs]
    return level[0], paths


def plain_manifest(rows, fanout):
    groups = {}
    for key, group, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in groups[g]], fanout) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names], fanout)
    return sorted((str(key), str(g), digest, trees[g][0], root, "".join(path + upper[names.index(g)]))
                  for g in names for (key, digest), path in zip(groups[g], trees[g][1]))


def test_manifest_equals_trees_built_one_by_one(spark):
    rng = random.Random(3)
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 40, "B": 65, "one": 1}
    rows = [(rng.choice([None, *range(90)]), g, sha(str(rng.randrange(60)))) for g, n in sizes.items() for _ in range(n)]
    # A column named like a result, and one named like a column that the operator uses itself.
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], "id long, src string, leaf string, root string, place int")
    for fanout in (2, 4, 16):
        found = merkle.manifest(frame, "src", "id", "leaf", fanout)
        assert found.columns == ["id", "src", "leaf", "place", "subroot", "root", "path"]
        got = found.select("id", "src", "leaf", "subroot", "root", merkle.siblings(F.col("path")), merkle.fold(F.col("leaf"), F.col("path")).alias("folded"),
                           merkle.fold(F.lit(sha("another")), F.col("path")).alias("forged")).collect()
        assert sorted(tuple(map(str, r[:6])) for r in got) == plain_manifest(rows, fanout)
        assert all(r["folded"] == r["root"] != r["forged"] for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    frame = spark.createDataFrame([(None, None, sha("x"))], "id long, src string, leaf string")
    row = merkle.manifest(frame, "src", "id", "leaf").first()
    assert row["subroot"] == row["root"] == sha("x") and row["path"] == []
    assert merkle.manifest(frame.limit(0), "src", "id", "leaf").count() == 0


def test_row_digest_tells_nulls_and_bounds_apart(spark):
    frame = spark.createDataFrame([(1, "é", None), (None, "", "-"), (12, "a", "b"), (1, "2a", "b")], "a long, b string, c string")
    got = [r[0] for r in frame.select(merkle.row_digest([F.col(c) for c in "abc"])).collect()]
    assert got == [sha("1:1", "2:é", "-"), sha("-", "0:", "1:-"), sha("2:12", "1:a", "1:b"), sha("1:1", "2:2a", "1:b")]
