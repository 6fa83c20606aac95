"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves.  Those of a group (a source, say) form a tree of their own, and the
roots of these trees are the leaves of the tree above.  Every level is a self-join: the
first node of each run works out the places of its siblings, fetches their digests and
emits the parent.  Proofs are handed down from the root, so that what lies above a run is
joined once for the run and not once for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.functions.scans import grouped_rank

FANOUT = 16


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 in lower-case hex of the values, each as its UTF-8 length, ``:`` and text; null is ``-``."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)).cast("binary"), 256)


def _hex(digests: Column) -> Column:
    """The digests of an array as one text."""
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(
        F.concat(_hex(step["before"]), below, _hex(step["after"])).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """The sibling digests of a path as one text, from the leaf up and from left to right."""
    return _hex(F.flatten(F.transform(path, lambda step: F.concat(step["before"], step["after"]))))


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Per run of siblings: ``tree``, ``parent`` (its place one level up) and the digests in order."""
    first = nodes.where(F.col("place") % fanout == 0)
    sought = first.select("tree", F.expr(f"place div {fanout}").alias("parent"),
                          F.explode(F.sequence("place", F.col("place") + fanout - 1)).alias("place"))
    return (
        sought.join(nodes, ["tree", "place"]).groupBy("tree", "parent")
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests"))
    )


def _alone() -> Column:
    """True for a run that is all that is left of its tree: its node is the tree's root."""
    return (F.col("parent") == 0) & (F.size("digests") == 1)


def _step(slot: Column) -> Column:
    """The path's step out of a run: the siblings before and after ``slot``, or nothing from a root."""
    digests = F.col("digests")
    step = F.struct(F.slice(digests, 1, slot).alias("before"), F.slice(digests, slot + 2, F.size(digests)).alias("after"))
    return F.when(_alone(), F.slice(F.array(step), 1, 0)).otherwise(F.array(step))


def _trees(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level from the leaves up, and the root of each tree.

    ``leaves`` has ``tree``, ``place`` (from 0 in each tree) and ``digest``.
    """
    last = leaves.agg(F.max("place")).first()[0] or 0
    levels, nodes = [], leaves
    while last or not levels:
        runs = _runs(nodes, fanout).checkpoint()
        whole = F.unhex(F.sha2(_hex(F.col("digests")).cast("binary"), 256))
        nodes = runs.select("tree", F.col("parent").alias("place"), F.when(_alone(), F.col("digests")[0]).otherwise(whole).alias("digest"))
        levels.append(runs)
        last //= fanout
    return levels, nodes


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with what ``tops`` says of their tree, and with the ``path`` up to the root.

    ``tops`` has ``tree`` and ``above``, a struct whose ``path`` goes on from the tree's root.
    """
    above = tops.withColumn("parent", F.lit(0).cast("long"))
    for level, runs in reversed(list(enumerate(levels))):
        known = runs.join(above, ["tree", "parent"])
        if level:
            slots = F.sequence(F.lit(0), F.size("digests") - 1)
            above = (
                known.withColumn("slot", F.explode(slots))
                .select("tree", (F.col("parent") * fanout + F.col("slot")).alias("parent"),
                        F.col("above").withField("path", F.concat(_step(F.col("slot")), "above.path")).alias("above"))
            )
    slot = (F.col("place") % fanout).cast("int")
    return (
        leaves.withColumn("parent", F.expr(f"place div {fanout}")).join(known, ["tree", "parent"])
        .select(*leaves.columns, F.col("above").withField("path", F.concat(_step(slot), "above.path")).alias("above"))
    )


def manifest(rows: DataFrame, group: str, order: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``; columns of these names are replaced.

    In each group the leaves follow ``order``, nulls first, and rows equal in it follow
    their digests, so the root hangs on the rows alone.  While a level has several nodes,
    every ``fanout`` consecutive ones become their hash; the last run may be shorter.  The
    groups' roots, ordered by the bytes of ``group`` with null first, become ``root`` in the
    same way.  ``digest`` is lower-case hex and may not be null.  ``path`` holds, from the
    leaf up, the siblings before and after; it is empty for a row that is alone.  Repeated
    rows are leaves of their own, and an empty table has no root.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.unhex(digest).alias("digest"), F.col(order).alias("key"), F.struct("*").alias("row"),
                         F.monotonically_increasing_id().alias("tie"))
    by = [F.col("key").asc_nulls_first(), F.col("digest").asc(), F.col("tie").asc()]
    leaves = grouped_rank(packed, ["tree"], by).select("tree", (F.col("rank") - 1).alias("place"), "digest", "row").checkpoint()
    levels, roots = _trees(leaves.drop("row"), fanout)
    roots = roots.select(F.lit("").alias("top"), "tree", "digest")
    placed = grouped_rank(roots, ["top"], [F.col("tree").asc()]).select(
        F.col("top").alias("tree"), (F.col("rank") - 1).alias("place"), "digest", F.col("tree").alias("name")).checkpoint()
    upper, root = _trees(placed.drop("name"), fanout)
    no_steps = F.slice(F.array(F.struct(F.array("digest").alias("before"), F.array("digest").alias("after"))), 1, 0)
    summit = root.select("tree", F.struct(F.lower(F.hex("digest")).alias("root"), no_steps.alias("path")).alias("above"))
    tops = _with_paths(placed, upper, summit, fanout).select(
        F.col("name").alias("tree"), F.col("above").withField("subroot", F.lower(F.hex("digest"))).alias("above")).checkpoint()
    told = _with_paths(leaves, levels, tops, fanout)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return told.select(*kept, "above.subroot", "above.root", "above.path")
