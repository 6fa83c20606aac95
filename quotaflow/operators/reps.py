"""The rep dimension: conformed attributes, identity clusters, the tier grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.schemas import REP_ATTRIBUTES

CANONICAL_TIERS = ("Junior", "Mid", "Senior")


def normalized_reps(reps: DataFrame) -> DataFrame:
    """Trimmed text, single spaces inside names, upper-case regions, canonical tiers.

    Names keep their case and accents.  Applying it twice changes nothing."""
    tier = F.trim("tier")
    canonical = None
    for t in CANONICAL_TIERS:
        cond = F.lower(tier) == F.lit(t.lower())
        canonical = F.when(cond, F.lit(t)) if canonical is None else canonical.when(cond, F.lit(t))
    return reps.select(
        F.trim("rep_id").alias("rep_id"),
        F.regexp_replace(F.trim("name"), " {2,}", " ").alias("name"),
        F.upper(F.trim("region")).alias("region"),
        canonical.otherwise(tier).alias("tier"),
        F.col("quota"),
    )


def rep_dimension_clean(reps: DataFrame) -> DataFrame:
    """Distinct normalised rep rows, each with the number of versions of its rep_id."""
    rows = normalized_reps(reps).distinct()
    versions = rows.groupBy("rep_id").agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(versions, "rep_id").select("rep_id", *REP_ATTRIBUTES, "versions")


def rep_identity_clusters(reps: DataFrame) -> DataFrame:
    """Connected components of rep ids linked by an equal, fully non-null attribute set.

    The graph is bipartite: rep ids on one side, attribute sets on the other.
    Labels start as the rep id; each round an attribute set takes the smallest
    label of its members and each rep id the smallest label of its sets, until
    no label changes.  No pairs are formed, so a large attribute group costs one
    grouped minimum, not a quadratic edge list.  Each round is checkpointed to
    keep the plan short."""
    checkpoint_root(reps.sparkSession)
    nodes = reps.select("rep_id").distinct()
    member = (
        reps.filter(F.col("name").isNotNull() & F.col("region").isNotNull() & F.col("tier").isNotNull()
                    & F.col("quota").isNotNull())
        .select("rep_id", *REP_ATTRIBUTES)
        .distinct()
    )
    labels = nodes.withColumn("label", F.col("rep_id")).checkpoint(eager=True)
    while True:
        set_label = member.join(labels, "rep_id").groupBy(*REP_ATTRIBUTES).agg(F.min("label").alias("set_label"))
        offered = member.join(set_label, REP_ATTRIBUTES).groupBy("rep_id").agg(F.min("set_label").alias("offer"))
        updated = (
            labels.join(offered, "rep_id", "left")
            .select("rep_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                    (F.coalesce(F.col("offer") < F.col("label"), F.lit(False))).alias("_changed"))
            .checkpoint(eager=True)
        )
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("rep_id", F.col("label").alias("cluster_id"), "cluster_size")


def tier_region_mix(reps: DataFrame) -> DataFrame:
    """Distinct rep ids per region and exact tier, one column per tier plus other and total.

    Rows are first reduced to distinct (region, rep_id) with one flag per tier
    cell, so each count is a plain sum without distinct aggregates."""
    tier = F.col("tier")
    per_rep = reps.groupBy("region", "rep_id").agg(
        F.max((tier == "Junior").cast("int")).alias("j"),
        F.max((tier == "Mid").cast("int")).alias("m"),
        F.max((tier == "Senior").cast("int")).alias("s"),
        F.max(F.coalesce(~tier.isin(*CANONICAL_TIERS), F.lit(True)).cast("int")).alias("o"),
    )
    return per_rep.groupBy("region").agg(
        F.coalesce(F.sum("j"), F.lit(0)).cast("long").alias("junior"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("mid"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("senior"),
        F.sum("o").cast("long").alias("other"),
        F.count(F.lit(1)).alias("total"),
    )
