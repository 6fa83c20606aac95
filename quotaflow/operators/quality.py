"""Declarative data-quality rules evaluated as Spark aggregates.

A rule passes only with zero unexpected rows.  NaN counts as NULL throughout.
All row rules of a suite are evaluated in one aggregate pass; a uniqueness rule
needs its own grouped count, where partial aggregation absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

NOT_NULL = "not_null"
BETWEEN = "between"
IN_SET = "in_set"
PAIR_GREATER = "pair_greater"
UNIQUE = "unique"
STDEV = "stdev"


@dataclass(frozen=True)
class Rule:
    """One expectation on a column (or, for ``pair_greater``, on two columns)."""

    kind: str
    column: str
    other: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_name(self) -> str:
        return f"{self.column}>{self.other}" if self.kind == PAIR_GREATER else self.column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column_name}"


def not_null(column: str) -> Rule:
    return Rule(NOT_NULL, column)


def between(column: str, min_value: float, max_value: float) -> Rule:
    return Rule(BETWEEN, column, min_value=float(min_value), max_value=float(max_value))


def in_set(column: str, values: Sequence[str]) -> Rule:
    return Rule(IN_SET, column, values=tuple(values))


def pair_greater(a: str, b: str) -> Rule:
    return Rule(PAIR_GREATER, a, other=b)


def unique(column: str) -> Rule:
    return Rule(UNIQUE, column)


def stdev_between(column: str, min_value: float, max_value: float) -> Rule:
    return Rule(STDEV, column, min_value=float(min_value), max_value=float(max_value))


# Default bounds of the Silver suite.
RATE_RANGE = (0.04, 0.08)
AMOUNT_RANGE = (0.0, 100000.0)
COMMISSION_RANGE = (0.0, 10000.0)
KNOWN_TIERS = ("Junior", "Mid", "Senior")
COMMISSION_STDEV_RANGE = (0.0, 5000.0)


def default_suite(
    rate_range=RATE_RANGE,
    amount_range=AMOUNT_RANGE,
    commission_range=COMMISSION_RANGE,
    tiers: Sequence[str] = KNOWN_TIERS,
) -> list[Rule]:
    """The ten Silver rules, in suite order."""
    return [
        not_null("rep_id"),
        not_null("product_id"),
        not_null("amount"),
        not_null("commission_amt"),
        between("commission_rate", *rate_range),
        between("amount", *amount_range),
        in_set("tier", tiers),
        pair_greater("amount", "commission_amt"),
        unique("txn_id"),
        between("commission_amt", *commission_range),
    ]


def _value(df: DataFrame, name: str) -> Column:
    """The column with NaN read as NULL (only floating columns can hold NaN)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def unexpected(df: DataFrame, rule: Rule) -> Column:
    """Row predicate: True when the row is unexpected for a row-level rule."""
    v = _value(df, rule.column)
    if rule.kind == NOT_NULL:
        return v.isNull()
    if rule.kind == BETWEEN:
        return v.isNotNull() & ~v.between(F.lit(rule.min_value), F.lit(rule.max_value))
    if rule.kind == IN_SET:
        return v.isNotNull() & ~v.isin(list(rule.values))
    if rule.kind == PAIR_GREATER:
        w = _value(df, rule.other)
        one_null = v.isNull() != w.isNull()
        return one_null | (v.isNotNull() & w.isNotNull() & (v <= w))
    raise ValueError(f"{rule.kind} is not a row-level rule")


RESULT_SCHEMA = (
    "rule_order bigint, rule string, column_name string, element_count bigint, "
    "unexpected_count bigint, success boolean"
)


def _unique_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: element_count (all rows) and u, the rows whose non-null value occurs in
    more than one row.  Both come from one grouped count over the column."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col(column).isNotNull() & (F.col("n") > 1)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("u"),
    )


def _result_rows(counts: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(i).cast("long").alias("rule_order"),
            F.lit(r.kind).alias("rule"),
            F.lit(r.column_name).alias("column_name"),
            F.col("_n").cast("long").alias("element_count"),
            F.col(f"_u{i}").cast("long").alias("unexpected_count"),
        )
        for i, r in rules
    ]
    return counts.select(F.inline(F.array(*structs)))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One result row per rule: rule_order, rule, column_name, counts and success.

    With at most one uniqueness rule, everything comes from a single scan: rows
    are first counted per value of the unique column, carrying the per-value
    counts of every row rule, and a second, global aggregate adds them up.
    Partial aggregation keeps a hot value (or NULL) from loading one task."""
    numbered = [(i, r) for i, r in enumerate(rules, 1) if r.kind != STDEV]
    row_rules = [(i, r) for i, r in numbered if r.kind != UNIQUE]
    unique_rules = [(i, r) for i, r in numbered if r.kind == UNIQUE]
    if not numbered:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    row_counts = [F.count_if(unexpected(df, r)).alias(f"_u{i}") for i, r in row_rules]
    if len(unique_rules) == 1:
        (ui, ur), = unique_rules
        per_value = df.groupBy(ur.column).agg(F.count(F.lit(1)).alias("_k"), *row_counts)
        repeated = F.col(ur.column).isNotNull() & (F.col("_k") > 1)
        counts = per_value.agg(
            F.coalesce(F.sum("_k"), F.lit(0)).alias("_n"),
            *[F.coalesce(F.sum(f"_u{i}"), F.lit(0)).alias(f"_u{i}") for i, _ in row_rules],
            F.coalesce(F.sum(F.when(repeated, F.col("_k"))), F.lit(0)).alias(f"_u{ui}"),
        )
        out = _result_rows(counts, sorted(numbered))
    else:
        parts = []
        if row_rules:
            parts.append(_result_rows(df.agg(F.count(F.lit(1)).alias("_n"), *row_counts), row_rules))
        for i, r in unique_rules:
            parts.append(
                _unique_counts(df, r.column).select(
                    F.lit(i).cast("long").alias("rule_order"),
                    F.lit(r.kind).alias("rule"),
                    F.lit(r.column_name).alias("column_name"),
                    "element_count",
                    F.col("u").alias("unexpected_count"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return out.withColumn("success", F.col("unexpected_count") == 0).select(
        "rule_order", "rule", "column_name", "element_count", "unexpected_count", "success"
    )


def stdev_result(df: DataFrame, rule: Rule) -> DataFrame:
    """Spread rule: the sample standard deviation and whether it lies in the bounds."""
    obs = F.stddev_samp(_value(df, rule.column))
    return df.agg(obs.alias("observed_value")).select(
        F.lit(rule.column).alias("column_name"),
        "observed_value",
        F.lit(rule.min_value).alias("min_value"),
        F.lit(rule.max_value).alias("max_value"),
        F.coalesce(
            F.col("observed_value").between(F.lit(rule.min_value), F.lit(rule.max_value))
            & ~F.isnan("observed_value"),
            F.lit(False),
        ).alias("success"),
    )


def summarize(results: DataFrame) -> DataFrame:
    """evaluated, successful, unsuccessful and success over a rule-result table."""
    return results.agg(
        F.count(F.lit(1)).cast("long").alias("evaluated"),
        F.count_if("success").cast("long").alias("successful"),
    ).select(
        "evaluated",
        "successful",
        (F.col("evaluated") - F.col("successful")).alias("unsuccessful"),
        (F.col("evaluated") == F.col("successful")).alias("success"),
    )


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` held by more than one row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(column, F.lit(True).alias(f"_dup_{column}"))
    )


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row with ``failed_rules``: sorted distinct '<rule>:<column>' labels it breaks.

    A uniqueness rule joins the rows back to the repeated values; that join is an
    equi-join on the rule column, planned by Spark with adaptive skew splitting."""
    out = df
    flags = []
    for r in rules:
        if r.kind == STDEV:
            continue
        if r.kind == UNIQUE:
            out = out.join(duplicated_values(df, r.column), r.column, "left")
            flags.append(F.when(F.col(f"_dup_{r.column}"), F.lit(r.label)))
        else:
            flags.append(F.when(unexpected(df, r), F.lit(r.label)))
    failed = F.array_sort(F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull())))
    drop = [f"_dup_{r.column}" for r in rules if r.kind == UNIQUE]
    return out.withColumn("failed_rules", failed).drop(*drop)


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with the labels of the rules they break."""
    return with_failed_rules(df, rules).filter(F.size("failed_rules") > 0)


# Rules that apply to raw transactions, before enrichment.
def raw_suite(amount_range=AMOUNT_RANGE) -> list[Rule]:
    return [
        not_null("txn_id"),
        not_null("rep_id"),
        not_null("product_id"),
        not_null("amount"),
        between("amount", *amount_range),
        unique("txn_id"),
    ]
