"""The layer jobs: Bronze ingest, Silver and Gold refresh, the quality gate, reports.

Each job reads its inputs where they lie, checks that all of them exist before
writing anything, writes its tables under a root folder, and returns a small
DataFrame describing what it wrote.  Row counts are observed during the writes,
so no table is scanned a second time to count it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotaflow.checkpoints import checkpoint_root
from quotaflow.operators import commissions as cm
from quotaflow.operators import quality as dq
from quotaflow.operators.enrich import build_silver
from quotaflow.operators.profile import require_schemas, schema_check
from quotaflow.plans.workspace import layer_path
from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA, delivered_schema
from quotaflow.sources import releases
from quotaflow.sources.files import CSV_READ_OPTIONS, read_csv
from quotaflow.sources.inference import read_undeclared_csv
from quotaflow.sources.layers import layer_exists, read_layer, write_layer, write_layer_counted
from quotaflow.sources.sqlite import read_sqlite_table
from quotaflow.sources.tables import Sources, conform

COUNTS_SCHEMA = "layer string, table_name string, row_count bigint"


class MissingInputError(RuntimeError):
    """Raised before any write when required inputs are absent; names all of them."""

    def __init__(self, what: str, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing {what}: {', '.join(self.missing)}")


@dataclass(frozen=True)
class SourceSpec:
    """Where a raw source lies and how to read it.

    ``fmt`` is ``parquet``, ``csv`` (a drop of CSV files with a header),
    ``sqlite`` (a table of a single-file database) or ``jdbc``."""

    table_name: str
    fmt: str
    path: str
    schema: StructType
    options: dict = field(default_factory=dict)

    def exists(self, spark: SparkSession) -> bool:
        if self.fmt == "sqlite":
            return os.path.exists(self.path)
        if self.fmt == "jdbc":
            return True
        return layer_exists(spark, self.path, self.fmt)

    def stored_schema(self, spark: SparkSession) -> StructType:
        """The source's own schema, before conforming it to the declared one.

        CSV carries only column names, so its columns take the declared types
        by name and unknown names are read as strings."""
        if self.fmt == "csv":
            header = spark.read.options(**CSV_READ_OPTIONS).csv(self.path).columns
            declared = {f.name: f.dataType for f in self.schema.fields}
            return StructType([StructField(c, declared.get(c, StringType())) for c in header])
        if self.fmt == "sqlite":
            return read_sqlite_table(spark, self.path, self.options.get("table", self.table_name), self.schema).schema
        if self.fmt == "jdbc":
            return spark.read.format("jdbc").options(**self.options).load().schema
        return spark.read.format(self.fmt).options(**self.options).load(self.path).schema

    def as_delivered(self, spark: SparkSession) -> SourceSpec:
        """This source without the arrival columns that it does not hold."""
        return replace(self, schema=delivered_schema(self.schema, self.stored_schema(spark).names))

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "csv":
            return conform(read_csv(spark, self.path, self.stored_schema(spark)), self.schema)
        if self.fmt == "sqlite":
            return read_sqlite_table(spark, self.path, self.options.get("table", self.table_name), self.schema)
        if self.fmt == "jdbc":
            df = spark.read.format("jdbc").options(**self.options).load()
            return conform(df, self.schema)
        return conform(spark.read.format(self.fmt).options(**self.options).load(self.path), self.schema)


# Bronze table names in ingest order, with their declared schemas.
BRONZE_TABLES = [("transactions", TXN_SCHEMA), ("sales_reps", REPS_SCHEMA), ("products", PRODUCTS_SCHEMA)]


def parquet_sources(base_dir: str) -> list[SourceSpec]:
    """Specs for the three sources stored as Parquet tables under ``base_dir``."""
    files = {"transactions": "sales_txns", "sales_reps": "sales_reps", "products": "products"}
    return [
        SourceSpec(name, "parquet", os.path.join(base_dir, f"{files[name]}.parquet"), schema)
        for name, schema in BRONZE_TABLES
    ]


def located_source(name: str, location: str) -> SourceSpec:
    """The source of Bronze table ``name`` at ``FORMAT:PATH``; without a known format, Parquet."""
    fmt, _, path = location.partition(":")
    if fmt not in ("parquet", "csv", "sqlite"):
        fmt, path = "parquet", location
    return SourceSpec(name, fmt, path, dict(BRONZE_TABLES)[name])


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def source_schema_check(spark: SparkSession, sources: Sequence[SourceSpec]) -> DataFrame:
    """Each source's stored columns against its declared schema (see :func:`schema_check`)."""
    declared = {s.table_name: s.schema for s in sources}
    actual = {s.table_name: s.stored_schema(spark) for s in sources}
    return schema_check(spark, declared, actual)


def bronze_ingest(
    spark: SparkSession, sources: Sequence[SourceSpec], root: str, check_schemas: bool = True
) -> DataFrame:
    """Land every source unchanged as ``bronze/<table_name>``, replacing earlier copies.

    All sources are checked first; if any is missing, nothing is written and the
    error names every missing one.  With ``check_schemas`` a missing, extra or
    mistyped column also stops the ingest before any write; only the columns that
    the landing area adds to a transaction may be absent."""
    missing = [f"{s.table_name} ({s.path})" for s in sources if not s.exists(spark)]
    if missing:
        raise MissingInputError("sources", missing)
    sources = [s.as_delivered(spark) for s in sources]
    if check_schemas:
        require_schemas(source_schema_check(spark, sources))
    rows = []
    for s in sources:
        n = write_layer_counted(s.read(spark), layer_path(root, "bronze", s.table_name))
        rows.append(("bronze", s.table_name, n))
    return _counts(spark, rows)


def read_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    missing = [name for name, _ in BRONZE_TABLES if not layer_exists(spark, layer_path(root, "bronze", name))]
    if missing:
        raise MissingInputError("bronze tables", missing)
    stored = {name: read_layer(spark, layer_path(root, "bronze", name)) for name, _ in BRONZE_TABLES}
    return {name: conform(stored[name], delivered_schema(schema, stored[name].columns)) for name, schema in BRONZE_TABLES}


def write_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str, ingested_at=None) -> int:
    silver = build_silver(bronze["transactions"], bronze["sales_reps"], bronze["products"], ingested_at)
    return write_layer_counted(silver, layer_path(root, "silver", "sales_enriched"))


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    path = layer_path(root, "silver", "sales_enriched")
    if not layer_exists(spark, path):
        raise MissingInputError("silver tables", ["sales_enriched"])
    return read_layer(spark, path)


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    path = layer_path(root, "gold", "commissions")
    if not layer_exists(spark, path):
        raise MissingInputError("gold tables", ["commissions"])
    return read_layer(spark, path)


def write_gold(spark: SparkSession, root: str) -> int:
    """Gold from the **stored** Silver, so its plan does not recompute the joins."""
    return write_layer_counted(cm.build_gold(read_silver(spark, root)), layer_path(root, "gold", "commissions"))


def _bronze_counts(spark: SparkSession, bronze: dict[str, DataFrame]) -> list[tuple]:
    return [("bronze", name, bronze[name].count()) for name, _ in BRONZE_TABLES]


def layer_refresh(spark: SparkSession, root: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild Silver from Bronze and Gold from the stored Silver; report every count."""
    bronze = read_bronze(spark, root)
    rows = _bronze_counts(spark, bronze)
    rows.append(("silver", "sales_enriched", write_silver(spark, bronze, root, ingested_at)))
    rows.append(("gold", "commissions", write_gold(spark, root)))
    return _counts(spark, rows)


def quality_gate(spark: SparkSession, root: str, rules: Sequence[dq.Rule] | None = None) -> DataFrame:
    """The suite's verdict on the stored Silver: evaluated, successful, unsuccessful, success."""
    silver = read_silver(spark, root)
    return dq.summarize(dq.evaluate(silver, rules or dq.default_suite()))


GATED_SCHEMA = (
    "evaluated bigint, successful bigint, unsuccessful bigint, success boolean, "
    "gold_published boolean, silver_rows bigint, gold_rows bigint"
)


def gated_refresh(
    spark: SparkSession,
    root: str,
    rules: Sequence[dq.Rule] | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Write Silver, validate the stored Silver, and publish Gold only if every rule passes.

    On a failing verdict any earlier Gold is left as it was."""
    bronze = read_bronze(spark, root)
    silver_rows = write_silver(spark, bronze, root, ingested_at)
    verdict = quality_gate(spark, root, rules).first()
    gold_rows = write_gold(spark, root) if verdict["success"] else None
    row = (
        verdict["evaluated"],
        verdict["successful"],
        verdict["unsuccessful"],
        bool(verdict["success"]),
        bool(verdict["success"]),
        silver_rows,
        gold_rows,
    )
    return spark.createDataFrame([row], GATED_SCHEMA)


REPORT_SCHEMA = "output string, row_count bigint"


def report_paths(root: str) -> dict[str, str]:
    return {
        "commissions_json": os.path.join(root, "exports", "commissions_json"),
        "Commissions": os.path.join(root, "exports", "report", "Commissions"),
        "By Region": os.path.join(root, "exports", "report", "By Region"),
    }


def write_json_records(df: DataFrame, path: str) -> int:
    """JSON Lines in the frame's order, every field present, NULL written as null."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Export the rep report as JSON records and as the two named report tables."""
    gold = read_gold(spark, root)
    report = cm.commission_report(gold)
    paths = report_paths(root)
    n_json = write_json_records(report, paths["commissions_json"])
    n_table = write_layer_counted(report, paths["Commissions"])
    n_region = write_layer_counted(cm.region_summary(report), paths["By Region"])
    rows = [("commissions_json", n_json), ("Commissions", n_table), ("By Region", n_region)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def read_json_records(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def row_count_audit(spark: SparkSession, sources: Sequence[SourceSpec], root: str) -> DataFrame:
    """Counts of each source (observed while landing it) and of Silver and Gold."""
    landed = bronze_ingest(spark, sources, root).collect()
    rows = [("source", r["table_name"], r["row_count"]) for r in landed]
    bronze = read_bronze(spark, root)
    rows.append(("silver", "sales_enriched", write_silver(spark, bronze, root)))
    rows.append(("gold", "commissions", write_gold(spark, root)))
    return _counts(spark, rows)


def write_split(rows: DataFrame, passed: Column, passed_path: str, held_path: str) -> None:
    """Write the rows where ``passed`` is true to one table and all others to another.

    The rows are stored first, so they are worked out once for both tables."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    passed = F.coalesce(passed, F.lit(False))
    write_layer(rows.filter(passed), passed_path)
    write_layer(rows.filter(~passed), held_path)


def publish_gold(spark: SparkSession, gold: DataFrame, root: str) -> DataFrame:
    """Replace the published Gold and return the rep groups whose totals changed.

    The changes are stored before the new Gold is shown to readers.  A run that breaks off
    leaves the published Gold as it was, so the next one reports the same changes; without
    a published Gold every group is new."""
    published, changes = (layer_path(root, "gold", t) for t in ("commissions", "commission_changes"))
    checkpoint_root(spark)
    new = gold.checkpoint()
    old = read_layer(spark, published) if layer_exists(spark, published) else new.limit(0)
    write_layer(cm.gold_changes(old, new), changes)
    write_layer(new, published)
    return read_layer(spark, changes)


SILVER_TABLE, GOLD_TABLE = "silver/sales_enriched", "gold/commissions"


def publish_refresh(
    spark: SparkSession,
    sources: Sources,
    root: str,
    build_gold: Callable[[DataFrame], DataFrame] = cm.build_gold,
    ingested_at: dt.datetime | None = None,
) -> releases.Release:
    """Build Silver and Gold and show both to readers in one step, as the next version of ``root``.

    Gold is built from the stored Silver.  If the run breaks off, readers keep the version
    before; if another refresh was published meanwhile, this one is refused."""
    before = releases.current_release(spark, root)
    silver, gold = releases.new_folder(SILVER_TABLE), releases.new_folder(GOLD_TABLE)
    build_silver(sources.txns, sources.reps, sources.products, ingested_at).write.parquet(os.path.join(root, silver))
    build_gold(spark.read.parquet(os.path.join(root, silver))).write.parquet(os.path.join(root, gold))
    return releases.publish(spark, root, {SILVER_TABLE: silver, GOLD_TABLE: gold}, before)


def read_published(spark: SparkSession, release: releases.Release, root: str, table: str) -> DataFrame:
    """A table as the release has it; all tables read from one release belong together."""
    return spark.read.parquet(os.path.join(root, release.tables[table]))


def undeclared_ingest(spark: SparkSession, path: str, root: str, table_name: str = "transactions") -> DataFrame:
    """Land CSV files without a declared schema in Bronze, and report what each column became.

    ``filled`` counts the landed values, so a value lost to its column's type would show."""
    landed = layer_path(root, "bronze", table_name)
    write_layer(read_undeclared_csv(spark, path), landed)
    rows = read_layer(spark, landed)
    filled = rows.agg(*(F.count(f"`{c}`").alias(str(i)) for i, c in enumerate(rows.columns))).first()
    columns = [(i + 1, name, kind, filled[i]) for i, (name, kind) in enumerate(rows.dtypes)]
    return spark.createDataFrame(columns, "position bigint, column_name string, data_type string, filled bigint")
