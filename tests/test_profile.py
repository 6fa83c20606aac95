"""Column profiles against a brute-force count; schema checks find missing, extra and mistyped columns."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quotaflow.operators import profile
from quotaflow.schemas import SOURCE_SCHEMAS, TXN_SCHEMA
from quotaflow.sources.tables import read_sources


def test_profile_matches_brute_force(spark, data_root):
    reps = read_sources(spark, os.path.join(data_root, "odd")).products
    rows = [tuple(r) for r in reps.collect()]
    got = {r.column_name: r for r in profile.profile_table("products", reps).collect()}
    for i, f in enumerate(reps.schema.fields):
        values = [r[i] for r in rows]
        present = [v for v in values if v is not None]
        nans = [v for v in present if isinstance(v, float) and math.isnan(v)]
        plain = [v for v in present if not (isinstance(v, float) and math.isnan(v))]
        distinct = len(set(plain)) + (1 if nans else 0)
        g = got[f.name]
        assert (g.rows, g.nulls, g.distinct_values) == (len(values), len(values) - len(present), distinct)
        if f.dataType.simpleString() == "double":
            assert g.nans == len(nans)
            assert float(g.min_value) == pytest.approx(min(plain)) and float(g.max_value) == pytest.approx(max(plain))
        else:
            assert g.nans is None and (g.min_value, g.max_value) == (min(plain), max(plain))


def test_schema_check_reports_each_difference(spark):
    actual = dict((k, v) for k, v in SOURCE_SCHEMAS.items())
    odd = spark.createDataFrame([], TXN_SCHEMA).drop("note").withColumn("amount", F.col("amount").cast("string"))
    actual["sales_txns"] = odd.withColumn("extra", F.lit(1)).schema
    rows = {(r.table_name, r.column_name): r for r in profile.schema_check(spark, SOURCE_SCHEMAS, actual).collect()}
    assert rows[("sales_txns", "note")].actual_type is None and not rows[("sales_txns", "note")].ok
    assert rows[("sales_txns", "extra")].expected_type is None and not rows[("sales_txns", "extra")].ok
    assert (rows[("sales_txns", "amount")].expected_type, rows[("sales_txns", "amount")].actual_type) == ("double", "string")
    assert rows[("sales_reps", "quota")].ok
    with pytest.raises(profile.SchemaMismatchError):
        profile.require_schemas(profile.schema_check(spark, SOURCE_SCHEMAS, actual))
    profile.require_schemas(profile.schema_check(spark, SOURCE_SCHEMAS, SOURCE_SCHEMAS))
