import sqlite3

from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In, IsNotNull, StringStartsWith

from quotaflow.plans import jobs
from quotaflow.schemas import REPS_SCHEMA
from quotaflow.sources import files, inference, sqlite


def test_types_are_inferred_from_all_values(spark, tmp_path):
    header = "n,big,x,day,at,flag,text,none,late,padded"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(header + '\n1,2,1,2024-01-01,2024-01-01T10:00:00Z,true,"a ""b""\nc",,1, 1\n,3000000000,NaN,2024-02-29,2024-01-01,FALSE,7,,2,2\n')
    (tmp_path / "in" / "b.csv").write_text(header + "\n-5,1,1e-3,,,,2024-02-30,,x1,3\n")
    rows = jobs.undeclared_ingest(spark, str(tmp_path / "in"), str(tmp_path / "lake")).collect()
    assert [(r["column_name"], r["data_type"], r["filled"]) for r in rows] == [
        ("n", "int", 2), ("big", "bigint", 3), ("x", "double", 3), ("day", "date", 2), ("at", "timestamp", 2), ("flag", "boolean", 2),
        ("text", "string", 3), ("none", "string", 0), ("late", "string", 3), ("padded", "string", 3)]
    kept = {r["text"] for r in inference.read_undeclared_csv(spark, str(tmp_path / "in")).collect()}
    assert kept == {'a "b"\nc', "7", "2024-02-30"}


def test_csv_files_have_a_bounded_size(spark, tmp_path):
    path = str(tmp_path / "csv")
    files.write_csv(spark.range(0, 100, 1, 1).select(F.col("id").cast("string").alias("id")), path, rows_per_file=30)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4 and files.read_csv(spark, path, "id string").count() == 100


def test_filters_reach_the_database(spark, tmp_path):
    path = str(tmp_path / "reps.db")
    rows = [(f"R{i}", ("O'Neil", "Ana", None)[i % 3], ("SUR", "NORTE", None)[i % 3], "Mid", i if i % 5 else None) for i in range(60)]
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE sales_reps (rep_id TEXT, name TEXT, region TEXT, tier TEXT, quota INTEGER)")
        con.executemany("INSERT INTO sales_reps VALUES (?, ?, ?, ?, ?)", rows)
    reader = sqlite.SqliteTableReader(REPS_SCHEMA, {"path": path, "table": "sales_reps"})
    filters = [IsNotNull(("region",)), EqualTo(("region",), "SUR"), GreaterThan(("quota",), 10), In(("name",), ("O'Neil", "x")), StringStartsWith(("tier",), "M")]
    assert list(reader.pushFilters(filters)) == filters
    sql, values = reader.statement(sqlite.RowRange(1, 60))
    assert '"region" = ?' in sql and '"quota" > ?' in sql and "tier\" =" not in sql and values == [1, 60, "SUR", 10, "O'Neil", "x"]
    assert {r[0] for r in reader.read(sqlite.RowRange(1, 60))} == {r[0] for r in rows if r[2] == "SUR" and (r[4] or 0) > 10}
    table = sqlite.read_sqlite_table(spark, path)
    for test, wanted in ((F.col("name") == "O'Neil", lambda r: r[1] == "O'Neil"), (F.col("region").isNull(), lambda r: r[2] is None),
                         ((F.col("quota") >= 7) & F.col("tier").startswith("M"), lambda r: r[4] is not None and r[4] >= 7)):
        assert sorted(tuple(r) for r in table.where(test).select("rep_id").collect()) == sorted((r[0],) for r in rows if wanted(r))
