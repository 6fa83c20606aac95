"""Layer tables (Bronze, Silver, Gold) addressed by path.

Parquet is the default format.  Each overwrite goes to a folder of its own and is then
released in one step (see :mod:`quotaflow.sources.releases`), so readers see the old table
until the new one is whole, and a job may read the path that it replaces.  ``fmt="delta"``
passes through to a Delta Lake installation where one is on the classpath.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from quotaflow.sources import releases

DEFAULT_FORMAT = "parquet"


def write_layer(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Replace (or append to) the table at ``path``.

    Readers see a replacement once it is whole; rows appended to a table join its
    current version."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt != DEFAULT_FORMAT or mode != "overwrite":
        return writer.save(location(df.sparkSession, path, fmt))
    before, folder = releases.current_release(df.sparkSession, path), releases.new_folder()
    writer.save(os.path.join(path, folder))
    releases.publish(df.sparkSession, path, {"": folder}, before)


def write_layer_counted(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> int:
    """Write like :func:`write_layer` and return the number of rows written.

    The count is an observed metric of the write itself, so the input is
    scanned once."""
    obs = Observation()
    write_layer(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt, mode, partition_by)
    return int(obs.get["rows"])


def location(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """The folder with the current version of the table at ``path``.

    A table that was not written by :func:`write_layer` has no versions and lies at ``path``."""
    release = releases.current_release(spark, path) if fmt == DEFAULT_FORMAT else None
    return os.path.join(path, release.tables[""]) if release else path


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(location(spark, path, fmt))


def layer_exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """True when ``path`` holds a readable table."""
    try:
        read_layer(spark, path, fmt).schema
    except AnalysisException:
        return False
    return True
