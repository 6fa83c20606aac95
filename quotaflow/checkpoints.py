"""The shared folder for checkpoints, layer tables and exports."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext.

    It is read from ``spark.checkpoint.dir`` (or a folder already set on the
    context).  When the session names none, a folder under the SQL warehouse
    directory is used; on a cluster, set ``spark.checkpoint.dir`` to storage
    every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_quotaflow_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
