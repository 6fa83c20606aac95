"""Where jobs keep their layer tables and checkpoints.

Layer tables, exports and stream checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Each job run takes a fresh
sub-folder, so runs never overwrite one another and nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from quotaflow.checkpoints import checkpoint_root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "quotaflow", f"{job}-{uuid.uuid4().hex[:12]}")


def layer_path(root: str, layer: str, table: str) -> str:
    """Path of a layer table: ``<root>/<layer>/<table>``."""
    return os.path.join(root, layer, table)
