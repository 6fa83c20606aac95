"""Join conditions on composite keys where NULL matches NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str] | None = None) -> Column:
    """``left.k <=> right.k`` for every key; Spark plans it as an equi-join."""
    cond = None
    for k, rk in zip(keys, right_keys or keys):
        term = left[k].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond
