"""Commission rate by rep tier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commission rate per tier, matched exactly (case and spaces matter).
TIER_RATES: dict[str, float] = {"Senior": 0.08, "Mid": 0.06}
# Rate for every other tier: Junior, unknown, differently spelt or NULL.
DEFAULT_RATE = 0.04


def tier_rate(
    tier: str | Column = "tier",
    rates: Mapping[str, float] = TIER_RATES,
    default: float = DEFAULT_RATE,
) -> Column:
    """CASE on the exact tier string; anything unmatched, NULL included, gets ``default``."""
    tier = F.col(tier) if isinstance(tier, str) else tier
    expr = None
    for name, rate in rates.items():
        cond = tier == F.lit(name)
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))
