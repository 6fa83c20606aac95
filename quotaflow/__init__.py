"""quotaflow: sales-incentive analytics on Spark.

The library turns a raw transaction feed, a rep master and a product catalog
into Bronze, Silver and Gold tables, computes tiered, margin-based commissions
and quota attainment, validates the data with declarative quality rules, and
publishes reports.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code runs on a laptop or a cluster.
"""

from quotaflow.schemas import PRODUCTS_SCHEMA, REPS_SCHEMA, TXN_SCHEMA

__all__ = ["PRODUCTS_SCHEMA", "REPS_SCHEMA", "TXN_SCHEMA"]
