"""Forecast of monthly commissions per rep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numeric import nan_to_null

FORECAST_START, HISTORY_START, FORECAST_MONTHS = dt.date(2024, 10, 1), dt.date(2023, 1, 1), 3


def commission_forecast(silver: DataFrame, start: dt.date = FORECAST_START, since: dt.date = HISTORY_START, months: int = FORECAST_MONTHS) -> DataFrame:
    """Per rep and month from ``start`` on: the expected commission, and what it came to.

    The forecast is the rep's median month since the first sale, months without sales
    counting as 0.  Few large sales make up much of a rep's commission; a mean follows them
    and misses most months by more.  Sales from ``start`` on are no part of it.
    """
    begin, first = F.lit(since), F.lit(start)
    number = F.months_between(F.trunc("date", "month"), F.trunc(begin, "month")).cast("int")
    begins = (start.year - since.year) * 12 + start.month - since.month
    monthly = (
        silver.where(F.col("rep_id").isNotNull() & (F.col("date") >= begin) & (F.col("date") < F.add_months(first, months)))
        .groupBy("rep_id", number.alias("n")).agg(F.coalesce(F.sum(nan_to_null("commission_amt")), F.lit(0.0)).alias("earned"))
    )
    known = monthly.groupBy("rep_id").agg(
        F.min("n").alias("first"), F.map_from_entries(F.collect_list(F.struct("n", "earned"))).alias("earned")).where(F.col("first") < begins)

    def earned(n):
        return F.coalesce(F.try_element_at("earned", n), F.lit(0.0))

    history = F.array_sort(F.transform(F.sequence("first", F.lit(begins - 1)), earned))
    middle = (F.get(history, F.floor((F.size(history) - 1) / 2).cast("int")) + F.get(history, F.floor(F.size(history) / 2).cast("int"))) / 2
    return known.select("rep_id", "earned", middle.alias("forecast"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")).select(
        "rep_id", F.add_months(first, F.col("ahead")).alias("month"), "forecast", earned(F.col("ahead") + begins).alias("actual"))
