"""Readings that depart sharply from what the same sensor sent just before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_hour


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - F.lit(n - 1), F.lit(1)), n)


def _median(values: Column, n: int) -> Column:
    """The smallest of ``n`` values with at least half of them at or below it."""
    return F.element_at(F.sort_array(values), (n + 1) // 2)


def _judged(base: Column, n: int) -> Column:
    """An array with the ``median`` and ``spread`` of ``base``; empty if that has fewer than ``n`` values.

    Each step is bound to a name inside the expression.  As columns, Spark would put the median's whole
    expression wherever it is used, and so sort the values again for each distance.
    """
    full = F.filter(F.array(base), lambda values: F.size(values) == n)
    medians = F.transform(full, lambda values: F.struct(values.alias("values"), _median(values, n).alias("median")))
    return F.transform(medians, lambda x: F.struct(
        x["median"].alias("median"), _median(F.transform(x["values"], lambda v: F.abs(v - x["median"])), n).alias("spread")))


def sensor_anomalies(readings: DataFrame, n: int = 20, k: float = 6) -> DataFrame:
    """Readings further than ``k`` spreads from the median of the sensor's ``n`` readings before.

    The spread is the median distance of those ``n`` values from their median, so single outliers
    hardly move it; after a constant stretch any other value is flagged.  Readings with fewer than
    ``n`` before them are not judged, and later arrivals change no earlier verdict.

    Windows run inside (sensor, hour) partitions.  Each hour starts from the last values of
    the hours before it, so a sensor that sends much of the traffic is spread over many tasks.
    ``readings`` is read twice; pass a checkpointed one where it is costly.
    """
    rows = readings.where(F.col("sensor") != "").select(
        "sensor", "msg_id", "arrival_ts", "value", utc_hour(F.col("arrival_ts")).alias("hour"))
    in_hour = Window.partitionBy("sensor", "hour").orderBy("arrival_ts", "msg_id")
    ends = rows.withColumns({
        "tail": F.collect_list("value").over(in_hour.rowsBetween(1 - n, 0)),
        "next": F.lead("msg_id").over(in_hour),
    }).where("next is null")
    hours = Window.partitionBy("sensor").orderBy("hour").rowsBetween(-n, -1)
    carried = ends.select("sensor", "hour", _last(F.flatten(F.collect_list("tail").over(hours)), n).alias("carried"))

    before = rows.withColumn("own", F.collect_list("value").over(in_hour.rowsBetween(-n, -1)))
    base = _last(F.concat("carried", "own"), n)
    # The outer form: the other would compute everything once more to see which arrays are empty.
    judged = before.join(carried, ["sensor", "hour"]).select("sensor", "msg_id", "arrival_ts", "value", F.inline_outer(_judged(base, n)))
    return judged.where(F.abs(F.col("value") - F.col("median")) > F.lit(float(k)) * F.col("spread")).select(
        "sensor", "msg_id", "arrival_ts", "value", "median", "spread")
