"""Time zone names."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def region_zones(spark: SparkSession) -> list[str]:
    """Region zone names that Spark can convert to; the list is the Java runtime's, as Spark's own functions use it."""
    jvm = spark._jvm
    return sorted(jvm.java.lang.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(","))


def zone_or_utc(zone: Column) -> Column:
    """The zone when it is a known region name, else 'UTC' (empty and null included)."""
    return F.when(zone.isin(*region_zones(SparkSession.active())), zone).otherwise(F.lit("UTC"))
