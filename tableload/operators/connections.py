"""Connections between flights of one carrier: those that the schedule offers, and those that delays break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST, LONGEST = 30, 180
DAY = 24 * 60


def clock_minutes(time: Column) -> Column:
    """Minutes after midnight of a clock time HHMM; null for numbers that are none."""
    valid = (time >= 0) & (time <= 2359) & (time == F.floor(time)) & (time % 100 < 60)
    return F.when(valid, F.floor(time / 100) * 60 + time % 100).cast("bigint")


def scheduled_day(flight_id: Column) -> Column:
    """The day that a flight id names between its first two hyphens, counted from 1970; null without a valid one."""
    digits = F.regexp_extract(flight_id, r"\A[^-]*-([0-9]{8})-", 1)
    return F.unix_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")).cast("bigint")


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per carrier and airport: connections offered, those missed, and those with an unknown delay.

    A connection leaves 30 to 180 minutes after the first flight lands, and does not
    go back to where that came from.  Repeated rows count once; flights without a
    day, a carrier, both airports and both clock times are left out.

    Flights with equal times and delays are counted before they are joined, and the
    join is on the carrier, the airport and a stretch of three hours, so that its
    groups do not grow with the number of days.
    """
    day, leaves, lands = scheduled_day(F.col("_id")), clock_minutes(F.col("crsdeptime")), clock_minutes(F.col("crsarrtime"))
    timed = (
        flights.distinct()
        .select(
            "carrier", "origin", "dest", "depdelay", "arrdelay",
            (day * DAY + leaves).alias("leaves"),
            (day * DAY + lands + F.when(lands < leaves, DAY).otherwise(0)).alias("lands"),
        )
        .dropna(subset=["carrier", "origin", "dest", "leaves", "lands"])
    )

    def delay(column: str) -> Column:
        return F.nanvl(column, F.lit(None).cast("double")).alias(column)

    first = timed.groupBy("carrier", F.col("dest").alias("airport"), F.col("origin").alias("from"), "lands", delay("arrdelay")).agg(
        F.count("*").alias("arriving")
    )
    stretches = F.sequence(F.floor((F.col("lands") + SHORTEST) / LONGEST), F.floor((F.col("lands") + LONGEST) / LONGEST))
    second = timed.groupBy("carrier", F.col("origin").alias("airport"), F.col("dest").alias("to"), "leaves", delay("depdelay")).agg(
        F.count("*").alias("leaving")
    )
    pairs = (
        first.withColumn("stretch", F.explode(stretches))
        .join(second.withColumn("stretch", F.floor(F.col("leaves") / LONGEST)), ["carrier", "airport", "stretch"])
        .where((F.col("leaves") - F.col("lands")).between(SHORTEST, LONGEST) & (F.col("from") != F.col("to")))
    )
    number = F.col("arriving") * F.col("leaving")
    late = F.col("lands") + F.col("arrdelay") > F.col("leaves") + F.col("depdelay")
    return pairs.groupBy("carrier", "airport").agg(
        F.sum(number).alias("connections"),
        F.sum(F.when(late, number).otherwise(0)).alias("missed"),
        F.sum(F.when(late.isNull(), number).otherwise(0)).alias("unknown"),
    )
