"""Rebuilding the compliance history: what every weekly run would have seen, for all weeks at once.

A run sees all pages stored before its week ends and uses the latest fetch of each facility's page. So a fetch counts
from the week it was made, or in which its facility was first listed, to the week before the next fetch. An event was
seen in the weeks of the fetches that hold it. No week has to be run on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caleta.operators.community import utc_day
from caleta.operators.tables import EVENT_IDENTITY, event_identity


def utc_week(ts: Column | str) -> Column:
    """The Monday of a timestamp's week in UTC."""
    return F.date_sub(F.next_day(utc_day(ts), "Mon"), 7)


def last_week_stored(*pages: DataFrame) -> Column:
    """The week of the latest of all stored pages."""
    latest = [p.agg(F.max("retrieved_at")).first()[0] for p in pages]
    return utc_week(F.lit(max((at for at in latest if at is not None), default=None)).cast("timestamp"))


def fetches_in_force(linked_targets: DataFrame, detail_pages: DataFrame, last_week: Column) -> DataFrame:
    """The fetches that weekly runs used: ``url``, ``retrieved_at``, ``first_week``, ``last_week``.

    A fetch that was followed by another in its week, or before its facility was listed, was never used.
    """
    fetches = detail_pages.groupBy("url", utc_week("retrieved_at").alias("week")).agg(
        F.max("retrieved_at").alias("retrieved_at"))
    listed = linked_targets.where(F.col("detail_url").isNotNull()).groupBy(F.col("detail_url").alias("url")).agg(
        F.min(utc_week("retrieved_at")).alias("listed"))
    following = F.lead("week").over(Window.partitionBy("url").orderBy("week"))  # one row per week at most
    return fetches.withColumn("last_week", F.coalesce(F.date_sub(following, 7), last_week)).join(listed, "url").select(
        "url", "retrieved_at", F.greatest("week", "listed").alias("first_week"), "last_week").where("first_week <= last_week")


def event_weeks(events: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every distinct event of the used fetches once, with the first and last week in which a run saw it.

    ``events`` are the event rows of those fetches. Events are told apart as when a weekly run adds only new ones.
    """
    weeks = fetches.select(F.col("url").alias("facility_id"), "retrieved_at", "first_week", "last_week")
    seen = events.join(weeks, ["facility_id", "retrieved_at"]).withColumn("_raw_identity", event_identity())
    first = F.struct("first_week", "position")
    return seen.groupBy(*EVENT_IDENTITY).agg(
        F.min_by("raw", first).alias("raw"), F.min_by("position", first).alias("position"),
        F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week")).drop("_raw_identity")
