"""Community reports from the public form: daily counts for the map, and insert-only ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.config import LAT_RANGE, LON_RANGE
from caleta.functions.parsing import in_bounds

REPORT_COLUMNS = (
    "id",
    "happened_at",
    "report_type",
    "notes",
    "reporter_name",
    "lat",
    "lon",
    "reported_to_directemar",
    "created_at",
)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def normalized_report_type(c: Column | str = "report_type") -> Column:
    """Trimmed, lower-cased report type; empty becomes null, unknown words stay as they are."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(t != F.lit(""), t)


def daily_report_counts(submissions: DataFrame) -> DataFrame:
    """Reports per UTC day and report type after dropping exact double submissions.

    ``n_located`` counts reports whose position lies inside the country's box.
    Exact repeats are removed with a partial aggregation, so even a report
    submitted very many times is merged map-side.
    """
    unique = submissions.dropDuplicates()
    return (
        unique.where(F.col("happened_at").isNotNull())
        .groupBy(utc_day("happened_at").alias("day"), normalized_report_type().alias("report_type"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_if(in_bounds("lat", "lon", LAT_RANGE, LON_RANGE)).alias("n_located"),
        )
    )


def conform_reports(submissions: DataFrame, run_ts) -> DataFrame:
    """Reports shaped to the reports table with its defaults filled.

    One row per distinct given id (later double submissions are skipped);
    every id-less row becomes its own report under a new random UUID.
    ``reported_to_directemar`` defaults to false, ``created_at`` to the run time.
    """
    ts = F.lit(run_ts).cast("timestamp")
    cols = [c for c in REPORT_COLUMNS if c != "id"]
    with_id = submissions.where(F.col("id").isNotNull())
    first = F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in ("created_at", "happened_at", "notes")]))
    one_per_id = with_id.groupBy("id").agg(first.alias("_r")).select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    without_id = submissions.where(F.col("id").isNull()).withColumn("id", F.expr("uuid()"))
    conformed = one_per_id.unionByName(without_id.select(*REPORT_COLUMNS))
    return conformed.select(
        "id",
        "happened_at",
        "report_type",
        "notes",
        "reporter_name",
        "lat",
        "lon",
        F.coalesce(F.col("reported_to_directemar"), F.lit(False)).alias("reported_to_directemar"),
        F.coalesce(F.col("created_at"), ts).alias("created_at"),
    )


def reports_to_insert(conformed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Conformed reports whose id the table does not hold yet (insert-only, never an update)."""
    if existing is None:
        return conformed
    return conformed.join(existing.select("id"), "id", "left_anti")
