"""Event history views: de-duplication of rerun copies, dashboard counts, changes between fetches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caleta.functions.parsing import parse_dmy_date
from caleta.operators.joins import join_dimension
from caleta.operators.tables import event_identity

EVENT_GROUP = ("facility_id", "section", "rol_or_expediente", "estado", "_raw_identity")

# Start-date headers of the event sections, in lookup order.
START_DATE_HEADERS = ("Fecha Inicio", "Fecha de Inicio")


def event_history_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct event (null equal to null; raw compared as the map it parses to).

    Copies appended by weekly reruns collapse into ``first_id``, ``n_copies``
    and the first and last sighting. A partial aggregation merges copies
    map-side, so an event repeated very many times costs one row per task.
    """
    return (
        events.withColumn("_raw_identity", event_identity())
        .groupBy(*EVENT_GROUP)
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
        .select(
            "facility_id",
            "section",
            "rol_or_expediente",
            "estado",
            "first_id",
            "n_copies",
            "first_scraped_at",
            "last_scraped_at",
        )
    )


def facility_event_counts(distinct_events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Distinct events per (facility, section, status), null kept as its own value, with the legal name."""
    counts = distinct_events.groupBy("facility_id", "section", "estado").agg(F.count(F.lit(1)).alias("n_events"))
    names = facilities.select(F.col("id").alias("_fid"), "razon_social")
    return counts.join(names, counts["facility_id"] == names["_fid"], "left").select(
        "facility_id", "section", "estado", "n_events", "razon_social"
    )


def latest_two_fetches(fetches: DataFrame) -> DataFrame:
    """Per url with at least two stored fetches: the latest (``fetch_rank`` 1) and the one before (2).

    The window runs over fetch keys only (url, time), a few rows per url.
    """
    w = Window.partitionBy("url").orderBy(F.col("retrieved_at").desc())
    ranked = fetches.select("url", "retrieved_at").distinct().withColumn("fetch_rank", F.row_number().over(w))
    n = fetches.select("url", "retrieved_at").distinct().groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    return ranked.where(F.col("fetch_rank") <= 2).join(n.where(F.col("n_fetches") >= 2), "url").drop("n_fetches")


def status_changes(fetch_events: DataFrame, fetches: DataFrame) -> DataFrame:
    """Events that appeared, disappeared or changed status between a page's two latest fetches.

    ``fetch_events`` is event rows per fetch with ``url`` and ``retrieved_at``.
    Each fetch is a bag of (section, case, status); a triple whose copy count
    differs gives ``added`` or ``removed`` with the absolute difference.
    """
    pick = latest_two_fetches(fetches)
    tagged = fetch_events.join(pick, ["url", "retrieved_at"], "inner")
    triple = ("url", "section", "rol_or_expediente", "estado")
    counts = tagged.groupBy(*triple).agg(
        F.count_if(F.col("fetch_rank") == 1).alias("n_latest"),
        F.count_if(F.col("fetch_rank") == 2).alias("n_before"),
    )
    diff = F.col("n_latest") - F.col("n_before")
    return counts.where(diff != 0).select(
        *triple,
        F.when(diff > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(diff).cast("int").alias("n"),
    )


def event_start_dates(events: DataFrame) -> DataFrame:
    """Stored events with ``fecha`` parsed from the raw row's start date, day-month-year, or null.

    The raw text stays in ``raw``; a start date that does not parse is left
    null rather than guessed, and ``fecha_text`` shows what was read.
    """
    parsed = F.from_json(F.col("raw"), "map<string,string>")
    text = reduce(
        lambda a, b: F.coalesce(a, b), [F.try_element_at(parsed, F.lit(h)) for h in START_DATE_HEADERS]
    )
    trimmed = F.trim(text)
    return events.withColumn("fecha_text", text).withColumn("fecha", parse_dmy_date(trimmed))


def fill_start_dates(events: DataFrame, page_events: DataFrame) -> DataFrame:
    """``events`` whose missing ``fecha`` is taken from the same case on stored pages, if those agree on one date."""
    case = ["facility_id", "section", "rol_or_expediente"]
    known = (
        page_events.groupBy(*case).agg(F.min("fecha").alias("page_fecha"), F.max("fecha").alias("latest"))
        .where("page_fecha = latest").drop("latest")
    )
    filled = join_dimension(events, known, case).withColumn("fecha", F.coalesce("fecha", "page_fecha"))
    return filled.select(*events.columns)


def facility_event_timeline(events: DataFrame) -> DataFrame:
    """Per case (facility, section, case number): when it was first and last seen, its current status and
    since when it has held it.

    Every weekly rerun stores the same events again, so a case's history is the
    set of its copies. The current status is the one of the latest sighting
    (ties broken by the greater status text); ``status_since`` is that status's
    first sighting, and ``n_statuses`` counts the distinct statuses seen (a
    missing status counts as one). Both aggregations have partial forms, so a
    case copied very many times is merged map-side.
    """
    case = ("facility_id", "section", "rol_or_expediente")
    per_status = events.groupBy(*case, "estado").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen")
    )
    current = F.max_by(F.struct("estado", "first_seen"), F.struct("last_seen", "estado"))
    return (
        per_status.groupBy(*case)
        .agg(
            F.min("first_seen").alias("first_seen_at"),
            F.max("last_seen").alias("last_seen_at"),
            current.alias("_now"),
            F.count(F.lit(1)).alias("n_statuses"),
        )
        .select(
            *case,
            "first_seen_at",
            "last_seen_at",
            F.col("_now.estado").alias("current_estado"),
            F.col("_now.first_seen").alias("status_since"),
            "n_statuses",
        )
    )
