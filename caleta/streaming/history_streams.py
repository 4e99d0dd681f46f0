"""Dashboard tables maintained from streams: daily community-report counts and the distinct event history.

Both run over restartable streams (see ``caleta.streaming.state_tables``). The
report counts are a stateful aggregation, since double submissions may arrive
far apart; events are counted per batch and merged. No watermark is set on
purpose: reports about past days are accepted however late, and an event copy
can reappear at any later week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caleta.config import LAT_RANGE, LON_RANGE
from caleta.functions.parsing import in_bounds
from caleta.operators.community import normalized_report_type, utc_day
from caleta.operators.events import EVENT_GROUP
from caleta.operators.tables import event_identity
from caleta.streaming.state_tables import current_rows, merged_rows, start_merging_stream, start_update_stream

REPORT_COUNT_KEY = ("day", "report_type")
EVENT_MERGES = {"first_id": F.min, "n_copies": F.sum, "first_scraped_at": F.min, "last_scraped_at": F.max}


def start_report_counts_stream(submissions: DataFrame, state_root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Exact double submissions dropped (across batches), then reports counted per UTC day and type."""
    unique = submissions.dropDuplicates()
    counts = (
        unique.where(F.col("happened_at").isNotNull())
        .groupBy(utc_day("happened_at").alias("day"), normalized_report_type().alias("report_type"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_if(in_bounds("lat", "lon", LAT_RANGE, LON_RANGE)).alias("n_located"),
        )
    )
    return start_update_stream(counts, state_root, checkpoint, "report_counts", available_now)


def report_counts_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    return current_rows(spark, state_root, REPORT_COUNT_KEY).select("day", "report_type", "n_reports", "n_located")


def event_partials(events: DataFrame) -> DataFrame:
    """Copies per distinct event, with the first id and the first and last sighting."""
    return (
        events.withColumn("_raw_identity", event_identity())
        .groupBy(*EVENT_GROUP)
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )


def start_event_dedup_stream(events: DataFrame, state_root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Stored event copies merged per distinct event: first id, copies, first and last sighting."""
    return start_merging_stream(
        events, event_partials, f"{state_root}/event_parts", f"{checkpoint}/event_parts", "event_history", available_now)


def event_history_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    return merged_rows(spark, f"{state_root}/event_parts", EVENT_GROUP, EVENT_MERGES).select(
        "facility_id",
        "section",
        "rol_or_expediente",
        "estado",
        "first_id",
        "n_copies",
        "first_scraped_at",
        "last_scraped_at",
    )
