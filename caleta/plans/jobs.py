"""The two scheduled jobs, end to end.

Each job runs with one fixed run time, writes its outputs to fresh folders,
commits table changes as new atomic versions and appends one run-log row,
``success`` or ``failed``. A failure after the start is logged and re-raised;
outputs already written stay, and the published tables stay at their previous
version because an uncommitted version is never read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.config import (
    READING_KEY,
    LISTING_COMUNAS,
    LISTING_REGION,
    SNAPSHOT_EXCLUDES,
    SOURCE_COMPLIANCE,
    SOURCE_READINGS,
    SUFFIX_KEYWORD_SCOPE,
    SUFFIX_NATIONAL,
    TARGET_FACILITIES,
)
from caleta.operators import compliance as K
from caleta.operators import publish as P
from caleta.operators import readings as R
from caleta.operators import stations as S
from caleta.operators import tables as TB
from caleta.operators.runlog import log_run
from caleta.plans.compliance import ComplianceStages
from caleta.plans.readings import ReadingsStages
from caleta.session import materialize, utc_now
from caleta.sinks.reports import export_reports
from caleta.sinks.snapshot import read_snapshot, write_snapshot
from caleta.sinks.versioned import ADDED, CHANGE, CHANGED, FILE, REMOVED, ROW, VersionedTable, remove_folder
from caleta.sources.raw_readings import scan_raw_readings

# Columns of the clean table that describe the station, not its readings.
STATION_COLUMNS = ("toponimo", "toponimo_flag", "lat", "lon", "coord_source")

Hook = Callable[[str, DataFrame | None], DataFrame | None]


def _no_hook(stage: str, df: DataFrame | None) -> DataFrame | None:
    return df


@dataclass
class JobOutcome:
    """What a run committed, for the caller and the run log."""

    rows_written: int = 0
    counts: dict = field(default_factory=dict)
    files: list = field(default_factory=list)
    versions: dict = field(default_factory=dict)


def clean_table_write(clean: DataFrame, table: VersionedTable, key=("body", "matrix", "station", "parameter", "sample_date")) -> str:
    """Commit the clean table partitioned by sampling year, rows stored in key order.

    Rows are sorted by (year, key) over all files, so the files of a year folder
    hold consecutive key ranges and a reader of one year or station touches few
    files. Rows that come in that order, with their ``sample_year``, are not
    shuffled. The new version replaces the old one atomically.
    """
    with_year = clean if "sample_year" in clean.columns else clean.withColumn("sample_year", F.year("sample_date"))
    return table.replace(with_year.orderBy("sample_year", *key), partition_by=["sample_year"])


def refresh_clean_table(table: VersionedTable, clean: DataFrame, key=READING_KEY) -> DataFrame:
    """Bring the stored clean table to ``clean``, rewriting only the files that hold changed rows.

    Returns one row per key whose row was added, removed or changed, with the value before and after. ``cause`` tells
    changed rows whose station's name or position moved (``station``) from those whose readings did (``readings``).
    """
    values = [c for c in clean.columns if c not in key]
    old = table.read(places=True).select(*key, FILE, ROW, F.struct(*values).alias("old"))
    both = old.join(clean.select(*key, F.struct(*values).alias("new")), list(key), "full")
    differ = {c: TB.differs(F.col(f"old.{c}"), F.col(f"new.{c}"), clean.schema[c].dataType) for c in values}
    readings = reduce(lambda x, y: x | y, [differ[c] for c in values if c not in STATION_COLUMNS])
    station = reduce(lambda x, y: x | y, [differ[c] for c in STATION_COLUMNS])
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(readings | station, CHANGED)
    changes = both.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull()).select(
        CHANGE, FILE, ROW, *key, F.when(F.col(CHANGE) == CHANGED, F.when(readings, "readings").otherwise("station")).alias("cause"),
        F.col("old.valor").alias("old_valor"), F.col("new.valor").alias("new_valor"), "new.*",
        F.year("sample_date").alias("sample_year"))
    record = (*key, "cause", "old_valor", "new_valor")
    path = table.merge(changes, record, ("sample_year", *key), ("sample_year",))
    report = changes.limit(0) if path is None else clean.sparkSession.read.parquet(f"{path}/changes")
    return report.select(*key, CHANGE, "cause", "old_valor", "new_valor")


def run_readings_job(
    raw: DataFrame,
    stored_readings: VersionedTable,
    run_log: VersionedTable,
    output_folder: str,
    *,
    keyword_scope: bool = False,
    run_ts=None,
    method: str = "mean",
    hook: Hook = _no_hook,
    outcome: JobOutcome | None = None,
) -> DataFrame:
    """Raw lines to the clean table, four review reports, the published merge and a run-log row.

    ``raw`` is the raw lines; without a required column the run is logged as failed. With
    ``keyword_scope`` the rows are restricted to the bay's places before the
    name and position votes, and the reports carry the ``quintero_bahia``
    suffix. Returns the clean table as committed. ``hook(stage, df)`` is called
    at each stage (and may replace the table about to be committed), which
    lets a caller observe or interrupt a run. ``outcome`` receives what the run
    read, could not parse or locate, collapsed and published.
    """
    started = run_ts or utc_now()
    outcome = outcome if outcome is not None else JobOutcome()
    suffix = SUFFIX_KEYWORD_SCOPE if keyword_scope else SUFFIX_NATIONAL
    try:
        hook("start", None)
        scanned = scan_raw_readings(raw)
        rows = R.filter_location(scanned) if keyword_scope else scanned
        typed_folder = f"{output_folder}/typed"
        stages = ReadingsStages(rows, typed_folder=typed_folder)
        clean_table = VersionedTable(scanned.sparkSession, f"{output_folder}/clean")
        outcome.versions["clean"] = clean_table_write(stages.clean_in_order(method, by_year=True), clean_table)
        clean = clean_table.read().drop("sample_year")
        hook("clean", clean)

        reports = {
            "poal_clean": (clean.orderBy(*READING_KEY), False),
            "poal_station_name_variants": (S.station_name_variants(stages.typed), False),
            "poal_coordinate_issues": (stages.coordinate_issues, False),
            "poal_value_parse_failures": (R.parse_failure_report(stages.typed), True),
            "poal_unit_conflicts": (stages.unit_conflict_rows, True),
        }
        outcome.files = export_reports(reports, f"{output_folder}/reports", suffix)
        hook("reports", None)

        outcome.counts = stages.run_counts.first().asDict()
        remove_folder(scanned.sparkSession, typed_folder)

        batch = materialize(P.resolve_key_collisions(P.published_readings(clean)))
        n_batch = batch.count()
        outcome.versions["stored_readings"] = TB.publish_readings(
            stored_readings, batch, started, lambda rows: hook("merge", rows))
        outcome.rows_written = n_batch
        hook("log", None)
    except Exception as exc:
        log_run(run_log, SOURCE_READINGS, started, utc_now(), "failed", outcome.rows_written, str(exc))
        raise
    log_run(run_log, SOURCE_READINGS, started, utc_now(), "success", outcome.rows_written)
    return clean


def snapshot_records(stages: ComplianceStages) -> DataFrame:
    """Pulled facility details with their plain-language summary and listing names."""
    names = stages.joined.select("detail_url", "razon_social", "comuna")
    return stages.pulled.withColumn("plain_language", K.plain_language()).join(names, "detail_url")


def snapshot_manifest(run_ts) -> dict:
    return {
        "generated_at": run_ts,
        "region": LISTING_REGION,
        "comunas": list(LISTING_COMUNAS),
        "facilities_targeted": list(TARGET_FACILITIES),
        "excludes": SNAPSHOT_EXCLUDES,
    }


def run_compliance_job(
    stages: ComplianceStages,
    facilities: VersionedTable,
    events: VersionedTable,
    run_log: VersionedTable,
    output_folder: str,
    *,
    run_ts=None,
    hook: Hook = _no_hook,
    outcome: JobOutcome | None = None,
) -> DataFrame:
    """Stored pages to a snapshot, the facility merge, appended events and a run-log row.

    The snapshot is written before any table. Missing pages and null links
    are reported to ``missing_detail_pages`` instead of failing the run.
    Returns the facility rows merged.
    """
    started = run_ts or utc_now()
    outcome = outcome if outcome is not None else JobOutcome()
    try:
        hook("start", None)
        stages = ComplianceStages(stages.result_pages, stages.detail_pages, f"{output_folder}/parsed")
        snapshot_folder = write_snapshot(snapshot_records(stages), snapshot_manifest(started), f"{output_folder}/snapshot")
        outcome.versions["snapshot"] = snapshot_folder
        outcome.files = export_reports(
            {"missing_detail_pages": (stages.missing, True)}, f"{output_folder}/reports", SOURCE_COMPLIANCE
        )
        batch_facilities = materialize(stages.facility_rows)
        n_facilities, n_events = batch_facilities.count(), stages.events.count()
        merged = hook("merge", TB.facilities_upsert(facilities.read(), batch_facilities))
        outcome.versions["stored_facilities"] = facilities.replace(merged)
        outcome.rows_written = n_facilities

        outcome.versions["stored_events"] = events.append(TB.events_to_append(stages.events, events.read(), started))
        outcome.rows_written = n_facilities + n_events
        hook("log", None)
    except Exception as exc:
        log_run(run_log, SOURCE_COMPLIANCE, started, utc_now(), "failed", outcome.rows_written, str(exc))
        raise
    log_run(run_log, SOURCE_COMPLIANCE, started, utc_now(), "success", outcome.rows_written)
    return batch_facilities


def replay_snapshot(spark, snapshot_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records, facility rows and event rows rebuilt from a written snapshot alone."""
    records, _ = read_snapshot(spark, snapshot_folder)
    facility_rows = K.facility_rows(records.withColumnRenamed("retrieved_at", "page_retrieved_at"))
    event_rows = K.event_rows(records).drop("retrieved_at")
    return records, facility_rows, event_rows


__all__ = [
    "JobOutcome",
    "clean_table_write",
    "refresh_clean_table",
    "replay_snapshot",
    "run_compliance_job",
    "run_readings_job",
    "snapshot_manifest",
    "snapshot_records",
]
