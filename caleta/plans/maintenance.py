"""Table maintenance, run-log and job queries over a data folder.

Each function takes ``(spark, folder)``. Those that write (merges, appends,
reports, the jobs) put their outputs in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they
committed, read back. The stored tables of ``folder`` serve as version zero
and are never modified.

Merges, appends and the jobs also take ``tables``, the folder that keeps the
published tables: each run starts from the version that the last one committed
there. By default a run gets a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caleta.operators import community as CR
from caleta.operators import compliance as K
from caleta.operators import events as EV
from caleta.operators import history as H
from caleta.operators import publish as P
from caleta.operators import readings as R
from caleta.operators import runlog as RL
from caleta.operators import stations as S
from caleta.operators import tables as TB
from caleta.plans import jobs as J
from caleta.plans.compliance import ComplianceStages
from caleta.plans.readings import ReadingsStages
from caleta.session import materialize, run_folder, utc_now
from caleta.sinks.reports import export_reports, export_summary
from caleta.sinks.snapshot import read_snapshot, write_snapshot
from caleta.sinks.versioned import VersionedTable
from caleta.sources.raw_readings import read_raw_readings
from caleta.sources.tables import read_table, spread_narrow_scan, table_path


def stored(spark: SparkSession, folder: str, name: str, out: str) -> VersionedTable:
    """A versioned copy-on-write view of stored table ``name``: the given table is version zero."""
    return VersionedTable(spark, f"{out}/{name}", base_path=table_path(folder, name))


# ------------------------------------------------------------------ events and facilities


def event_history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events collapsed to one row per distinct event with first and last sighting."""
    return EV.event_history_dedup(read_table(spark, folder, "stored_events"))


def facility_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored events per facility, section and status, with the legal name."""
    distinct = EV.event_history_dedup(read_table(spark, folder, "stored_events"))
    return EV.facility_event_counts(distinct, read_table(spark, folder, "stored_facilities"))


def facility_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Events added or removed between the two latest stored fetches of each page."""
    pages = read_table(spark, folder, "detail_pages")
    compared = EV.latest_two_fetches(pages).select("url", "retrieved_at")
    details = K.facility_details(pages.join(compared, ["url", "retrieved_at"], "left_semi"))
    fetch_events = K.event_rows(details).withColumnRenamed("facility_id", "url")
    return EV.status_changes(fetch_events, pages.select("url", "retrieved_at"))


def facility_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored case: first and last sighting, current status and since when it holds."""
    return EV.facility_event_timeline(read_table(spark, folder, "stored_events"))


def event_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events with their start date, read from the raw row or else from the case's row on stored pages."""
    on_pages = EV.event_start_dates(K.event_rows(K.facility_details(read_table(spark, folder, "detail_pages"))))
    return EV.fill_start_dates(EV.event_start_dates(read_table(spark, folder, "stored_events")), on_pages)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events that reference no stored facility."""
    return TB.orphan_events(read_table(spark, folder, "stored_events"), read_table(spark, folder, "stored_facilities"))


def stored_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Unique-key violations of the stored tables."""
    return TB.stored_key_check(
        read_table(spark, folder, "stored_readings"),
        read_table(spark, folder, "stored_facilities"),
        read_table(spark, folder, "stored_events"),
    )


def facilities_upsert(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """This week's facility rows merged into the stored facility table (new version committed)."""
    table = stored(spark, folder, "stored_facilities", tables or run_folder(spark, "facilities-upsert"))
    batch = ComplianceStages.from_folder(spark, folder).facility_rows
    table.replace(TB.facilities_upsert(table.read(), batch))
    return table.read()


def _appended_events(spark: SparkSession, folder: str, tables: str | None, skip_existing: bool) -> DataFrame:
    table = stored(spark, folder, "stored_events", tables or run_folder(spark, "events-append"))
    batch = ComplianceStages.from_folder(spark, folder).events
    current = table.read()
    if skip_existing:
        batch = TB.events_not_stored(batch, current)
    path = table.append(TB.events_to_append(batch, current, utc_now()))
    return spark.read.parquet(path)


def events_append(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """This week's event rows appended to the stored events (duplicates of earlier weeks included)."""
    return _appended_events(spark, folder, tables, skip_existing=False)


def events_append_skip_existing(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """This week's event rows appended only when not stored already."""
    return _appended_events(spark, folder, tables, skip_existing=True)


def facility_retirement_cascade(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Facilities no listing links to any more, removed with their events; one row per removed id."""
    out = run_folder(spark, "retirement")
    facilities = stored(spark, folder, "stored_facilities", tables or out)
    events = stored(spark, folder, "stored_events", tables or out)
    linked = K.absolute_links(ComplianceStages.from_folder(spark, folder).listing)
    current_f, current_e = facilities.read(), events.read()
    retired = TB.retired_facilities(current_f, linked)
    removed = TB.cascade_counts(retired, current_e)
    # record what this run removes before the tables change
    summary_path = f"{out}/removed"
    removed.write.parquet(summary_path)
    kept_f, kept_e = TB.without_retired(current_f, current_e, retired)
    events.replace(kept_e)
    facilities.replace(kept_f)
    return spark.read.parquet(summary_path)


def compliance_history_rebuild(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Facility and event tables rebuilt from all stored pages, as if the weekly job had run every week.

    Each event stands once, with the weeks (Mondays) of the first and last run that saw it. Both tables are written anew.
    """
    out = tables or run_folder(spark, "compliance-history")
    results, details = read_table(spark, folder, "result_pages"), read_table(spark, folder, "detail_pages")
    stages = ComplianceStages(results, details, f"{run_folder(spark, 'history-pages')}/parsed")
    VersionedTable(spark, f"{out}/rebuilt_facilities").replace(
        stages.facility_rows.withColumns({"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
        .select(*TB.FACILITY_COLUMNS))
    used = materialize(H.fetches_in_force(stages.linked_targets, details, H.last_week_stored(results, details)))
    pages = details.join(used, ["url", "retrieved_at"], "left_semi")
    events = H.event_weeks(K.event_rows(K.facility_details(pages)), used)
    table = VersionedTable(spark, f"{out}/rebuilt_events")
    order = ("first_week", "facility_id", "section", "position", "rol_or_expediente", "estado", "raw")
    table.replace(TB.numbered(events, order, events.select(F.lit(0).alias("id")).limit(0)).drop("position"))
    return table.read().drop("id")


# ------------------------------------------------------------------ readings tables


def readings_publish_upsert(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """This month's published readings merged into the stored table by its four-column key."""
    table = stored(spark, folder, "stored_readings", tables or run_folder(spark, "readings-upsert"))
    clean = ReadingsStages.from_folder(spark, folder).clean("mean")
    batch = materialize(P.resolve_key_collisions(P.published_readings(clean)))
    TB.publish_readings(table, batch, utc_now())
    return table.read()


def incremental_readings_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What this month's publication would change in the stored table, per batch key."""
    clean = ReadingsStages.from_folder(spark, folder).clean("mean")
    batch = P.resolve_key_collisions(P.published_readings(clean))
    return TB.readings_delta(read_table(spark, folder, "stored_readings"), batch)


def clean_table_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written partitioned by sampling year, read back."""
    out = run_folder(spark, "clean-table")
    table = VersionedTable(spark, f"{out}/clean")
    J.clean_table_write(ReadingsStages.from_folder(spark, folder).clean("mean"), table)
    return table.read()


def quality_reports_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table and review reports as BOM-prefixed CSV, national and keyword scope."""
    out = run_folder(spark, "reports")
    written = []
    national = ReadingsStages(read_raw_readings(spark, folder), typed_folder=f"{out}/typed")
    for st, suffix in ((national, "national"), (national.within(), "quintero_bahia")):
        reports = {
            "poal_clean": (st.clean_in_order("mean"), False),
            "poal_station_name_variants": (S.station_name_variants(st.typed), False),
            "poal_coordinate_issues": (st.coordinate_issues, False),
            "poal_value_parse_failures": (R.parse_failure_report(st.typed), True),
            "poal_unit_conflicts": (st.unit_conflict_rows, True),
        }
        written += export_reports(reports, out, suffix)
    return export_summary(spark, written)


def _report_and_return(spark: SparkSession, df: DataFrame, name: str, optional: bool) -> DataFrame:
    df = materialize(df)
    if not (optional and df.isEmpty()):
        export_reports({name: (df, False)}, run_folder(spark, name), "national")
    return df


def coordinate_issue_report_file(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinate issue report, also written as a review file."""
    st = ReadingsStages.from_folder(spark, folder)
    return _report_and_return(spark, st.coordinate_issues, "poal_coordinate_issues", False)


def parse_failure_report_file(spark: SparkSession, folder: str) -> DataFrame:
    """The parse failure report, written as a review file when non-empty."""
    df = R.parse_failure_report(R.typed_readings(read_raw_readings(spark, folder)))
    return _report_and_return(spark, df, "poal_value_parse_failures", True)


def unit_conflict_rows_file(spark: SparkSession, folder: str) -> DataFrame:
    """Source readings of unit-conflict groups, written as a review file when non-empty."""
    st = ReadingsStages.from_folder(spark, folder)
    return _report_and_return(spark, st.unit_conflict_rows, "poal_unit_conflicts", True)


# ------------------------------------------------------------------ jobs


def _readings_job(spark: SparkSession, folder: str, tables: str | None, keyword_scope: bool) -> DataFrame:
    out = run_folder(spark, "readings-job")
    return J.run_readings_job(
        spread_narrow_scan(read_table(spark, folder, "raw_readings")),
        stored(spark, folder, "stored_readings", tables or out),
        stored(spark, folder, "sync_runs", tables or out),
        out,
        keyword_scope=keyword_scope,
    )


def readings_monthly_job(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The monthly readings job, national scope; returns the clean table it committed."""
    return _readings_job(spark, folder, tables, keyword_scope=False)


def readings_keyword_scope_job(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The readings job restricted to the bay's places before every vote."""
    return _readings_job(spark, folder, tables, keyword_scope=True)


def compliance_weekly_job(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The weekly compliance job; returns the facility rows it merged."""
    out = run_folder(spark, "compliance-job")
    return J.run_compliance_job(
        ComplianceStages.from_folder(spark, folder),
        stored(spark, folder, "stored_facilities", tables or out),
        stored(spark, folder, "stored_events", tables or out),
        stored(spark, folder, "sync_runs", tables or out),
        out,
    )


def snapshot_write_and_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The run's snapshot written and read back alone."""
    out = run_folder(spark, "snapshot")
    stages = ComplianceStages.from_folder(spark, folder)
    write_snapshot(J.snapshot_records(stages), J.snapshot_manifest(utc_now()), out)
    records, _ = read_snapshot(spark, out)
    return records.drop("razon_social", "comuna")


# ------------------------------------------------------------------ run log and community reports


def sync_run_log(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The run log after appending one finished run."""
    log = stored(spark, folder, "sync_runs", tables or run_folder(spark, "run-log"))
    now = utc_now()
    RL.log_run(log, "poal", now, now, "success", 0)
    return log.read()


def sync_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures, unfinished runs, rows written and longest run per source and month."""
    return RL.run_summary(read_table(spark, folder, "sync_runs"))


def run_log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks without a compliance run and months without a readings run, from the run log."""
    return RL.run_log_gaps(read_table(spark, folder, "sync_runs"))


def stale_sync_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: last success, days since, failures since, staleness."""
    return RL.stale_sources(read_table(spark, folder, "sync_runs"))


def community_report_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per day and type, double submissions removed."""
    return CR.daily_report_counts(read_table(spark, folder, "report_submissions"))


def community_reports_ingest(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Submissions conformed and appended insert-only to an (initially empty) reports table."""
    table = VersionedTable(spark, f"{tables or run_folder(spark, 'reports-ingest')}/community_reports")
    conformed = CR.conform_reports(read_table(spark, folder, "report_submissions"), utc_now())
    new_rows = CR.reports_to_insert(conformed, table.read() if table.exists() else None)
    path = table.append(new_rows)
    return spark.read.parquet(path)
