"""The two jobs end to end on the smallest stored tables: outputs, merges, run log, failures and restarts."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from caleta.plans import jobs as J
from caleta.plans import maintenance
from caleta.plans.compliance import ComplianceStages
from caleta.plans.maintenance import stored
from caleta.plans.readings import ReadingsStages
from caleta.session import materialize
from caleta.sinks.versioned import VersionedTable
from caleta.sources.raw_readings import read_raw_readings
from caleta.sources.tables import read_table
from frames import _close

RUN = dt.datetime(2026, 7, 1, 3, 0, 0, tzinfo=dt.timezone.utc)


def stop_during_merge(stage, df):
    """Hook making the merge's write fail part-way, as a lost machine would."""
    if stage == "merge" and df is not None:
        return df.withColumn(
            "valor", F.when(F.col("id") % 7 == 3, F.raise_error(F.lit("run stopped"))).otherwise(F.col("valor"))
        )
    return df


def _tables(spark, folder, out):
    return stored(spark, folder, "stored_readings", out), stored(spark, folder, "sync_runs", out)


def test_failed_merge_keeps_old_table_and_logs(spark, sf_small, scratch):
    table, log = _tables(spark, sf_small, scratch)
    before = sorted(map(tuple, table.read().collect()))
    with pytest.raises(Exception):
        J.run_readings_job(read_raw_readings(spark, sf_small), table, log, scratch, run_ts=RUN, hook=stop_during_merge)
    assert sorted(map(tuple, table.read().collect())) == before
    last = log.read().orderBy(F.col("id").desc()).first()
    assert last["status"] == "failed" and last["rows_written"] == 0 and "stopped" in last["error"]


def test_rerun_after_stop_equals_one_run(spark, sf_small, scratch):
    one, log1 = _tables(spark, sf_small, f"{scratch}/one")
    J.run_readings_job(read_raw_readings(spark, sf_small), one, log1, f"{scratch}/one/out", run_ts=RUN)
    two, log2 = _tables(spark, sf_small, f"{scratch}/two")
    with pytest.raises(Exception):
        J.run_readings_job(read_raw_readings(spark, sf_small), two, log2, f"{scratch}/two/a", run_ts=RUN, hook=stop_during_merge)
    J.run_readings_job(read_raw_readings(spark, sf_small), two, log2, f"{scratch}/two/b", run_ts=RUN)

    def rows(t):
        return sorted(map(tuple, t.read().drop("id", "synced_at").collect()), key=repr)

    assert rows(one) == rows(two)
    statuses = [r["status"] for r in log2.read().orderBy("id").collect()][-2:]
    assert statuses == ["failed", "success"]


def test_missing_required_column_is_logged(spark, sf_small, scratch):
    table, log = _tables(spark, sf_small, scratch)
    raw = read_table(spark, sf_small, "raw_readings").drop("unit")
    with pytest.raises(Exception, match="unit"):
        J.run_readings_job(raw, table, log, scratch, run_ts=RUN)
    assert log.read().orderBy(F.col("id").desc()).first()["status"] == "failed"


def test_compliance_job_and_snapshot_replay(spark, sf_small, scratch):
    stages = ComplianceStages.from_folder(spark, sf_small)
    facilities = stored(spark, sf_small, "stored_facilities", scratch)
    events = stored(spark, sf_small, "stored_events", scratch)
    log = stored(spark, sf_small, "sync_runs", scratch)
    n_events_before = events.read().count()
    outcome = J.JobOutcome()
    rows = J.run_compliance_job(stages, facilities, events, log, scratch, run_ts=RUN, outcome=outcome)
    n_fac = rows.count()
    n_new_events = events.read().count() - n_events_before
    assert outcome.rows_written == n_fac + n_new_events
    merged_ids = {r["id"] for r in facilities.read().collect()}
    assert {r["id"] for r in rows.collect()} <= merged_ids
    records, replayed_facilities, replayed_events = J.replay_snapshot(spark, f"{scratch}/snapshot")
    assert sorted(map(tuple, replayed_facilities.collect())) == sorted(map(tuple, rows.collect()))
    assert sorted(map(tuple, replayed_events.collect())) == sorted(map(tuple, stages.events.collect()))
    last = log.read().orderBy(F.col("id").desc()).first()
    assert (last["source"], last["status"]) == ("snifa", "success")


def test_published_tables_last_between_runs(spark, sf_small, scratch):
    first = maintenance.events_append_skip_existing(spark, sf_small, tables=scratch)
    assert first.count() > 0
    assert maintenance.events_append_skip_existing(spark, sf_small, tables=scratch).count() == 0
    log = [maintenance.sync_run_log(spark, sf_small, tables=scratch).count() for _ in range(2)]
    assert log[1] == log[0] + 1


def test_clean_report_parts_are_in_key_order(spark, sf_small, scratch):
    table, log = _tables(spark, sf_small, scratch)
    J.run_readings_job(read_raw_readings(spark, sf_small), table, log, scratch, run_ts=RUN)
    keys = []
    for part in sorted(glob.glob(f"{scratch}/reports/poal_clean_national.csv/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as f:
            keys += [tuple(r[:5]) for r in list(csv.reader(f))[1:]]
    clean = VersionedTable(spark, f"{scratch}/clean").read()
    assert len(keys) == clean.count() and keys == sorted(keys)


def test_clean_table_refresh_equals_the_new_clean_table(spark, sf_small, scratch):
    raw, table = read_raw_readings(spark, sf_small), VersionedTable(spark, f"{scratch}/clean")
    first = materialize(ReadingsStages(raw.where("line_no % 50 != 0")).clean("mean"))
    moved = F.when(F.col("line_no") % 70 == 0, "1,5").otherwise(F.col("value_raw"))
    second = materialize(ReadingsStages(raw.where("line_no % 50 != 1").withColumn("value_raw", moved)).clean("mean"))
    J.clean_table_write(first, table)
    report = {tuple(r)[:5]: tuple(r)[5:] for r in J.refresh_clean_table(table, second).collect()}
    old, new = ({tuple(r)[:5]: tuple(r)[5:] for r in clean.collect()} for clean in (first, second))
    stored_rows = {tuple(r)[:5]: tuple(r)[5:] for r in table.read().select(*second.columns).collect()}
    assert stored_rows.keys() == new.keys() and all(_close(stored_rows[k], new[k], 1e-9) for k in new)
    assert {k for k, r in report.items() if r[0] == "added"} == new.keys() - old.keys()
    assert {k for k, r in report.items() if r[0] == "removed"} == old.keys() - new.keys()
    changed = {k: r for k, r in report.items() if r[0] == "changed"}
    assert changed.keys() == {k for k in old.keys() & new.keys() if not _close(old[k], new[k], 1e-9)} and changed
    # name, whether it drifts, position and its source stand fifth to ninth
    assert all((r[1] == "station") == _close(old[k][:4] + old[k][9:], new[k][:4] + new[k][9:], 1e-9) for k, r in changed.items())
    assert J.refresh_clean_table(table, second).count() == 0
