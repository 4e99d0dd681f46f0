"""Streams fed in chunks with restarts end equal to the batch results.

The lines are the made-up dirty lab lines of the readings fixture, with
repeats appended late so that a late line changes a station's name vote.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from caleta.config import RAW_READING_COLUMNS
from caleta.operators import community as CR
from caleta.operators import events as EV
from caleta.plans.readings import ReadingsStages
from caleta.sources.raw_readings import raw_text_schema, scan_raw_readings
from caleta.streaming.history_streams import (
    event_history_from_state,
    report_counts_from_state,
    start_event_dedup_stream,
    start_report_counts_stream,
)
from caleta.streaming.readings_stream import clean_from_state, start_readings_stream
from frames import assert_same_rows, spark_rows
from test_readings_fixture import LINES

LATE = [
    # three late lines re-name station 010-A-Qu, so its canonical name changes for every group
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventana", "Cobre", "06-03-2020", "1,0", "ug/L", "-32,75", "-71,49", "2020", "1", "Lab C", "NADA"),
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventana", "Cobre", "06-03-2020", "2,0", "ug/L", "-32,75", "-71,49", "2020", "1", "Lab C", "NADA"),
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventana", "Cobre", "05-03-2020", "9,0", "ug/L", "-32,75", "-71,49", "2020", "1", "Lab C", "NADA"),
]


def _run(spark, chunks, schema, landing, start):
    for k, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/chunk_{k:03d}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        queries = start(stream)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def test_streamed_collapse_equals_batch(spark, scratch):
    extra = [None] * (len(RAW_READING_COLUMNS) - 14)
    lines = [(i + 1, *line, *extra) for i, line in enumerate(LINES + LATE)]
    schema = raw_text_schema()
    chunks = [lines[:5], lines[5:13], lines[13:]]
    _run(spark, chunks, schema, f"{scratch}/landing",
         lambda s: start_readings_stream(s, f"{scratch}/state", f"{scratch}/ck"))
    got = clean_from_state(spark, f"{scratch}/state")
    want = ReadingsStages(scan_raw_readings(spark.createDataFrame(lines, schema))).clean("mean")
    assert_same_rows(spark_rows(got), spark_rows(want), got.columns)
    names = {r["toponimo"] for r in got.where("station = '010-A-Qu'").collect()}
    assert names == {"Caleta Ventana"}
    assert not [folder for folder in Path(scratch, "ck").rglob("state") if folder.is_dir()]  # no key is held between batches


def test_streamed_report_counts_and_event_history(spark, scratch):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    # made-up submissions: an exact double submission split across two arrivals, and a late report
    subs = [
        ("a", t, "smell", "x", None, -32.7, -71.5, None, None),
        ("b", t, "Oil ", "y", None, None, None, None, None),
        ("a", t, "smell", "x", None, -32.7, -71.5, None, None),
        ("c", t - dt.timedelta(days=300), "color", "z", None, -32.7, -71.5, None, None),
    ]
    schema = ("id string, happened_at timestamp, report_type string, notes string, reporter_name string, "
              "lat double, lon double, reported_to_directemar boolean, created_at timestamp")
    _run(spark, [subs[:2], subs[2:]], schema, f"{scratch}/reports",
         lambda s: start_report_counts_stream(s, f"{scratch}/rstate", f"{scratch}/rck"))
    got = report_counts_from_state(spark, f"{scratch}/rstate")
    want = CR.daily_report_counts(spark.createDataFrame(subs, schema))
    assert_same_rows(spark_rows(got), spark_rows(want), got.columns)

    ev_schema = ("id long, facility_id string, section string, rol_or_expediente string, fecha date, estado string, "
                 "raw string, scraped_at timestamp")
    events = [
        (1, "u1", "Fiscalizaciones", "E-1", None, "Abierto", '{"Expediente":"E-1"}', t),
        (2, "u1", "Fiscalizaciones", "E-1", None, "Abierto", '{"Expediente":"E-1"}', t + dt.timedelta(days=7)),
        (3, None, "Fiscalizaciones", "E-2", None, None, '{"Expediente":"E-2"}', t),
        (4, "u1", "Fiscalizaciones", "E-1", None, "Abierto", '{"Expediente":"E-1"}', t + dt.timedelta(days=14)),
    ]
    _run(spark, [events[:1], events[1:3], events[3:]], ev_schema, f"{scratch}/events",
         lambda s: start_event_dedup_stream(s, f"{scratch}/estate", f"{scratch}/eck"))
    got = event_history_from_state(spark, f"{scratch}/estate")
    want = EV.event_history_dedup(spark.createDataFrame(events, ev_schema))
    assert_same_rows(spark_rows(got), spark_rows(want), got.columns)
    assert sorted(r["n_copies"] for r in got.collect()) == [1, 3]
    assert not [folder for folder in Path(scratch, "eck").rglob("state") if folder.is_dir()]
