"""Keyed merges, atomic versions, generated ids, cascades, ingestion and the run log, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import warnings

import pytest
from pyspark.sql import functions as F

from caleta.operators import community as CR
from caleta.operators import tables as TB
from caleta.sinks.versioned import VersionedTable

RUN = dt.datetime(2026, 6, 1, 0, 0, 0)
OLD = dt.datetime(2025, 1, 1, 0, 0, 0)

READINGS_SCHEMA = (
    "id long, cuerpo_de_agua string, matriz string, estacion_poal string, parametro string, fecha date, "
    "valor double, unidad string, lat double, lon double, coord_source string, anio int, semestre string, "
    "laboratorio string, n_source_rows int, synced_at timestamp"
)
D1, D2 = dt.date(2020, 3, 5), dt.date(2021, 9, 10)


def _stored(spark):
    rows = [
        (1, "QUINTERO", "AGUA", "S1", "Cobre", D1, 1.0, "ug/L", -32.7, -71.5, "station_canonical", 2020, "1", "Lab", 1, OLD),
        (2, "QUINTERO", "AGUA", "S2", "Cobre", D1, 5.0, "ug/L", -32.8, -71.5, "station_canonical", 2020, "1", "Lab", 1, OLD),
        (3, None, "AGUA", "S3", "Cobre", D1, 7.0, "ug/L", None, None, "unresolved", 2020, "1", "Lab", 1, OLD),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _batch(spark):
    cols = [c for c in TB.READINGS_SENT]
    rows = [
        ("QUINTERO", "SEDIMENTO", "S1", "Cobre", D1, 2.0, None, -32.7, -71.5, "station_canonical", 2020, "1", "Lab", 2),
        ("QUINTERO", "AGUA", "S9", "Plomo", D2, 9.0, "mg/L", -32.9, -71.4, "station_canonical", 2021, "2", "Lab", 1),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(cols, (
        "string", "string", "string", "string", "date", "double", "string", "double", "double", "string", "int",
        "string", "string", "int"))))


def published(spark, scratch) -> VersionedTable:
    """The made-up readings as a table of three files."""
    _stored(spark).repartitionByRange(3, "id").write.parquet(f"{scratch}/given")
    return VersionedTable(spark, f"{scratch}/readings", f"{scratch}/given")


def test_publishing_merges_by_key_and_keeps_untouched_files(spark, scratch):
    table, before = published(spark, scratch), set(os.listdir(f"{scratch}/given"))
    TB.publish_readings(table, _batch(spark), RUN)
    merged = {(r["estacion_poal"], r["cuerpo_de_agua"]): r for r in table.read().collect()}
    assert len(merged) == 4
    s1 = merged[("S1", "QUINTERO")]
    assert s1["id"] == 1 and s1["synced_at"] == OLD  # matched: id and synced_at kept
    assert s1["matriz"] == "SEDIMENTO" and s1["valor"] == 2.0 and s1["unidad"] is None  # a sent null overwrites
    assert merged[("S2", "QUINTERO")]["valor"] == 5.0  # untouched row unchanged
    assert merged[("S3", None)]["id"] == 3  # null key part never matches, row kept
    new = merged[("S9", "QUINTERO")]
    assert new["synced_at"] == RUN and new["id"] == 4
    places = {r["id"]: r["_file"] for r in table.read(places=True).collect()}
    assert {places[2], places[3]} < before and not {places[1], places[4]} & before


def test_publishing_again_or_nothing_makes_no_version(spark, scratch):
    table, batch = published(spark, scratch), _batch(spark)
    assert TB.publish_readings(table, batch.limit(0), RUN) is None and table.changes() is None
    TB.publish_readings(table, batch, RUN)
    once = sorted(map(tuple, table.read().collect()))
    nearly = batch.withColumn("valor", F.col("valor") * (1 + 1e-12))
    assert TB.publish_readings(table, nearly, RUN) is None and table.version() == 1
    assert sorted(map(tuple, table.read().collect())) == once


def test_history_of_published_rows(spark, scratch):
    table, batch = published(spark, scratch), _batch(spark)
    assert {tuple(r)[-2:] for r in TB.rows_with_history(table).collect()} == {(0, 0)}
    TB.publish_readings(table, batch, RUN)
    TB.publish_readings(table, batch.withColumn("lat", F.when(F.col("estacion_poal") == "S9", 1.0).otherwise(F.col("lat"))), RUN)
    history = {r["id"]: (r["added_by"], r["changed_by"]) for r in TB.rows_with_history(table).collect()}
    assert history == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (1, 2)}


def test_merged_table_equals_a_full_merge(spark, scratch):
    """Many rows over many files, some removed, changed and added, in a table partitioned by a column."""
    rows = spark.range(2000).select("id", (F.col("id") % 7).alias("year"), F.lit("old").alias("v"))
    table = VersionedTable(spark, f"{scratch}/many")
    table.replace(rows.repartitionByRange(8, "year", "id"), partition_by=["year"])
    for change in range(3):
        stored = table.read(places=True)
        found = stored.where((F.col("year") == change) & (F.col("id") % 3 == 0)).select(
            F.when(F.col("id") % 2 == 0, "removed").otherwise("changed").alias("change"), "_file", "_row", "id", "year",
            F.lit(f"new{change}").alias("v"))
        new = spark.range(5).select(F.lit("added").alias("change"), F.lit(None).cast("string").alias("_file"),
                                    F.lit(None).cast("long").alias("_row"), (F.col("id") + 5000 + 10 * change).alias("id"),
                                    F.lit(6).cast("int").alias("year"), F.lit("new").alias("v"))
        want = {r.id: (r.year, r.v) for r in table.read().collect()}
        for r in found.collect():
            want.pop(r.id)
            if r.change == "changed":
                want[r.id] = (r.year, r.v)
        want |= {5000 + 10 * change + k: (6, "new") for k in range(5)}
        kept = {r._file for r in stored.select("_file").distinct().collect()} - {r._file for r in found.collect()}
        table.merge(found.unionByName(new), ("id",), ("year", "id"), ("year",))
        assert {r.id: (r.year, r.v) for r in table.read().collect()} == want
        assert kept <= {r._file for r in table.read(places=True).select("_file").distinct().collect()}


def test_places_are_named_without_a_pattern_per_row(spark, scratch):
    """Searching the path of every row for a pattern took longer than the merge itself."""
    table = VersionedTable(spark, f"{scratch}/k=v/places")
    table.replace(spark.range(20).selectExpr("id", "id % 2 as year", "'a b' as place"), partition_by=["year", "place"])
    places = table.read(places=True)
    assert {r._file.rsplit("/", 1)[0] for r in places.collect()} == {"year=0/place=a%20b", "year=1/place=a%20b"}
    assert places.count() == table.read(places=True, only={r._file for r in places.collect()}).count()
    assert "regexp" not in places._jdf.queryExecution().toString()


def test_delta_marks_new_changed_unchanged(spark):
    stored, batch = _stored(spark), _batch(spark)
    same = stored.where("id = 2").drop("id", "synced_at")
    delta = {r["estacion_poal"]: (r["change"], r["n_changed_columns"]) for r in TB.readings_delta(stored, batch.unionByName(same)).collect()}
    assert delta == {"S1": ("changed", 4), "S9": ("new", 0), "S2": ("unchanged", 0)}


def test_new_ids_continue_in_order(spark):
    rows = spark.range(500).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("v")).repartition(7)
    stored = spark.createDataFrame([(6,), (41,)], "id long")
    given = {r["k"]: r["id"] for r in TB.numbered(rows, ("k",), stored).collect()}
    assert given == {(k or None): 42 + k for k in range(500)}
    first = TB.numbered(rows, ("k",), stored.limit(0)).agg(F.min("id"), F.max("id")).first()
    assert tuple(first) == (1, 500)
    assert TB.numbered(rows.limit(0), ("k",), stored).count() == 0


def test_versioned_table_ignores_failed_writes(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string").withColumn(
        "v", F.when(F.col("k") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
    )
    with pytest.raises(Exception):
        table.replace(bad)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.append(spark.createDataFrame([(4, "d")], "k int, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (4, "d")]
    table.replace(spark.createDataFrame([(9, "z")], "k int, v string"))
    assert [tuple(r) for r in table.read().collect()] == [(9, "z")]


FAC = "id string, razon_social string, comuna string, detail_url string, lat double, lon double, last_scraped_at timestamp"
EVT = "id long, facility_id string, section string, rol_or_expediente string, fecha date, estado string, raw string, scraped_at timestamp"


def test_facilities_upsert_keeps_hand_filled_positions(spark):
    stored = spark.createDataFrame([("u1", "Old", "Quintero", "u1", -32.7, -71.5, OLD), ("u2", "Gone", "Quintero", "u2", None, None, OLD)], FAC)
    batch = spark.createDataFrame([("u1", "New", None, "u1", RUN), ("u3", "Fresh", "Puchuncaví", "u3", RUN)],
                                  "id string, razon_social string, comuna string, detail_url string, last_scraped_at timestamp")
    out = {r["id"]: r for r in TB.facilities_upsert(stored, batch).collect()}
    assert (out["u1"]["razon_social"], out["u1"]["comuna"], out["u1"]["lat"]) == ("New", None, -32.7)
    assert out["u2"]["razon_social"] == "Gone" and out["u3"]["lat"] is None


def test_event_append_skip_existing_and_cascade(spark):
    stored = spark.createDataFrame(
        [
            (1, "u1", "Fiscalizaciones", "E-1", None, "Abierto", '{"Expediente": "E-1", "Estado": "Abierto"}', OLD),
            (2, "u9", "Fiscalizaciones", "E-2", None, None, '{"Expediente": "E-2"}', OLD),
            (3, None, "Fiscalizaciones", "E-3", None, None, "{}", OLD),
        ],
        EVT,
    )
    batch = spark.createDataFrame(
        [
            ("u1", "Fiscalizaciones", 1, "E-1", None, "Abierto", '{"Estado":"Abierto","Expediente":"E-1"}'),
            ("u1", "Fiscalizaciones", 2, "E-4", None, "Nuevo", '{"Expediente":"E-4","Estado":"Nuevo"}'),
            ("u1", "Fiscalizaciones", 3, "E-4", None, "Nuevo", '{"Expediente":"E-4","Estado":"Nuevo"}'),
        ],
        "facility_id string, section string, position int, rol_or_expediente string, fecha date, estado string, raw string",
    )
    fresh = TB.events_not_stored(batch, stored)
    assert [(r["rol_or_expediente"], r["position"]) for r in fresh.collect()] == [("E-4", 2)]
    appended = TB.events_to_append(batch, stored, RUN)
    assert sorted(r["id"] for r in appended.collect()) == [4, 5, 6]
    assert [r["scraped_at"] for r in appended.collect()] == [RUN] * 3
    facilities = spark.createDataFrame([("u1", "A", "Q", "u1", None, None, OLD), ("u2", "B", "Q", "u2", None, None, OLD)], FAC)
    assert [r["id"] for r in TB.orphan_events(stored, facilities).collect()] == [2]
    linked = spark.createDataFrame([("u1",), (None,)], "detail_url string")
    retired = TB.retired_facilities(facilities, linked)
    assert [r["id"] for r in retired.collect()] == ["u2"]
    kept_f, kept_e = TB.without_retired(facilities, stored, retired)
    assert [r["id"] for r in kept_f.collect()] == ["u1"] and kept_e.count() == 3


def test_stored_key_check(spark):
    readings = _stored(spark).unionByName(_stored(spark).where("id = 1"))
    facilities = spark.createDataFrame([("u1", "A", "Q", "u1", None, None, OLD)], FAC)
    events = spark.createDataFrame([(1, "u1", "S", "R", None, None, "{}", OLD)], EVT)
    out = [(r["table_name"], r["key_text"], r["n_rows"]) for r in TB.stored_key_check(readings, facilities, events).collect()]
    assert out == [("stored_readings", "QUINTERO|S1|Cobre|2020-03-05", 2)]


SUB = ("id string, happened_at timestamp, report_type string, notes string, reporter_name string, lat double, "
       "lon double, reported_to_directemar boolean, created_at timestamp")


def test_community_reports(spark):
    # made-up form submissions: a double submission with id, two identical id-less rows, odd types
    rows = [
        ("a", RUN, " Smell ", "olor 🐟\nfuerte", None, -32.7, -71.5, None, None),
        ("a", RUN, " Smell ", "olor 🐟\nfuerte", None, -32.7, -71.5, None, None),
        (None, RUN, "", "x", "Ana", -71.5, -32.7, True, OLD),
        (None, RUN, "", "x", "Ana", -71.5, -32.7, True, OLD),
        ("b", None, "oil", "y", None, None, None, False, OLD),
    ]
    subs = spark.createDataFrame(rows, SUB)
    counts = {(r["day"], r["report_type"]): (r["n_reports"], r["n_located"]) for r in CR.daily_report_counts(subs).collect()}
    assert counts == {(RUN.date(), "smell"): (1, 1), (RUN.date(), None): (1, 0)}
    conformed = CR.conform_reports(subs, RUN)
    got = conformed.collect()
    assert len(got) == 4 and len({r["id"] for r in got}) == 4
    by_id = {r["id"]: r for r in got}
    assert by_id["a"]["reported_to_directemar"] is False and by_id["a"]["created_at"] == RUN
    assert by_id["a"]["notes"] == "olor 🐟\nfuerte" and by_id["a"]["report_type"] == " Smell "
    existing = spark.createDataFrame([("a",)], "id string")
    assert {r["id"] for r in CR.reports_to_insert(conformed, existing).collect()} == set(by_id) - {"a"}


def test_event_timeline_follows_status_changes(spark):
    from caleta.operators.events import facility_event_timeline

    week = dt.timedelta(days=7)
    # made-up weekly copies of one case whose status changes in the third week
    rows = [
        (1, "u1", "Fiscalizaciones", "E-1", None, "Abierto", "{}", OLD),
        (2, "u1", "Fiscalizaciones", "E-1", None, "Abierto", "{}", OLD + week),
        (3, "u1", "Fiscalizaciones", "E-1", None, "Cerrado", "{}", OLD + 2 * week),
        (4, "u1", "Fiscalizaciones", "E-1", None, "Cerrado", "{}", OLD + 3 * week),
        (5, None, "Fiscalizaciones", "E-2", None, None, "{}", OLD),
    ]
    got = {r["rol_or_expediente"]: r for r in facility_event_timeline(spark.createDataFrame(rows, EVT)).collect()}
    e1 = got["E-1"]
    assert (e1["first_seen_at"], e1["last_seen_at"]) == (OLD, OLD + 3 * week)
    assert (e1["current_estado"], e1["status_since"], e1["n_statuses"]) == ("Cerrado", OLD + 2 * week, 2)
    assert got["E-2"]["current_estado"] is None and got["E-2"]["n_statuses"] == 1
