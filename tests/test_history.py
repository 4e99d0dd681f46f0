"""The rebuilt compliance history against a plain loop over weeks. All pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from caleta.operators import tables as TB
from caleta.plans.compliance import ComplianceStages
from caleta.plans.maintenance import compliance_history_rebuild
from caleta.sinks.versioned import VersionedTable

MONDAY = dt.datetime(2026, 3, 2)
SITE = "https://registro.example/ficha/"


def listing(*links: str) -> str:
    rows = "".join(f"<tr><td>1</td><td>Planta {link}</td><td>Enap {link}</td><td>Región de Valparaíso</td><td>Energía</td>"
                   f'<td>Quintero</td><td><a href="{SITE}{link}">Ver</a></td></tr>' for link in links)
    return f'<table id="tResultado"><tbody>{rows}</tbody></table>'


def detail(*cases: str) -> str:
    rows = "".join(f"<tr><td>{case[:2]}</td><td>{case[2:]}</td></tr>" for case in cases)
    return ('<h1>Planta</h1><div id="procedimientos-sancionatorios"><table><tr><th>Rol</th><th>Estado</th></tr>'
            f"{rows}</table></div>")


def at(week: int, hours: int) -> dt.datetime:
    return MONDAY + dt.timedelta(weeks=week, hours=hours)


RESULTS = [("p1", 1, at(1, 5), listing("a", "b")), ("p1", 1, at(3, 0), listing("a", "c", "d"))]
DETAILS = [
    ("a", at(0, 0), detail("D1open")), ("a", at(1, 3), detail("D1open", "D2open")), ("a", at(1, 167), detail("D1shut")),
    ("a", at(2, 1), detail("D1open", "D1open")), ("a", at(4, 2), detail("D1shut", "D3")), ("b", at(2, 0), detail("D1open")),
    ("b", at(2, 9), detail("D9open")), ("c", at(0, 1), detail("D1open")), ("x", at(5, 1), detail("D1open")),
]


def pages(spark):
    results = spark.createDataFrame(RESULTS, "url string, page_no int, retrieved_at timestamp, html string")
    details = spark.createDataFrame([(SITE + url, *rest) for url, *rest in DETAILS],
                                    "url string, retrieved_at timestamp, html string")
    return results, details


def week_by_week(spark) -> tuple[list[tuple], list[tuple]]:
    """Facilities and events after running the weekly job for one week after the other."""
    results, details = pages(spark)
    facilities = spark.createDataFrame([], "id string, razon_social string, comuna string, detail_url string, lat double, "
                                           "lon double, last_scraped_at timestamp")
    events: dict[tuple, list] = {}
    for week in range(6):
        seen = [frame.where(f"retrieved_at < timestamp'{at(week + 1, 0)}'") for frame in (results, details)]
        stages = ComplianceStages(*seen)
        facilities = spark.createDataFrame(TB.facilities_upsert(facilities, stages.facility_rows).collect(), facilities.schema)
        for e in stages.events.collect():
            key = e.facility_id, e.section, e.rol_or_expediente, e.estado, json.dumps(json.loads(e.raw), sort_keys=True)
            monday = at(week, 0).date()
            events.setdefault(key, [monday])[1:] = [monday]
    return sorted(map(tuple, facilities.collect())), sorted((*k, *v) for k, v in events.items())


def test_history_equals_running_every_week(spark, scratch):
    for name, frame in zip(("result_pages", "detail_pages"), pages(spark)):
        frame.write.parquet(f"{scratch}/{name}.parquet")
    facilities, events = week_by_week(spark)
    for _ in range(2):  # rebuilding gives the same rows again
        rebuilt = compliance_history_rebuild(spark, scratch, f"{scratch}/tables").collect()
        got = sorted((r.facility_id, r.section, r.rol_or_expediente, r.estado, json.dumps(json.loads(r.raw), sort_keys=True),
                      r.first_week, r.last_week) for r in rebuilt)
        assert got == events and len(events) == 5
    table = VersionedTable(spark, f"{scratch}/tables/rebuilt_facilities")
    assert sorted(map(tuple, table.read().collect())) == facilities
