"""Compliance operators on small hand-built registry pages with hand-worked answers.

All page contents, names, links and case numbers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from caleta.config import SECTION_NOT_FOUND
from caleta.operators import compliance as K
from caleta.plans.compliance import ComplianceStages

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)
T1 = dt.datetime(2026, 5, 8, 10, 0, 0)

LISTING = """<html><body><table id="tResultado">
<thead><tr><th>#</th><th>Unidad Fiscalizable</th><th>Nombre Razon Social</th><th>Región</th><th>Categoría</th><th>Comuna</th><th>Detalle</th></tr></thead>
<tbody>
<tr><td>1</td><td> Terminal Uno </td><td>Enap Ejemplo</td><td>Región de Valparaíso</td><td>Energía</td><td>Quintero</td><td><a href="/ficha/1">Ver</a></td></tr>
<tr><td>2</td><td>Planta Dos</td><td>Otra Ltda.</td><td>Región de Valparaíso</td><td>Pesca</td><td>Quintero</td><td><a href="https://example.org/ficha/2">Ver</a></td></tr>
<tr><td>3</td><td>Central AES</td><td>Andes Ejemplo</td><td>Región de Valparaíso</td><td>Energía</td><td>Puchuncaví</td><td></td></tr>
<tr><td colspan="7">Sin más resultados</td></tr>
</tbody></table></body></html>"""

# A second page without tbody, with padding, an entity and a no-break space.
LISTING_NO_TBODY = """<table id="tResultado">
<tr><th>#</th><th>Unidad</th></tr>
<tr><td>1</td><td>Muelle&nbsp;&nbsp;Cabenap</td><td>Puerto &amp; Cía</td><td>Región de Valparaíso</td><td>Puertos</td><td>Quintero</td><td><a href="/ficha/9">Ver</a></td></tr>
<tr><td>2</td><td>Fundición Sur</td><td>Minera</td><td>Región del Biobío</td><td>Minería</td><td>Coronel</td><td><a href="/ficha/8">Ver</a></td></tr>
</table>"""

DETAIL = """<h2>Terminal Uno</h2><h1>Ignored</h1>
<div id="procedimientos-sancionatorios"><div><table>
<thead><tr><th>Rol</th><th>Fecha Inicio</th><th>Estado</th></tr></thead>
<tbody><tr><td><b>D-1</b></td><td>01-02-2020</td><td>En   curso</td></tr><tr><td>D-2</td></tr></tbody></table></div></div>
<div id="sanciones"> Sin sanciones </div>
<div id="fiscalizaciones"><table>
<thead><tr><th>Expediente</th><th>Año actividad</th><th>Estado</th></tr></thead>
<tbody><tr><td>E-9</td><td>2021</td><td>A &amp; B</td><td>extra</td></tr></tbody></table></div>
<div id="seguimientos"><table><thead><tr><th>SubComponente Ambiental</th></tr></thead>
<tbody><tr><td>Sedimentos<BR/>Aguas marinas</td></tr><tr><td>Aguas marinas<br>Otros<br></td></tr></tbody></table></div>
<div id="instrumentos-aplicables"><table><thead><tr><th>Nombre</th></tr></thead>
<tbody><tr><td>P1</td></tr><tr><td></td></tr><tr><td>P2</td></tr><tr><td>P3</td></tr><tr><td>P4</td></tr></tbody></table></div>"""

# Odd detail page: no heading, a table without tbody, repeated header, empty Rol beside Expediente.
DETAIL_ODD = """<div id="medidas-provisionales"><table>
<tr><th>Rol</th><th>Expediente</th><th>Estado</th><th>Estado</th></tr>
<tr><td></td><td>MP-7</td><td>Vigente</td><td>Cerrada</td></tr>
</table></div>
<div id="procedimientos-sancionatorios"><table><tr><th>Rol</th><th>Fecha de Inicio</th></tr>
<tr><td>D-5</td><td>03-03-2023</td></tr></table></div>"""


@pytest.fixture(scope="module")
def stages(spark):
    results = spark.createDataFrame(
        [("https://registro.example/buscar?p=1", 1, T0, LISTING), ("https://registro.example/buscar?p=2", 1, T0, LISTING_NO_TBODY)],
        "url string, page_no int, retrieved_at timestamp, html string",
    )
    details = spark.createDataFrame(
        [
            ("https://registro.example/ficha/1", T0, "<h2>Old</h2>"),
            ("https://registro.example/ficha/1", T1, DETAIL),
            ("https://registro.example/ficha/9", T1, DETAIL_ODD),
            ("https://registro.example/ficha/9?x=1", T1, DETAIL_ODD),
        ],
        "url string, retrieved_at timestamp, html string",
    )
    return ComplianceStages(results, details)


def test_listing_rows(stages):
    rows = sorted(stages.listing.collect(), key=lambda r: (r["url"], r["position"]))
    assert len(rows) == 5
    first = rows[0]
    assert (first["position"], first["unidad_fiscalizable"], first["href"]) == (1, "Terminal Uno", "/ficha/1")
    assert rows[2]["href"] is None and rows[2]["comuna"] == "Puchuncaví"
    odd = rows[3]
    assert odd["unidad_fiscalizable"] == "Muelle Cabenap" and odd["razon_social"] == "Puerto & Cía"


def test_targets_links_and_join(stages):
    targets = {(r["unidad_fiscalizable"], r["matched_target"]) for r in stages.targets.collect()}
    assert targets == {("Terminal Uno", "ENAP"), ("Central AES", "AES ANDES"), ("Muelle Cabenap", "ENAP")}
    links = {r["unidad_fiscalizable"]: r["detail_url"] for r in stages.linked_targets.collect()}
    assert links["Terminal Uno"] == "https://registro.example/ficha/1" and links["Central AES"] is None
    joined = {r["detail_url"]: r for r in stages.joined.collect()}
    assert set(joined) == {"https://registro.example/ficha/1", "https://registro.example/ficha/9"}
    assert joined["https://registro.example/ficha/1"]["page_retrieved_at"] == T1
    missing = [(r["unidad_fiscalizable"], r["problem"]) for r in stages.missing.collect()]
    assert missing == [("Central AES", "no_link")]


def test_sections_and_details(stages):
    details = {(r["detail_url"], r["retrieved_at"]): r for r in stages.details.collect()}
    page = details[("https://registro.example/ficha/1", T1)]
    assert page["facility_name"] == "Terminal Uno" and page["source"] == "SNIFA"
    sec = page["sections"]
    assert len(sec) == 8
    assert sec["Sanciones"]["note"] == "Sin sanciones" and sec["Sanciones"]["rows"] == []
    assert sec["Titular"]["note"] == SECTION_NOT_FOUND
    procs = sec["Procedimientos Sancionatorios"]["rows"]
    assert procs == [{"Rol": "D-1", "Fecha Inicio": "01-02-2020", "Estado": "En curso"}, {"Rol": "D-2"}]
    assert sec["Fiscalizaciones"]["rows"] == [{"Expediente": "E-9", "Año actividad": "2021", "Estado": "A &amp; B"}]
    odd = details[("https://registro.example/ficha/9", T1)]
    assert odd["facility_name"] is None
    assert odd["sections"]["Medidas Provisionales"]["rows"] == [
        {"Rol": "", "Expediente": "MP-7", "Estado": "Cerrada"}
    ]


def test_event_rows(stages):
    events = stages.events.collect()
    by_key = {(r["facility_id"][-1], r["section"], r["position"]): r for r in events}
    assert len(events) == 5
    d1 = by_key[("1", "Procedimientos Sancionatorios", 1)]
    assert (d1["rol_or_expediente"], d1["estado"], d1["fecha"]) == ("D-1", "En curso", None)
    assert json.loads(d1["raw"]) == {"Rol": "D-1", "Fecha Inicio": "01-02-2020", "Estado": "En curso"}
    d2 = by_key[("1", "Procedimientos Sancionatorios", 2)]
    assert (d2["rol_or_expediente"], d2["estado"]) == ("D-2", None)
    assert by_key[("1", "Fiscalizaciones", 1)]["estado"] == "A &amp; B"
    mp = by_key[("9", "Medidas Provisionales", 1)]
    assert mp["rol_or_expediente"] == "MP-7"


def test_summaries(stages):
    lines = {(r["detail_url"], r["retrieved_at"]): r for r in K.summaries(stages.details).collect()}
    page = lines[("https://registro.example/ficha/1", T1)]
    assert page["lines"] == [
        "Sanction procedure D-1 (started 01-02-2020): En curso",
        "Sanction procedure D-2 (started ?): ?",
        "2 monitoring reports on file, covering: Aguas marinas, Otros, Sedimentos",
        "5 applicable permits/RCAs on file, including: P1; P2; P3...",
    ]
    odd = lines[("https://registro.example/ficha/9", T1)]
    assert odd["sanction_lines"] == ["Sanction procedure D-5 (started ?): ?"]
    assert odd["monitoring_line"] is None and odd["permit_line"] is None
    old = lines[("https://registro.example/ficha/1", T0)]
    assert old["lines"] == [SECTION_NOT_FOUND]


def test_facility_rows(stages):
    rows = {r["id"]: r for r in stages.facility_rows.collect()}
    row = rows["https://registro.example/ficha/1"]
    assert row["detail_url"] == row["id"] and row["razon_social"] == "Enap Ejemplo" and row["last_scraped_at"] == T1
