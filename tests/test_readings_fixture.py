"""The readings operators on thirteen hand-made dirty lab lines with hand-worked answers.

The rows are made up for the test; each one exercises a rule: replicates, name
drift, corrupted coordinates, unpadded and impossible dates, null tokens, unit
conflicts, the inclusive corner of the box and a null station.
"""

from __future__ import annotations

import datetime as dt

import pytest

from caleta.config import CONFLICT_MARKER, RAW_READING_COLUMNS
from caleta.operators import collapse as C
from caleta.operators import readings as R
from caleta.operators import stations as S
from caleta.plans.readings import ReadingsStages
from caleta.sources.raw_readings import MissingColumnError, raw_text_schema, scan_raw_readings

LINES = [
    # body, matrix, station, place_name, parameter, date_raw, value_raw, unit, lat_raw, lon_raw, year, semester, lab, criterion
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventanas", "Cobre", "05-03-2020", "1,0", "ug/L", "-32,75", "-71,49", "2020", "1", "", "NADA"),
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventanas", "Cobre", "05-03-2020", "3,0", "ug/L", "-3.291.528", "-71,49", "2020", "1", "Lab B", "MEDIA"),
    ("QUINTERO", "AGUA", "010-A-Qu", "Caleta Ventana", "Cobre", "5-3-2020", "1.080.466.662", "ug/L", "-32,75", "-71,49", "2020", "1", "Lab B", "NADA"),
    ("QUINTERO", "SEDIMENTO", "010-A-Qu", "Caleta Ventanas", "Cobre", "05-03-2020", "40", "mg/kg", "-32,76", "-71,49", "2020", "1", "Lab A", "NADA"),
    ("QUINTERO", "AGUA", "020-A-Qu", "", "Plomo", "10-09-2021", "2", "ug/L", "-32,77", "-71,51", "2021", "2", "Lab A", "NADA"),
    ("QUINTERO", "AGUA", "020-A-Qu", "NA", "Plomo", "10-09-2021", "0,004", "mg/L", "-32,77", "-71,51", "2021", "2", "Lab A", "NADA"),
    ("QUINTERO", "AGUA", "040-A-Qu", "Muelle Sur", "Cobre", "10-09-2021", "5", "ug/L", "-33,5", "-71,5", "2021", "2", "Lab A", "NADA"),
    ("QUINTERO", "SEDIMENTO", "122-S-Qu", "Punta Norte", "Cadmio Total", "10-09-2021", "", "mg/kg", "-327.718", "-71,5", "2021", "2", "Lab A", "NADA"),
    ("QUINTERO", "AGUA", "040-A-Qu", "Muelle Sur", "Cobre", "31-02-2021", "6", "ug/L", "-33,5", "-71,5", "2021", "1", "Lab A", "NADA"),
    ("CONCÓN", "AGUA", "010-A-Co", "Playa Amarilla", "Cobre", "05-03-2020", "1.080", "ug/L", "-32,92", "-71,52", "2020", "1", "Lab A", "NADA"),
    ("CONCÓN", "AGUA", "010-A-Co", "Playa Amarilla", "Cobre", "05-03-2020", "2,92", "", "-32,92", "-71,52", "2020", "1", "Lab A", "NADA"),
    ("Zapallar", "AGUA", "010-A-Za", "Bahía", "Cobre", "05-03-2020", "0,5", "ug/L", "-17", "-66", "2020", "1", "Lab A", "NADA"),
    ("QUINTERO", "AGUA", "", "Sin código", "Cobre", "05-03-2020", "9", "ug/L", "-32,7", "-71,5", "2020", "1", "Lab A", "NADA"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    n_extra = len(RAW_READING_COLUMNS) - 14
    rows = [(i + 1, *line, *([None] * n_extra)) for i, line in enumerate(LINES)]
    return scan_raw_readings(spark.createDataFrame(rows, raw_text_schema()))


@pytest.fixture(scope="module")
def stages(scanned):
    return ReadingsStages(scanned)


def _by_key(rows):
    return {(r["body"], r["matrix"], r["station"], r["parameter"]): r for r in rows}


def test_clean_table(stages):
    clean = _by_key(stages.clean("mean").collect())
    assert len(clean) == 7
    co = clean[("CONCÓN", "AGUA", "010-A-Co", "Cobre")]
    assert co["valor"] == pytest.approx(2.0) and co["unidad"] == CONFLICT_MARKER
    assert co["n_source_rows"] == 2 and co["value_range"] == pytest.approx(1.84)
    assert co["toponimo"] == "Playa Amarilla" and co["toponimo_flag"] is False
    assert (co["lat"], co["lon"], co["laboratorio"]) == (-32.92, -71.52, "Lab A")
    qu = clean[("QUINTERO", "AGUA", "010-A-Qu", "Cobre")]
    assert qu["valor"] == pytest.approx(2.0) and qu["unidad"] == "ug/L" and qu["n_source_rows"] == 3
    assert qu["value_range"] == pytest.approx(2.0) and qu["toponimo"] == "Caleta Ventanas" and qu["toponimo_flag"]
    assert (qu["lat"], qu["lon"]) == (-32.75, -71.49) and qu["laboratorio"] is None
    assert qu["sample_date"] == dt.date(2020, 3, 5) and qu["anio"] == 2020
    pb = clean[("QUINTERO", "AGUA", "020-A-Qu", "Plomo")]
    assert pb["valor"] == pytest.approx(1.002) and pb["unidad"] == CONFLICT_MARKER and pb["toponimo"] is None
    sed = clean[("QUINTERO", "SEDIMENTO", "010-A-Qu", "Cobre")]
    assert sed["valor"] == 40.0 and (sed["lat"], sed["lon"]) == (-32.75, -71.49)
    cd = clean[("QUINTERO", "SEDIMENTO", "122-S-Qu", "Cadmio Total")]
    assert cd["valor"] is None and cd["value_range"] == 0.0 and cd["lat"] is None and cd["coord_source"] == "unresolved"
    za = clean[("Zapallar", "AGUA", "010-A-Za", "Cobre")]
    assert (za["lat"], za["lon"]) == (-17.0, -66.0) and za["coord_source"] == "station_canonical"


def test_latest_keeps_the_last_line_even_when_null(stages):
    latest = _by_key(stages.clean("latest").collect())
    assert latest[("QUINTERO", "AGUA", "010-A-Qu", "Cobre")]["valor"] is None
    assert latest[("CONCÓN", "AGUA", "010-A-Co", "Cobre")]["valor"] == pytest.approx(2.92)
    assert latest[("QUINTERO", "AGUA", "020-A-Qu", "Plomo")]["valor"] == pytest.approx(0.004)


def test_stricter_collapse_variants(stages):
    nulled = _by_key(stages.clean("mean", null_on_conflict=True).collect())
    assert nulled[("CONCÓN", "AGUA", "010-A-Co", "Cobre")]["valor"] is None
    assert nulled[("QUINTERO", "AGUA", "010-A-Qu", "Cobre")]["valor"] == pytest.approx(2.0)
    dropped = _by_key(stages.clean("mean", drop_unparsed=True).collect())
    assert ("QUINTERO", "SEDIMENTO", "122-S-Qu", "Cadmio Total") not in dropped
    assert dropped[("QUINTERO", "AGUA", "010-A-Qu", "Cobre")]["n_source_rows"] == 2


def test_reports(stages, scanned):
    variants = S.station_name_variants(scanned).collect()
    assert [(r["station"], r["n_variants"], r["names_and_counts"]) for r in variants] == [
        ("010-A-Qu", 2, "Caleta Ventanas (3); Caleta Ventana (1)")
    ]
    issues = {(r["station"], r["issue_type"]): r for r in stages.coordinate_issues.collect()}
    out = issues[("040-A-Qu", "outlier_vs_water_body_median")]
    assert (out["lat_canonical"], out["lon_canonical"], out["n_valid_readings"]) == (-33.5, -71.5, 2)
    unresolved = issues[("122-S-Qu", "no_valid_coordinate_anywhere")]
    assert unresolved["lat_canonical"] is None and unresolved["n_valid_readings"] is None
    assert len(issues) == 2
    failures = R.parse_failure_report(stages.typed).collect()
    assert sorted(r["value_raw"] or "" for r in failures) == ["", "1.080.466.662"]
    conflict_rows = stages.unit_conflict_rows.select("line_no").collect()
    assert sorted(r["line_no"] for r in conflict_rows) == [5, 6, 10, 11]


def test_resolution_sources(stages):
    sources = {r["line_no"]: r["coord_source"] for r in stages.resolved.collect()}
    assert sources[13] == "row_reported_unverified"
    assert sources[8] == "unresolved"
    assert sources[2] == "station_canonical"


def test_stats_law(stages):
    row = C.collapse_stats(stages.enriched).first()
    assert row["rows_in"] == 13 and row["rows_out"] == 7
    source_rows = sum(r["n_source_rows"] for r in stages.clean("mean").collect())
    assert source_rows == 11 and row["rows_null_key"] == 2  # line 9 has no valid date, line 13 no station
    assert row["rows_in"] == row["rows_null_key"] + source_rows
    assert row["rows_in_conflict"] == 4 and row["groups_with_replicates"] == 3


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "line_no long, body string")
    with pytest.raises(MissingColumnError, match="matrix"):
        scan_raw_readings(df)


def test_clean_rows_in_order_equal_the_clean_table_after_one_shuffle(scanned, stages, scratch):
    stored = ReadingsStages(scanned, typed_folder=f"{scratch}/typed")
    for by_year in (False, True):
        ordered = stored.clean_in_order(by_year=by_year)
        plan = ordered._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
        rows = [tuple(r) for r in ordered.drop("sample_year").collect()]
        key = (lambda r: (r[4].year, *r[:5])) if by_year else (lambda r: r[:5])
        assert rows == sorted(map(tuple, stages.clean("mean").collect()), key=key)


def test_stages_within_some_places_equal_those_of_their_readings_alone(scanned, scratch):
    within = ReadingsStages(scanned, typed_folder=f"{scratch}/typed").within(("conc",))
    alone = ReadingsStages(R.filter_location(scanned, ("conc",)))
    for found, expected in ((within.clean_in_order(), alone.clean()), (within.unit_conflict_rows, alone.unit_conflict_rows),
                            (within.coordinate_issues, alone.coordinate_issues)):
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert within.unit_conflict_rows.count() == 2
