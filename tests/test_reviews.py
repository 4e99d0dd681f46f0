"""Reviews of series, names and incidents against plain restatements on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from caleta.config import CONFLICT_MARKER
from caleta.operators.incidents import report_incidents
from caleta.operators.place_names import similar_place_names
from caleta.operators.series import (
    bay_comparison,
    below_detection_range,
    split_series,
    unsupported_published_readings,
    value_outliers,
)

CLEAN = "body string, matrix string, station string, parameter string, sample_date date, valor double, unidad string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_by_brute_force(spark):
    draw = random.Random(5)
    names = {"", "a", "B", "b", "ab", "Muelle", "MUELLE", "Muele ", "Müelle", "x" * 3000, "x" * 2998 + "yz", "x" * 2997}
    for _ in range(120):
        names.add("".join(draw.choice("abñ ") for _ in range(draw.randrange(9))))
    rows = [(body, name, station) for body in ("P", "Q") for name in names for station in draw.choices(["1", "2", None], k=3)]
    found = {(r.body, r.name_a, r.name_b): (r.edits, r.rows_a, r.rows_b, r.shared_stations) for r in similar_place_names(
        spark.createDataFrame([*rows, (None, "a", "1"), ("P", None, "1")], "body string, place_name string, station string")).collect()}
    stations = {}
    for body, name, station in rows:
        stations.setdefault((body, name), set()).add(station)
    want = {}
    for body in ("P", "Q"):
        for a, b in combinations(sorted(names), 2):
            if abs(len(a) - len(b)) <= 2 and (n := edits(a.lower(), b.lower())) <= 2:
                want[body, a, b] = (n, 3, 3, len((stations[body, a] & stations[body, b]) - {None}))
    assert found == want


def kilometres(a, b) -> float:
    lat1, lon1, lat2, lon2 = (math.radians(v) for v in (a[1], a[2], b[1], b[2]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_incidents_by_brute_force(spark):
    draw, start = random.Random(2), dt.datetime(2026, 1, 1)
    rows = []
    for lat, lon, spread, days, n in ((-32.7, -71.5, 0.1, 3, 250), (-55.8, -67.0, 0.1, 2, 150), (-17.1, -70.0, 0.02, 1, 100)):
        rows += [(start + dt.timedelta(days=days * draw.random()), lat + spread * draw.random(), lon + spread * draw.random(),
                  draw.choice([" Smell", "oil", "", None])) for _ in range(n)]
    odd = [(None, -32.0, -71.0, "oil"), (start, None, -71.0, "oil"), (start, -71.0, -32.0, "oil"), (start, float("nan"), -71.0, "oil")]
    submitted = spark.createDataFrame([*rows, *rows[:9], *odd], "happened_at timestamp, lat double, lon double, report_type string")
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if abs(rows[i][0] - rows[j][0]) <= dt.timedelta(hours=3) and kilometres(rows[i], rows[j]) <= 2 and label[i] != label[j]:
            label = [label[i] if x == label[j] else x for x in label]
    want = []
    for group in set(label):
        own = [row for row, x in zip(rows, label) if x == group]
        want.append((min(r[0] for r in own), max(r[0] for r in own), len(own), round(sum(r[1] for r in own) / len(own), 9),
                     sorted({r[3].strip().lower() for r in own if r[3]})))
    found = [(r.first_at, r.last_at, r.n_reports, round(r.lat, 9), r.report_types) for r in report_incidents(submitted).collect()]
    assert sorted(found) == sorted(want) and 20 < len(want) < len(rows)
    assert report_incidents(submitted.limit(0)).count() == 0


def test_readings_below_their_limit_bound_the_mean(spark):
    day = dt.date(2020, 5, 1)
    values = [("4", 4.0), (" < 0,5 ", None), ("<1", None), ("<LD", None), ("<-1", None), ("ND", None), (None, None)]
    rows = [("B", "AGUA", "Cu", "mg/L", day, *v) for v in values] + [("B", "AGUA", "Cu", None, day, "<1", None),
                                                                   ("B", "AGUA", "Zn", "mg/L", day, "1", 1.0)]
    found = below_detection_range(spark.createDataFrame(
        rows, "body string, matrix string, parameter string, unit string, sample_date date, value_raw string, value double"))
    assert [tuple(r)[4:] for r in found.collect()] == [(2020, 1, 2, 4.0, 4 / 3, 5.5 / 3)]


def series(spark, values, unit="mg/L", body="B", station="1"):
    return spark.createDataFrame([(body, "AGUA", station, "Cu", dt.date(2020, 1, 1) + dt.timedelta(days=i), v, unit)
                                  for i, v in enumerate(values)], CLEAN)


def test_outliers_stand_apart_from_their_series(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 1000.0]
    found = value_outliers(series(spark, values).union(series(spark, [5.0] * 9 + [5.1], None)).union(
        series(spark, values, CONFLICT_MARKER)).union(series(spark, values[1:], station="2"))).collect()
    assert {(r.valor, r.median_value, r.mad, r.n_history, r.deviations) for r in found} == {
        (1000.0, 5.5, 2.5, 10, 994.5 / 2.5), (5.1, 5.0, 0.0, 10, None)}


def test_each_station_counts_once_in_the_bay_comparison(spark):
    rows = [("Quintero", "1", 1.0), ("QUINTERO", "1", 3.0), ("QUINTERO", "1", 9.0), ("PUCHUNCAVÍ", "1", 5.0), ("Zapallar", "1", 2.0),
            ("ELSEWHERE", "1", 50.0), ("QUINTAY", "1", None)]
    published = spark.createDataFrame([("AGUA", "Cu", None, dt.date(2020, 1, 1), *r) for r in rows],
                                      "matriz string, parametro string, unidad string, fecha date, cuerpo_de_agua string, "
                                      "estacion_poal string, valor double")
    assert [tuple(r) for r in bay_comparison(published).collect()] == [("AGUA", "Cu", None, 2020, 4.0, 2.0, 2, 1, 2.0)]


def test_series_split_by_spelling(spark):
    clean = series(spark, [1.0] * 4, body="PUCHUNCAVÍ").union(series(spark, [1.0] * 2, body=" Puchuncaví  ")) \
        .union(series(spark, [1.0], body="QUINTAY"))
    assert [tuple(r) for r in split_series(clean).collect()] == [("PUCHUNCAVÍ", "AGUA", "1", "Cu", 2, 6, 2, 2)]


def test_published_rows_that_the_file_no_longer_supports(spark):
    day = dt.date(2020, 1, 1)
    clean = series(spark, [1.0], body="QUINTERO").union(series(spark, [1.0], body="ELSEWHERE")).union(series(spark, [1.0], body="FAR"))
    keys = [("QUINTERO", "1", day), ("ELSEWHERE", "1", day), ("QUINTAY", "1", day), ("QUINTERO", "2", day), ("QUINTERO", None, day)]
    stored = spark.createDataFrame([(i, b, "AGUA", s, "Cu", d, 1.0) for i, (b, s, d) in enumerate(keys)],
                                   "id bigint, cuerpo_de_agua string, matriz string, estacion_poal string, parametro string, "
                                   "fecha date, valor double")
    assert {(r.id, r.reason, r.current_body) for r in unsupported_published_readings(stored, clean).collect()} == {
        (1, "out_of_scope", None), (2, "other_body", "ELSEWHERE"), (3, "not_in_file", None), (4, "not_in_file", None)}
