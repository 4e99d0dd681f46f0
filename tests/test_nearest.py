"""Nearest stations and start dates taken from stored pages, on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from caleta.operators import nearest
from caleta.operators.events import fill_start_dates
from caleta.operators.nearest import nearest_station


def test_every_place_in_the_country_gets_its_nearest_station(spark):
    stations = spark.createDataFrame(
        [("B", "2", -32.0, -71.0), ("A", "9", -32.0, -71.0), ("C", "1", -55.9, -66.1)],
        "body string, station string, lat double, lon double")
    places = spark.createDataFrame(
        [(1, -32.0, -71.0), (2, -17.0, -76.0), (3, -55.9, -75.9), (4, None, -71.0), (5, float("nan"), -71.0), (6, -71.0, -32.0),
         (1, -32.0, -71.0)], "id int, lat double, lon double")
    found = sorted((r.id, r.body, r.station) for r in nearest_station(places, stations).collect() if r.body)
    assert found == [(1, "A", "9"), (1, "A", "9"), (2, "A", "9"), (3, "C", "1")]
    assert nearest_station(places, stations.limit(0)).where("station is null and distance_km is null").count() == 7


def test_a_bay_full_of_stations_is_not_searched_whole(spark, monkeypatch):
    draw = random.Random(7)
    spots = [(-32.75 + draw.random() / 20, -71.5 + draw.random() / 20) for _ in range(1000)]
    stations = [("B", f"{k:04d}", *spot) for k, spot in enumerate(spots[:500])]
    places = [(k, *spot) for k, spot in enumerate(spots[500:])]
    looked_at, distance = spark.sparkContext.accumulator(0), nearest.distance_km

    @F.udf("double")
    def counted(km):
        looked_at.add(1)
        return km

    monkeypatch.setattr(nearest, "distance_km", lambda *points: counted(distance(*points)))
    found = nearest_station(spark.createDataFrame(places, "id int, lat double, lon double"), spark.createDataFrame(
        stations, "body string, station string, lat double, lon double")).collect()

    def km(lat1, lon1, lat2, lon2):
        lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * nearest.EARTH_RADIUS_KM * math.asin(math.sqrt(h))

    assert {r.id: r.station for r in found} == {
        k: min(stations, key=lambda s: km(lat, lon, *s[2:]))[1] for k, lat, lon in places}
    assert looked_at.value < len(places) * len(stations)


def test_missing_start_date_comes_from_pages_that_agree(spark):
    day, other = dt.date(2020, 1, 2), dt.date(2021, 3, 4)
    schema = "facility_id string, section string, rol_or_expediente string, fecha date"
    stored = spark.createDataFrame([("f", "s", "1", None), ("f", "s", "2", None), ("f", "s", "3", other), ("f", "s", None, None)], schema)
    pages = spark.createDataFrame(
        [("f", "s", "1", day), ("f", "s", "1", None), ("f", "s", "2", day), ("f", "s", "2", other), ("f", "s", "3", day), ("f", "s", None, day)],
        schema)
    assert {r.rol_or_expediente: r.fecha for r in fill_start_dates(stored, pages).collect()} == {
        "1": day, "2": None, "3": other, None: None}
