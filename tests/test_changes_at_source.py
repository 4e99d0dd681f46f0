"""Moved stations and renamed columns, against plain restatements on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np

from caleta.operators.headers import match_headers
from caleta.operators.positions import period_starts, station_position_periods

SECTION = "label string, url string, retrieved_at int, rows array<map<string,string>>"


def cheapest_starts(places: list[int], move_cost: int) -> list[int]:
    """Tries every way to cut the series."""
    def cost(starts):
        ends = [*starts[1:], len(places)]
        stray = sum(b - a - max(Counter(places[a:b]).values()) for a, b in zip(starts, ends))
        return stray + move_cost * (len(starts) - 1), len(starts), starts

    days = range(1, len(places))
    return min(cost([0, *cuts]) for n in range(len(places)) for cuts in combinations(days, n))[2]


def test_periods_by_brute_force():
    draw = random.Random(3)
    for _ in range(250):
        places = [draw.randrange(draw.choice([1, 2, 3, 4])) for _ in range(draw.randrange(1, 10))]
        move_cost = draw.choice([1, 2, 3])
        assert period_starts(np.array(places), move_cost) == cheapest_starts(places, move_cost), (places, move_cost)


def test_move_is_told_from_stray_days(spark):
    day = dt.date(2001, 1, 1)
    rows = []
    for i in range(40):
        lat = -32.7 if i < 15 else -32.5
        lat = -32.1 if i in (3, 20, 21) else lat
        rows += [("B", "1", day + dt.timedelta(i), lat, -71.5)] * 2 + [("B", "1", day + dt.timedelta(i), -32.9, -71.5)]
    rows += [("B", "2", day, -32.2, -71.4), ("B", "2", day, -32.3, -71.4)]  # a tie within a day
    rows += [(None, "1", day, -32.7, -71.5), ("B", None, day, -32.7, -71.5), ("B", "3", None, -32.7, -71.5),
             ("B", "4", day, 10.0, -71.5), ("B", "4", day, None, None)]
    typed = spark.createDataFrame(rows, "body string, station string, sample_date date, lat double, lon double")
    found = sorted(tuple(row) for row in station_position_periods(typed).collect())
    assert found == [
        ("B", "1", day, day + dt.timedelta(14), -32.7, -71.5, 15, 1),
        ("B", "1", day + dt.timedelta(15), day + dt.timedelta(39), -32.5, -71.5, 25, 2),
        ("B", "2", day, day, -32.3, -71.4, 1, 0),
    ]
    assert station_position_periods(typed.limit(0)).count() == 0


def test_renamed_headers_are_found_by_their_values(spark):
    before = [("S", "a", 1, [{"Rol": "D-1", "Fecha Inicio": "01-02-2020", "Nota": ""}, {"Rol": "D-2", "Fecha Inicio": None}]),
              ("S", "b", 1, [{"Rol": "D-1", "Lugar": "Quintero"}]), ("T", "a", 1, [{"Rol": "X"}]), ("T", "b", 1, [])]
    after = [("S", "a", 1, [{"Fecha de Inicio": "01-02-2020", "Caso": "D-1"}, {"Caso": "D-2", "Copia": "D-2"}]),
             ("S", "b", 1, [{"Caso": "D-1", "Z": "Quintero", "Y": "Quintero"}]), ("T", "a", 1, [{"Rol": "Z"}])]
    found = match_headers(spark.createDataFrame(before, SECTION), spark.createDataFrame(after, SECTION))
    assert sorted(map(tuple, found.collect())) == [
        ("S", "Fecha Inicio", "Fecha de Inicio", 1.0, 1), ("S", "Lugar", "Y", 1.0, 1), ("S", "Rol", "Caso", 1.0, 3),
        ("T", "Rol", None, 0.0, 1)]
