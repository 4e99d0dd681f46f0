"""Sketch-based queries against exact answers computed from the same rows."""

from __future__ import annotations

import math

from frames import data_root

from caleta.operators import insights as I
from caleta.operators import readings as R
from caleta.operators import stations as S
from caleta.sources.raw_readings import read_raw_readings


def test_approx_median_rank_is_within_bound(spark):
    folder = str(data_root() / "sf0.01")
    coords = S.station_canonical_coordinates(R.typed_readings(read_raw_readings(spark, folder)))
    approx = {r["body"]: r for r in S.approx_body_median_position(coords).collect()}
    by_body = {}
    for r in coords.collect():
        by_body.setdefault(r["body"], []).append((r["lat_canonical"], r["lon_canonical"]))
    for body, pairs in by_body.items():
        n = len(pairs)
        assert approx[body]["n_stations"] == n
        band = max(1, math.ceil(0.01 * n))
        for axis, field in ((0, "median_lat"), (1, "median_lon")):
            values = sorted(p[axis] for p in pairs)
            got = approx[body][field]
            ranks = [i for i, v in enumerate(values) if v == got]
            middle = (n - 1) / 2
            assert ranks and min(abs(i - middle) for i in ranks) <= band + 0.5, (body, field)


def test_approx_distinct_counts_are_within_five_percent(spark):
    folder = str(data_root() / "sf0.01")
    typed = R.typed_readings(read_raw_readings(spark, folder))
    approx = {r["body"]: r for r in I.approx_distinct_per_body(typed).collect()}
    exact = {}
    for r in typed.select("body", "station", "parameter", "sample_date").where("body is not null").collect():
        e = exact.setdefault(r["body"], {"n": 0, "station": set(), "parameter": set(), "sample_date": set()})
        e["n"] += 1
        for c in ("station", "parameter", "sample_date"):
            if r[c] is not None:
                e[c].add(r[c])
    assert set(approx) == set(exact)
    for body, e in exact.items():
        a = approx[body]
        assert a["n_rows"] == e["n"]
        for col, field in (("station", "n_stations"), ("parameter", "n_parameters"), ("sample_date", "n_dates")):
            true = len(e[col])
            assert abs(a[field] - true) <= max(1, 0.05 * true), (body, col, a[field], true)
