"""Limit alerts and sampling gaps on small hand-worked series."""

from __future__ import annotations

import datetime as dt

from caleta.config import CONFLICT_MARKER
from caleta.operators.insights import parameter_limit_exceedances, sampling_gaps

SCHEMA = "body string, matrix string, station string, parameter string, sample_date date, valor double, unidad string"


def clean(spark, rows):
    return spark.createDataFrame([("B", "AGUA", "1", "Cu", dt.date(*d), v, u) for d, v, u in rows], SCHEMA)


def test_only_readings_above_their_own_limit_count(spark):
    rows = [((2020, 1, 5), 2.0, "mg/L"), ((2020, 1, 9), 1.0, "mg/L"), ((2020, 1, 20), 3.0, "mg/L"), ((2020, 2, 1), 1.0, "mg/L"),
            ((2020, 3, 1), 9.0, "ug/L"), ((2020, 3, 2), 9.0, CONFLICT_MARKER), ((2020, 3, 3), None, "mg/L")]
    limits = spark.createDataFrame([("Cu", "AGUA", "mg/L", 1.0, "N1"), ("Cu", "AGUA", "ug/L", None, None)],
                                   "parameter string, matrix string, unit string, limit_value double, norm string")
    found = parameter_limit_exceedances(clean(spark, rows), limits).collect()
    assert [(r.month, r.n_readings, r.n_exceedances, r.max_value, r.last_exceedance, r.norm) for r in found] == [
        (dt.date(2020, 1, 1), 3, 2, 3.0, dt.date(2020, 1, 20), "N1")]


def test_gaps_lie_between_sampled_half_years(spark):
    rows = [((2019, 12, 31), 1.0, "m"), ((2021, 1, 1), None, "m"), ((2021, 7, 1), 1.0, "m"), ((2021, 8, 1), 1.0, "m")]
    assert [tuple(r)[4:] for r in sampling_gaps(clean(spark, rows)).collect()] == [
        (dt.date(2020, 1, 1), dt.date(2020, 12, 31), 2)]
