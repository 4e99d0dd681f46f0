"""Every readings query against its reference SQL, over the stored tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from caleta.plans import readings as Q
from caleta.plans.readings_sql import READINGS_SQL
from frames import assert_same_rows, duck, duck_rows, spark_rows
from frames import data_root

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return str(data_root() / request.param)


@pytest.mark.parametrize("name", sorted(READINGS_SQL))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(Q, name)(spark, folder)
    con = duck(folder)
    want = duck_rows(con, READINGS_SQL[name])
    got = spark_rows(df)
    assert_same_rows(got, want, df.columns)
