"""Column expressions on odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caleta.functions import (
    html_cell_text,
    in_bounds,
    parse_decimal_comma,
    parse_dmy_date,
    round_half_even,
    zip_headers_to_map,
)
from caleta.functions.parsing import decimal_text, null_if_token

NUMBERS = [
    ("1,0", 1.0),
    ("1.080", 1.08),
    ("1,080", 1.08),
    ("  2,5 ", 2.5),
    ("-327.718", -327.718),
    ("3,21E+00", 3.21),
    (",5", 0.5),
    ("1.080.466.662", None),
    ("1.234,5", None),
    ("<0,01", None),
    ("ND", None),
    ("inf", None),
    ("nan", None),
    ("1e999", None),
    ("0x1p3", None),
    ("1.5d", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_parse_decimal_comma(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal_comma("t").alias("v")).first()["v"]
    assert got == (pytest.approx(expected) if expected is not None else None)


DATES = [
    ("05-03-2020", dt.date(2020, 3, 5)),
    ("5-3-2020", dt.date(2020, 3, 5)),
    ("30-02-2011", None),
    ("2011-02-03", None),
    ("sin fecha", None),
    ("00-00-0000", None),
    ("1-1-1600", None),
    ("22-09-1677", dt.date(1677, 9, 22)),
    ("12-04-2262", None),
    (" 05-03-2020", None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_dmy_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_dmy_date("t").alias("d")).first()["d"]
    assert got == expected


def test_null_tokens_are_exact(spark):
    rows = [("NA",), (" NA",), ("na",), ("",), ("-",), ("nan",)]
    got = [r["v"] for r in spark.createDataFrame(rows, "t string").select(null_if_token("t").alias("v")).collect()]
    assert got == [None, " NA", "na", None, "-", None]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [-32.7500005, 0.0000025, 1.0000015, -71.4999995, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even("x").alias("r"))
    assert [r["r"] for r in df.collect()] == [float(np.round(v, 6)) for v in values]


def test_in_bounds_is_inclusive_and_never_null(spark):
    rows = [(-17.0, -66.0), (-56.0, -76.0), (-16.9, -70.0), (None, -70.0), (-71.0, -33.0)]
    df = spark.createDataFrame(rows, "lat double, lon double").select(in_bounds("lat", "lon").alias("b"))
    assert [r["b"] for r in df.collect()] == [True, True, False, False, False]


def test_html_cell_text(spark):
    # made-up cell contents covering line breaks, tags, entities and no-break spaces
    cells = [
        ("Sedimentos<BR/>Aguas marinas",),
        ("Aguas marinas<br>Otros<br>",),
        ("<b>D-1</b>",),
        ("En   curso",),
        ("A &amp; B",),
        ("04-05-2017&nbsp;",),
        ("a  b <br /> c",),
    ]
    got = [r["t"] for r in spark.createDataFrame(cells, "c string").select(html_cell_text("c").alias("t")).collect()]
    assert got == [
        "Sedimentos; Aguas marinas",
        "Aguas marinas; Otros;",
        "D-1",
        "En curso",
        "A &amp; B",
        "04-05-2017&nbsp;",
        "a b ; c",
    ]


def test_zip_headers_to_map_cuts_and_keeps_last_duplicate(spark):
    df = spark.createDataFrame(
        [(["A", "B", "A"], ["1", "2", "3"]), (["A", "B"], ["1"]), (["A"], ["1", "2"]), ([], [])],
        "h array<string>, c array<string>",
    )
    got = [r["m"] for r in df.select(zip_headers_to_map("h", "c").alias("m")).collect()]
    assert got == [{"A": "3", "B": "2"}, {"A": "1"}, {"A": "1"}, {}]
    keys = df.select(F.map_keys(zip_headers_to_map("h", "c")).alias("k")).first()["k"]
    assert keys == ["A", "B"]


def test_numbers_are_cleaned_without_patterns(spark):
    """Patterns that clean every number took most of the time of reading the lab lines."""
    texts = [(" \t1,5\r\n", "1.5"), ("\x0b-2,5e3 \f", "-2.5e3"), ("1,2,3", "1.2.3"), ("1 5", "1 5"), (" \n", ""), ("\xa01,5", "\xa01.5"), (None, None)]
    cleaned = spark.createDataFrame(texts, "raw string, want string").select(decimal_text("raw").alias("got"), "want")
    assert all(row.got == row.want for row in cleaned.collect())
    assert "regexp" not in cleaned._jdf.queryExecution().toString()
