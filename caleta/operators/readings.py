"""Row-level operators of the readings job: typing, scoping, profiling, parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.config import LAT_RANGE, LOCATION_KEYWORDS, LON_RANGE, NATIONAL_WATCH_WORD, SCOPED_WATCH_WORD
from caleta.functions.parsing import (
    date_in_range,
    decimal_text,
    dmy_date_candidate,
    finite_or_null,
    in_bounds,
    number_from_decimal_text,
)
from caleta.functions.text import contains_any


def typed_readings(scanned: DataFrame) -> DataFrame:
    """Add ``value``, ``lat``, ``lon`` and ``sample_date`` parsed from the raw text.

    Failures become null; no row is dropped and the raw text stays beside the
    parsed value for the reports. Parsing runs in three projections so that
    every regex, cast and date parse is evaluated once per value.
    """
    step1 = scanned.withColumns(
        {
            "_value_text": decimal_text("value_raw"),
            "_lat_text": decimal_text("lat_raw"),
            "_lon_text": decimal_text("lon_raw"),
            "_date": dmy_date_candidate("date_raw"),
        }
    )
    step2 = step1.withColumns(
        {
            "_value": number_from_decimal_text("_value_text"),
            "_lat": number_from_decimal_text("_lat_text"),
            "_lon": number_from_decimal_text("_lon_text"),
        }
    )
    step3 = step2.withColumns(
        {
            "value": finite_or_null("_value"),
            "lat": finite_or_null("_lat"),
            "lon": finite_or_null("_lon"),
            "sample_date": date_in_range("_date"),
        }
    )
    return step3.drop("_value_text", "_lat_text", "_lon_text", "_date", "_value", "_lat", "_lon")


def flag_in_bounds(typed: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> DataFrame:
    """Add ``in_bounds``: both parsed coordinates inside the inclusive box, never null."""
    return typed.withColumn("in_bounds", in_bounds("lat", "lon", lat_range, lon_range))


def body_matches_keywords(keywords=LOCATION_KEYWORDS):
    """Lower-cased body contains any keyword (plain substring, accents not folded)."""
    return F.coalesce(contains_any(F.lower(F.col("body")), keywords), F.lit(False))


def filter_location(readings: DataFrame, keywords=LOCATION_KEYWORDS) -> DataFrame:
    """Keep the rows whose water body names one of the bay's places; a null body never matches."""
    return readings.where(body_matches_keywords(keywords))


def has_watch_word(readings: DataFrame, word: str) -> bool:
    """Whether any lower-cased body of ``readings`` contains ``word``.

    A distributed aggregate; only the single boolean reaches the driver.
    """
    row = readings.agg(F.max(F.lower(F.col("body")).contains(word)).alias("hit")).first()
    return bool(row["hit"]) if row is not None and row["hit"] is not None else False


def filter_location_with_watch_word(readings: DataFrame, keywords=LOCATION_KEYWORDS,
                                    watch_word: str = SCOPED_WATCH_WORD) -> DataFrame:
    """Keyword scope plus ``has_watch_word`` on every kept row."""
    kept = filter_location(readings, keywords)
    return kept.withColumn("has_watch_word", F.lit(has_watch_word(kept, watch_word)))


def water_body_profile(readings: DataFrame, watch_word: str = NATIONAL_WATCH_WORD) -> DataFrame:
    """One row: row count, sorted distinct non-null bodies, their number, and the watch-word flag."""
    bodies = F.array_sort(F.collect_set("body"))
    return readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        bodies.alias("bodies"),
        F.coalesce(F.max(F.lower(F.col("body")).contains(watch_word)), F.lit(False)).alias("has_watch_word"),
    ).select(
        "n_rows",
        "bodies",
        F.size("bodies").cast("int").alias("n_bodies"),
        "has_watch_word",
    )


def parse_failure_counts(typed: DataFrame) -> DataFrame:
    """One row: all rows, rows whose value did not parse, rows whose date did not parse."""
    return typed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_bad_value"),
        F.count_if(F.col("sample_date").isNull()).alias("n_bad_date"),
    )


PARSE_FAILURE_COLUMNS = ("body", "matrix", "station", "parameter", "year", "value_raw", "unit")


def parse_failure_report(typed: DataFrame) -> DataFrame:
    """Every reading whose value did not parse, with its identifying fields and raw text."""
    return typed.where(F.col("value").isNull()).select(*PARSE_FAILURE_COLUMNS)


# One to three digits, a dot and three digits: a decimal number here, a whole number where dots group thousands.
GROUPED_PATTERN = r"^\s*[+-]?[1-9][0-9]{0,2}\.[0-9]{3}\s*$"


def ambiguous_decimals(typed: DataFrame) -> DataFrame:
    """Readings whose dot may group thousands, beside the median of the other readings of their series.

    ``closer`` tells which reading of the text lies nearer that median by ratio; nothing is corrected.
    """
    series = ["body", "matrix", "station", "parameter", "unit"]
    typed = typed.withColumn("ambiguous", F.coalesce(F.col("value_raw").rlike(GROUPED_PATTERN), F.lit(False)))
    plain = F.when(~F.col("ambiguous"), F.col("value"))
    history = typed.groupBy(*series).agg(F.count(plain).alias("n_history"), F.median(plain).alias("median_value"))
    nearer = F.when(F.abs("median_value") > F.abs("value") * 1000 ** 0.5, "grouped").otherwise("as_read")
    return typed.where("ambiguous").join(history, series, "left").select(
        "line_no",
        *series,
        "value_raw",
        "value",
        (F.col("value") * 1000).alias("grouped_value"),
        F.coalesce("n_history", F.lit(0)).alias("n_history"),
        "median_value",
        F.when(F.col("median_value").isNotNull(), nearer).alias("closer"),
    )
