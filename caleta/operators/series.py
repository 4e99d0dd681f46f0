"""Checks of monitoring series: values, detection limits, spellings, published rows and the bay's level."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caleta.config import BAY_BODIES, COMPARISON_BODIES, CONFLICT_MARKER, PUBLISH_BODIES, READING_KEY
from caleta.functions.parsing import parse_decimal_comma
from caleta.operators.joins import join_dimension
from caleta.session import materialize

RELATIVE_ERROR = 1e-9
SERIES = ("body", "matrix", "station", "parameter")

# '<' and a number without a sign; the number is parsed as any other value.
BELOW_LIMIT_PATTERN = r"^\s*<\s*([0-9.,].*)$"


def _single_unit(unit: str) -> Column:
    """The unit is not the marker of replicates that disagree; a missing unit passes."""
    return ~F.col(unit).eqNullSafe(F.lit(CONFLICT_MARKER))


def below_detection_range(typed: DataFrame) -> DataFrame:
    """Between which bounds the yearly means lie if readings below their detection limit are counted.

    Per (body, matrix, parameter, unit, year) with such a reading: the mean of the measured values alone, and the
    means that also count each reading below its limit as zero and as the limit. Other text than a number, or ``<``
    and a number, is left out.
    """
    limit = parse_decimal_comma(F.regexp_extract("value_raw", BELOW_LIMIT_PATTERN, 1))
    group = ["body", "matrix", "parameter", "unit"]
    known = typed.dropna(subset=[*group, "sample_date"]).select(
        *group, F.year("sample_date").alias("year"), "value", F.when(F.col("value").isNull(), limit).alias("limit"))
    return (
        known.groupBy(*group, "year")
        .agg(
            F.count("value").alias("n_measured"),
            F.count("limit").alias("n_below"),
            F.avg("value").alias("mean_measured"),
            F.avg(F.coalesce("value", F.col("limit") * 0)).alias("mean_low"),
            F.avg(F.coalesce("value", "limit")).alias("mean_high"),
        )
        .where("n_below > 0")
    )


def value_outliers(clean: DataFrame, min_history: int = 10, max_deviations: float = 20.0) -> DataFrame:
    """Clean readings further from their series' median than ``max_deviations`` median absolute deviations.

    A series is one unit of a station's parameter in one medium. It has at most one clean row per date, so its
    window stays small however many lines the file has. Series with fewer than ``min_history`` values are left out.
    Where more than half of a series' values are equal, every other value is listed, without ``deviations``.
    """
    series = Window.partitionBy(*SERIES, "unidad")
    difference = F.col("valor") - F.col("median_value")
    agrees = F.abs(difference) <= RELATIVE_ERROR * F.greatest(F.abs("valor"), F.abs("median_value"))
    limit = max_deviations * F.col("mad")
    return (
        clean.where(F.col("valor").isNotNull() & _single_unit("unidad"))
        .select(*READING_KEY, "valor", "unidad")
        .withColumns({"median_value": F.median("valor").over(series), "n_history": F.count(F.lit(1)).over(series)})
        .where(F.col("n_history") >= min_history)
        .withColumn("difference", F.when(agrees, 0.0).otherwise(difference))
        .withColumn("mad", F.median(F.abs("difference")).over(series))
        .where(F.abs("difference") - limit > RELATIVE_ERROR * F.greatest(F.abs("difference"), limit))
        .select(*READING_KEY, "valor", "unidad", "median_value", "mad", "n_history",
                F.when(F.col("mad") > 0, F.col("difference") / F.col("mad")).alias("deviations"))
    )


def bay_comparison(published: DataFrame, bay=BAY_BODIES, comparison=COMPARISON_BODIES) -> DataFrame:
    """The yearly level of each parameter in the bay beside that of the comparison sites.

    A station's yearly value is the median of its readings, and a level is the median of its stations' yearly
    values, so a station that is sampled often weighs no more than others. Media and units never mix.
    """
    body = F.upper("cuerpo_de_agua")
    group = ["matriz", "parametro", "unidad", "year"]
    yearly = (
        published.where(F.col("valor").isNotNull() & _single_unit("unidad") & body.isin([*bay, *comparison]))
        .groupBy(*group[:3], F.year("fecha").alias("year"), body.alias("body"), "estacion_poal")
        .agg(F.median("valor").alias("value"))
    )
    in_bay = F.when(F.col("body").isin(list(bay)), F.col("value"))
    outside = F.when(F.col("body").isin(list(comparison)), F.col("value"))
    return yearly.groupBy(*group).agg(
        F.median(in_bay).alias("bay_value"),
        F.median(outside).alias("comparison_value"),
        F.count(in_bay).alias("bay_stations"),
        F.count(outside).alias("comparison_stations"),
    ).withColumn("ratio", F.when(F.col("comparison_value") != 0, F.col("bay_value") / F.col("comparison_value")))


@F.pandas_udf(StringType())
def plain_spelling(texts: pd.Series) -> pd.Series:
    """Lower case, without accents, and with single spaces between words."""
    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        letters = unicodedata.normalize("NFD", text.lower())
        return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())

    return texts.map(plain)


def split_series(clean: DataFrame, bodies=PUBLISH_BODIES) -> DataFrame:
    """Series that stand under several spellings, and the clean rows that are not published because of it.

    Spellings are compared without case, accents and extra white space. The spelling with the most clean rows names
    the group. Only distinct series are normalized, and only those with another spelling are followed to their rows.
    """
    clean = materialize(clean.select(*READING_KEY))
    plain = [f"plain_{c}" for c in SERIES]
    series = clean.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n")).select(
        "*", *[plain_spelling(F.col(c)).alias(p) for c, p in zip(SERIES, plain)])
    series = materialize(series)
    published = F.upper("body").isin(list(bodies))
    groups = series.groupBy(*plain).agg(
        F.min_by(F.struct(*SERIES), F.struct(-F.col("n"), *SERIES)).alias("main"),
        F.count(F.lit(1)).cast("bigint").alias("n_spellings"),
        F.sum("n").alias("n_rows"),
        F.sum(F.when(published, F.col("n")).otherwise(0)).alias("n_published"),
    ).where("n_spellings > 1")
    members = series.join(groups.select(*plain), plain).select(*SERIES, F.struct(*plain).alias("plain"))
    split_dates = (
        join_dimension(clean, members, SERIES, "inner")
        .groupBy("plain", "sample_date").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .groupBy("plain").agg(F.count(F.lit(1)).alias("n_split_dates"))
    )
    return groups.withColumn("plain", F.struct(*plain)).join(split_dates, "plain", "left").select(
        "main.*", "n_spellings", "n_rows", F.coalesce("n_split_dates", F.lit(0)).alias("n_split_dates"),
        F.when(F.col("n_published") > 0, F.col("n_rows") - F.col("n_published")).otherwise(0).alias("n_unpublished"))


def unsupported_published_readings(stored: DataFrame, clean: DataFrame, bodies=PUBLISH_BODIES) -> DataFrame:
    """Published rows whose key the current clean readings no longer give, with the reason.

    ``out_of_scope``: the reading exists, but its body is not published; ``other_body``: the same station, parameter
    and date now stand under another body, the first of which is ``current_body``; ``not_in_file``: neither.
    A null part of a key equals nothing. Text compares exactly.
    """
    shown = ["id", "cuerpo_de_agua", "matriz", "estacion_poal", "parametro", "fecha", "valor"]
    current = clean.select(
        F.col("station").alias("estacion_poal"), F.col("parameter").alias("parametro"),
        F.col("sample_date").alias("fecha"), "body").distinct()
    same = F.coalesce(F.col("body") == F.col("cuerpo_de_agua"), F.lit(False))
    return (
        stored.select(*shown).join(current, ["estacion_poal", "parametro", "fecha"], "left")
        .groupBy(*shown).agg(F.bool_or(same).alias("found"), F.min("body").alias("other"))
        .withColumn("published", F.coalesce(F.upper("cuerpo_de_agua").isin(list(bodies)), F.lit(False)))
        .where("not (found and published)")
        .select(
            *shown,
            F.when(F.col("found"), "out_of_scope").when(F.col("other").isNotNull(), "other_body")
            .otherwise("not_in_file").alias("reason"),
            F.when(~F.col("found"), F.col("other")).alias("current_body"),
        )
    )
