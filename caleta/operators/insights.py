"""Dashboard summaries over the clean and published readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caleta.config import CONFLICT_MARKER, COORD_UNRESOLVED


def latest_reading_per_station_parameter(clean: DataFrame) -> DataFrame:
    """Per (body, matrix, station, parameter): the clean row with the latest date, and the number of dates.

    Dates are unique within such a group (the clean key), so the row count is
    the number of distinct dates and there are no ties.
    """
    latest = F.max_by(F.struct("sample_date", "valor", "unidad", "lat", "lon"), F.col("sample_date"))
    return (
        clean.groupBy("body", "matrix", "station", "parameter")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_dates"))
        .select(
            "body",
            "matrix",
            "station",
            "parameter",
            F.col("_l.sample_date").alias("sample_date"),
            F.col("_l.valor").alias("valor"),
            F.col("_l.unidad").alias("unidad"),
            F.col("_l.lat").alias("lat"),
            F.col("_l.lon").alias("lon"),
            "n_dates",
        )
    )


def yearly_parameter_summary(clean: DataFrame) -> DataFrame:
    """Per (body, matrix, parameter, unit, year): readings, stations and value statistics.

    The conflict marker is a unit of its own, so conflicting groups never mix
    with real units. Rows without a value are left out.
    """
    return (
        clean.where(F.col("valor").isNotNull())
        .groupBy("body", "matrix", "parameter", "unidad", F.year("sample_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("station").alias("n_stations"),
            F.avg("valor").alias("mean_value"),
            F.min("valor").alias("min_value"),
            F.max("valor").alias("max_value"),
        )
    )


def station_coverage(clean: DataFrame) -> DataFrame:
    """Per (body, station): first and last dates, distinct dates and parameters, replicate share."""
    return clean.groupBy("body", "station").agg(
        F.min("sample_date").alias("first_date"),
        F.max("sample_date").alias("last_date"),
        F.count_distinct("sample_date").alias("n_dates"),
        F.count_distinct("parameter").alias("n_parameters"),
        F.count(F.lit(1)).alias("n_clean_rows"),
        (F.count_if(F.col("n_source_rows") > 1) / F.count(F.lit(1))).alias("replicate_share"),
    )


def replicate_spread(clean: DataFrame, max_relative_spread: float = 0.5) -> DataFrame:
    """Replicate groups whose value range exceeds ``max_relative_spread`` of their mean's magnitude."""
    rel = F.col("value_range") / F.abs(F.col("valor"))
    return (
        clean.where(
            (F.col("n_source_rows") > 1)
            & F.col("valor").isNotNull()
            & (F.col("valor") != 0)
            & (rel > max_relative_spread)
        )
        .select(
            "body",
            "matrix",
            "station",
            "parameter",
            "sample_date",
            "valor",
            "value_range",
            "n_source_rows",
            "unidad",
            rel.alias("relative_spread"),
        )
    )


def published_readings_by_body(stored: DataFrame) -> DataFrame:
    """Per (body, matrix, parameter) of the stored published table: rows, stations, date range, status counts."""
    return stored.groupBy("cuerpo_de_agua", "matriz", "parametro").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("estacion_poal").alias("n_stations"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.count_if(F.col("coord_source") == COORD_UNRESOLVED).alias("n_unresolved"),
        F.count_if(F.col("unidad").startswith("CONFLICT")).alias("n_conflict"),
    )


def approx_distinct_per_body(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per non-null body: exact row count and sketch estimates of distinct stations, parameters and dates.

    HyperLogLog++ keeps a fixed-size sketch per body, so a body holding a large
    share of all rows costs no more memory than a small one.
    """
    return (
        typed.where(F.col("body").isNotNull())
        .groupBy("body")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("station", rsd).alias("n_stations"),
            F.approx_count_distinct("parameter", rsd).alias("n_parameters"),
            F.approx_count_distinct("sample_date", rsd).alias("n_dates"),
        )
    )


def station_parameter_trend(clean: DataFrame) -> DataFrame:
    """Per (body, matrix, station, parameter, unit, year): the median clean value and its change from the
    previous sampled year.

    Media and units never mix (the conflict marker is a unit of its own) and
    rows without a value are left out. A year's group holds at most one clean
    row per date, and a trend window one row per year, so both stay small
    whatever the size of the table. ``direction`` is up, down or flat; null for
    a series' first sampled year.
    """
    yearly = (
        clean.where(F.col("valor").isNotNull())
        .groupBy("body", "matrix", "station", "parameter", "unidad", F.year("sample_date").alias("year"))
        .agg(F.median("valor").alias("median_value"), F.count(F.lit(1)).alias("n_readings"))
    )
    w = Window.partitionBy("body", "matrix", "station", "parameter", "unidad").orderBy("year")
    previous = F.lag("median_value").over(w)
    change = F.col("median_value") - previous
    return yearly.select(
        "body",
        "matrix",
        "station",
        "parameter",
        "unidad",
        "year",
        "median_value",
        "n_readings",
        F.lag("year").over(w).alias("previous_year"),
        change.alias("change"),
        F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down")).when(change == 0, F.lit("flat")).alias("direction"),
    )


def parameter_limit_exceedances(clean: DataFrame, limits: DataFrame) -> DataFrame:
    """Clean readings above the limit of their parameter, medium and unit, per station and month.

    Names and units are compared as written. A reading within a relative 1e-9 of its limit does not exceed it.
    Readings without a single known unit, and limits without a number, are not compared.
    """
    numbers = limits.where(F.col("limit_value").isNotNull() & ~F.isnan("limit_value") & (F.abs("limit_value") < float("inf")))
    numbers = numbers.dropDuplicates(["parameter", "matrix", "unit"]).withColumnRenamed("unit", "unidad")
    margin = 1e-9 * F.greatest(F.abs("valor"), F.abs("limit_value"))
    exceeds = F.col("valor") - F.col("limit_value") > margin
    return (
        clean.where(F.col("valor").isNotNull() & (F.col("unidad") != CONFLICT_MARKER))
        .join(numbers, ["parameter", "matrix", "unidad"])
        .groupBy("body", "matrix", "station", "parameter", "unidad", F.trunc("sample_date", "month").alias("month"))
        .agg(
            F.first("limit_value").alias("limit_value"),
            F.first("norm").alias("norm"),
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(exceeds).alias("n_exceedances"),
            F.max(F.when(exceeds, F.col("valor"))).alias("max_value"),
            F.max(F.when(exceeds, F.col("sample_date"))).alias("last_exceedance"),
        )
        .where("n_exceedances > 0")
    )


def sampling_gaps(clean: DataFrame) -> DataFrame:
    """Runs of half-years without a sample between the first and the last of each station's parameter."""
    series = ["body", "matrix", "station", "parameter"]
    half = F.year("sample_date") * 2 + (F.month("sample_date") > 6).cast("int")

    def start(number):
        return F.make_date(F.floor(number / 2).cast("int"), number % 2 * 6 + 1, F.lit(1))

    sampled = clean.where(F.col("sample_date").isNotNull()).select(*series, half.alias("half")).distinct()
    before = F.lag("half").over(Window.partitionBy(*series).orderBy("half"))
    return (
        sampled.withColumn("before", before)
        .where("half - before > 1")
        .select(
            *series,
            start(F.col("before") + 1).alias("gap_start"),
            F.date_sub(start(F.col("half")), 1).alias("gap_end"),
            (F.col("half") - F.col("before") - 1).cast("int").alias("n_half_years"),
        )
    )
