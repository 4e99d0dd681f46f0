"""Station dimension: canonical names, recovered positions and their quality reports.

Stations are fixed physical points, so a station's name and position are
recovered from its own history by majority vote. Votes are counted with a
partial (map-side) aggregation first, so even a station holding a large share
of all lines shrinks to a handful of rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.config import (
    COORD_ROW_REPORTED,
    COORD_STATION_CANONICAL,
    COORD_UNRESOLVED,
    ISSUE_OUTLIER,
    ISSUE_UNRESOLVED,
    LAT_RANGE,
    LON_RANGE,
    OUTLIER_THRESHOLD_DEG,
)
from caleta.functions.parsing import in_bounds, round_half_even
from caleta.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension

# ------------------------------------------------------------------ names


def station_name_votes(readings: DataFrame) -> DataFrame:
    """Rows per (station, place_name) and the earliest line of each name; null names kept."""
    return (
        readings.where(F.col("station").isNotNull())
        .groupBy("station", "place_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("line_no").alias("first_line"))
    )


def canonical_names_from_votes(votes: DataFrame) -> DataFrame:
    """Canonical name, distinct-name count and drift flag per station from (station, name) vote counts."""
    named = F.col("place_name").isNotNull()
    return (
        votes.groupBy("station")
        .agg(
            F.min_by("place_name", F.when(named, F.struct(-F.col("n_rows"), F.col("first_line")))).alias(
                "canonical_name"
            ),
            F.count("place_name").cast("int").alias("n_names"),
        )
        .withColumn("has_variants", F.col("n_names") > 1)
    )


def station_canonical_names(readings: DataFrame) -> DataFrame:
    """One row per non-null station: its most frequent non-null name, distinct name count, drift flag.

    Ties go to the name seen first in file order; a station with no name at all
    gets a null name rather than a guess.
    """
    return canonical_names_from_votes(station_name_votes(readings))


def station_name_variants(readings: DataFrame) -> DataFrame:
    """Stations with more than one distinct non-null name, each name with its row count.

    ``names_and_counts`` lists ``Name (count)`` by descending count, ties by the
    name's earliest line.
    """
    votes = station_name_votes(readings).where(F.col("place_name").isNotNull())
    entry = F.struct(
        (-F.col("n_rows")).alias("rank"),
        F.col("first_line"),
        F.format_string("%s (%d)", F.col("place_name"), F.col("n_rows")).alias("text"),
    )
    return (
        votes.groupBy("station")
        .agg(F.count(F.lit(1)).cast("int").alias("n_variants"), F.array_sort(F.collect_list(entry)).alias("entries"))
        .where(F.col("n_variants") > 1)
        .select(
            "station",
            "n_variants",
            F.array_join(F.transform("entries", lambda e: e["text"]), "; ").alias("names_and_counts"),
        )
    )


def station_name_profile(names: DataFrame) -> DataFrame:
    """One row: distinct stations, how many drift, and the sorted codes with no name at all."""
    return names.agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("has_variants")).alias("n_with_variants"),
        F.array_sort(F.collect_list(F.when(F.col("canonical_name").isNull(), F.col("station")))).alias(
            "nameless_stations"
        ),
    )


def attach_station_names(typed: DataFrame, names: DataFrame,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``canonical_name`` and ``name_flag`` to every reading; the row count never changes."""
    dim = names.select(
        "station", F.col("canonical_name"), F.col("has_variants").alias("name_flag")
    )
    joined = join_dimension(typed, dim, ["station"], "left", max_broadcast_rows)
    cols = [c for c in typed.columns] + ["canonical_name"]
    return joined.select(*cols, F.coalesce(F.col("name_flag"), F.lit(False)).alias("name_flag"))


# ------------------------------------------------------------ coordinates


def ensure_in_bounds(typed: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> DataFrame:
    if "in_bounds" in typed.columns:
        return typed
    return typed.withColumn("in_bounds", in_bounds("lat", "lon", lat_range, lon_range))


def canonical_coordinates_from_pairs(pairs: DataFrame) -> DataFrame:
    """Winning pair and voter count per (body, station) from (body, station, lat_r, lon_r, n) counts.

    Rows with a null pair carry the readings that did not vote.
    """
    voted = F.col("lat_r").isNotNull()
    best = F.min_by(
        F.struct("lat_r", "lon_r"), F.when(voted, F.struct(-F.col("n"), F.col("lat_r"), F.col("lon_r")))
    )
    return (
        pairs.groupBy("body", "station")
        .agg(best.alias("best"), F.sum(F.when(voted, F.col("n"))).alias("n_valid_readings"))
        .where(F.col("n_valid_readings").isNotNull() & F.col("body").isNotNull() & F.col("station").isNotNull())
        .select(
            "body",
            "station",
            F.col("best.lat_r").alias("lat_canonical"),
            F.col("best.lon_r").alias("lon_canonical"),
            F.col("n_valid_readings").cast("long"),
        )
    )


def station_canonical_coordinates(typed: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> DataFrame:
    """One row per (body, station) with an in-bounds reading: its most frequent rounded pair.

    Coordinates are rounded to 6 places (half to even) and vote as a pair,
    never per axis; ties go to the smallest latitude, then longitude.
    ``n_valid_readings`` counts every in-bounds reading of the station.

    Voting is a conditional aggregation rather than a filter: a filter on the
    parsed coordinates would be pushed below the parsing and repeat it.
    """
    inside = ensure_in_bounds(typed, lat_range, lon_range)
    voters = inside.select(
        "body",
        "station",
        F.when(F.col("in_bounds"), round_half_even("lat")).alias("lat_r"),
        F.when(F.col("in_bounds"), round_half_even("lon")).alias("lon_r"),
    )
    pairs = voters.groupBy("body", "station", "lat_r", "lon_r").agg(F.count(F.lit(1)).alias("n"))
    return canonical_coordinates_from_pairs(pairs)


def body_median_position(coords: DataFrame) -> DataFrame:
    """Exact, interpolated median station latitude and longitude per body; one vote per station."""
    return coords.groupBy("body").agg(
        F.median("lat_canonical").alias("median_lat"),
        F.median("lon_canonical").alias("median_lon"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def approx_body_median_position(coords: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median station position per body from a bounded-memory quantile sketch.

    The returned values are station positions whose rank is within
    ``1/accuracy`` of the station count from the middle rank.
    """
    return coords.groupBy("body").agg(
        F.percentile_approx("lat_canonical", 0.5, accuracy).alias("median_lat"),
        F.percentile_approx("lon_canonical", 0.5, accuracy).alias("median_lon"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def coordinate_outliers(coords: DataFrame, medians: DataFrame | None = None,
                        threshold: float = OUTLIER_THRESHOLD_DEG) -> DataFrame:
    """Stations further than ``threshold`` degrees from their body's median on either axis.

    Reported, never corrected. Both inputs are station-level, so the join is small.
    """
    if medians is None:
        medians = body_median_position(coords)
    joined = coords.join(medians.select("body", "median_lat", "median_lon"), "body")
    far = (F.abs(F.col("lat_canonical") - F.col("median_lat")) > threshold) | (
        F.abs(F.col("lon_canonical") - F.col("median_lon")) > threshold
    )
    return joined.where(far).select(
        "body",
        "station",
        "lat_canonical",
        "lon_canonical",
        "n_valid_readings",
        F.lit(ISSUE_OUTLIER).alias("issue_type"),
    )


def resolve_coordinates(typed: DataFrame, coords: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Give every reading ``lat_final``, ``lon_final`` and ``coord_source``.

    The station's canonical pair wins even over a valid row value; else the
    row's own in-bounds pair (possible only with a null body or station); else
    null. Out-of-bounds values never leak into the result.
    """
    typed = ensure_in_bounds(typed, lat_range, lon_range)
    dim = coords.select("body", "station", "lat_canonical", "lon_canonical")
    joined = join_dimension(typed, dim, ["body", "station"], "left", max_broadcast_rows)
    has_canonical = F.col("lat_canonical").isNotNull()
    own = F.col("in_bounds")
    cols = list(typed.columns)
    return joined.select(
        *cols,
        F.when(has_canonical, F.col("lat_canonical")).when(own, F.col("lat")).alias("lat_final"),
        F.when(has_canonical, F.col("lon_canonical")).when(own, F.col("lon")).alias("lon_final"),
        F.when(has_canonical, F.lit(COORD_STATION_CANONICAL))
        .when(own, F.lit(COORD_ROW_REPORTED))
        .otherwise(F.lit(COORD_UNRESOLVED))
        .alias("coord_source"),
    )


def without_description(typed: DataFrame) -> DataFrame:
    """Readings with the name and position of their station left null, for ``describe_stations`` to fill later."""
    unknown = {"canonical_name": "string", "name_flag": "boolean", "lat_final": "double", "lon_final": "double",
               "coord_source": "string"}
    return typed.withColumns({c: F.lit(None).cast(kind) for c, kind in unknown.items()})


def describe_stations(clean: DataFrame, names: DataFrame, coords: DataFrame) -> DataFrame:
    """Fill the name and position of the station in clean rows, whose body and station are never null.

    ``names`` and ``coords`` are the canonical ones; a station without a canonical pair has no valid reading at all.
    """
    known = clean.join(names.select("station", "canonical_name", "has_variants"), "station", "left").join(
        coords.select("body", "station", "lat_canonical", "lon_canonical"), ["body", "station"], "left")
    station = {
        "toponimo": F.col("canonical_name"),
        "toponimo_flag": F.coalesce("has_variants", F.lit(False)),
        "lat": F.col("lat_canonical"),
        "lon": F.col("lon_canonical"),
        "coord_source": F.when(F.col("lat_canonical").isNotNull(), COORD_STATION_CANONICAL).otherwise(COORD_UNRESOLVED),
    }
    return known.select(*[station[c].alias(c) if c in station else c for c in clean.columns])


def unresolved_counts(resolved: DataFrame) -> DataFrame:
    """One row: unresolved readings and the distinct non-null station codes among them."""
    return resolved.where(F.col("coord_source") == COORD_UNRESOLVED).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("station").alias("n_stations")
    )


def unresolved_stations(resolved: DataFrame) -> DataFrame:
    """Distinct (body, station) of unresolved readings, null parts kept as their own value."""
    return (
        resolved.where(F.col("coord_source") == COORD_UNRESOLVED)
        .select("body", "station")
        .distinct()
        .withColumn("issue_type", F.lit(ISSUE_UNRESOLVED))
    )


def coordinate_issue_report(outliers: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Outlier stations followed by unresolved ones, aligned by column name."""
    return outliers.unionByName(unresolved, allowMissingColumns=True).select(
        "body",
        "station",
        F.col("lat_canonical").cast("double"),
        F.col("lon_canonical").cast("double"),
        F.col("n_valid_readings").cast("long"),
        "issue_type",
    )


def station_dimension(scanned: DataFrame, names: DataFrame, coords: DataFrame,
                      outliers: DataFrame) -> DataFrame:
    """One row per (body, station) for the dashboard's station list.

    Canonical name and drift flag come from the station code; the recovered
    position and its count from (body, station); ``position_status`` is
    ``outlier``, ``unresolved`` (no canonical pair) or ``ok``.
    """
    rows = (
        scanned.where(F.col("body").isNotNull() & F.col("station").isNotNull())
        .groupBy("body", "station")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    flagged = outliers.select("body", "station", F.lit(True).alias("is_outlier"))
    out = (
        rows.join(names.select("station", "canonical_name", "has_variants"), "station", "left")
        .join(coords, ["body", "station"], "left")
        .join(flagged, ["body", "station"], "left")
    )
    status = (
        F.when(F.col("is_outlier"), F.lit("outlier"))
        .when(F.col("lat_canonical").isNull(), F.lit("unresolved"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "body",
        "station",
        "canonical_name",
        F.coalesce(F.col("has_variants"), F.lit(False)).alias("has_variants"),
        "lat_canonical",
        "lon_canonical",
        F.coalesce(F.col("n_valid_readings"), F.lit(0)).cast("long").alias("n_valid_readings"),
        status.alias("position_status"),
        "n_rows",
    )
