"""The clean readings table maintained from raw lines arriving as a stream.

Three aggregations run over the stream, each in its own restartable query: per collapse key (counts, sums, extremes, first and last line), per
(station, place name) for the name vote, and per (body, station, rounded
pair) for the position vote. Each batch is aggregated by itself, and the parts are
merged when the table is read, so no key is kept in memory. The clean
table is assembled from the three merged tables with the batch collapse's
rules, so a line arriving late can still change a station's name or position
for all of its groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caleta.config import (
    CONFLICT_MARKER,
    COORD_STATION_CANONICAL,
    COORD_UNRESOLVED,
    READING_KEY,
)
from caleta.functions.parsing import digits_to_int, round_half_even
from caleta.operators.collapse import CLEAN_COLUMNS, key_is_complete
from caleta.operators.readings import flag_in_bounds, typed_readings
from caleta.operators.stations import canonical_coordinates_from_pairs, canonical_names_from_votes
from caleta.sources.raw_readings import scan_raw_readings
from caleta.streaming.state_tables import merged_rows, start_merging_stream

# How the aggregates of several batches merge; the first and last row lead with their line number.
GROUP_MERGES = {"complete": F.min, "n_source_rows": F.sum, "v_sum": F.sum, "v_count": F.sum, "v_max": F.max, "v_min": F.min,
                "v_last": F.max, "u_min": F.min, "u_max": F.max, "u_null": F.max, "first_row": F.min}
NAME_MERGES = {"n_rows": F.sum, "first_line": F.min}
PAIR_MERGES = {"n": F.sum}


def group_partials(typed: DataFrame, key=READING_KEY) -> DataFrame:
    """Mergeable per-key aggregates of typed readings."""
    first = F.min(
        F.struct("line_no", digits_to_int("year").alias("anio"), F.col("semester").alias("semestre"),
                 F.col("lab").alias("laboratorio"), F.col("criterion").alias("criterio")),
    )
    return typed.groupBy(*key).agg(
        F.min(key_is_complete(key)).alias("complete"),
        F.count(F.lit(1)).alias("n_source_rows"),
        F.sum("value").alias("v_sum"),
        F.count("value").alias("v_count"),
        F.max("value").alias("v_max"),
        F.min("value").alias("v_min"),
        F.max(F.struct("line_no", "value")).alias("v_last"),
        F.min("unit").alias("u_min"),
        F.max("unit").alias("u_max"),
        F.max(F.col("unit").isNull()).alias("u_null"),
        first.alias("first_row"),
    )


def name_vote_partials(scanned: DataFrame) -> DataFrame:
    return (
        scanned.where(F.col("station").isNotNull())
        .groupBy("station", "place_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("line_no").alias("first_line"))
    )


def pair_vote_partials(typed: DataFrame) -> DataFrame:
    return (
        typed.select(
            "body",
            "station",
            F.when(F.col("in_bounds"), round_half_even("lat")).alias("lat_r"),
            F.when(F.col("in_bounds"), round_half_even("lon")).alias("lon_r"),
        )
        .groupBy("body", "station", "lat_r", "lon_r")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_readings_stream(raw_stream: DataFrame, state_root: str, checkpoint_root: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Start the three queries over a stream of raw lines (all-text columns plus ``line_no``)."""
    scanned = scan_raw_readings(raw_stream)
    typed = flag_in_bounds(typed_readings(scanned))
    parts = {
        "group_parts": (typed, group_partials),
        "name_parts": (scanned, name_vote_partials),
        "pair_parts": (typed, pair_vote_partials),
    }
    return [
        start_merging_stream(rows, aggregate, f"{state_root}/{name}", f"{checkpoint_root}/{name}", f"readings_{name}", available_now)
        for name, (rows, aggregate) in parts.items()
    ]


def clean_from_state(spark: SparkSession, state_root: str, method: str = "mean") -> DataFrame:
    """The clean table from the current state tables, by the batch collapse's rules."""
    groups = merged_rows(spark, f"{state_root}/group_parts", READING_KEY, GROUP_MERGES).where(F.col("complete"))
    votes = merged_rows(spark, f"{state_root}/name_parts", ("station", "place_name"), NAME_MERGES)
    pairs = merged_rows(spark, f"{state_root}/pair_parts", ("body", "station", "lat_r", "lon_r"), PAIR_MERGES)
    names = canonical_names_from_votes(votes)
    coords = canonical_coordinates_from_pairs(pairs)
    joined = groups.join(names.select("station", "canonical_name", "has_variants"), "station", "left").join(
        coords.select("body", "station", "lat_canonical", "lon_canonical"), ["body", "station"], "left"
    )
    conflict = F.coalesce(
        (F.col("u_min") != F.col("u_max")) | (F.col("u_null") & F.col("u_min").isNotNull()), F.lit(False)
    )
    valor = F.col("v_sum") / F.col("v_count") if method == "mean" else F.col("v_last.value")
    has_pair = F.col("lat_canonical").isNotNull()
    out = joined.select(
        *READING_KEY,
        F.when(F.col("v_count") > 0, valor).alias("valor") if method == "mean" else valor.alias("valor"),
        F.when(conflict, F.lit(CONFLICT_MARKER)).otherwise(F.col("u_min")).alias("unidad"),
        "n_source_rows",
        F.when(F.col("n_source_rows") == 1, F.lit(0.0)).otherwise(F.col("v_max") - F.col("v_min")).alias("value_range"),
        F.col("canonical_name").alias("toponimo"),
        F.coalesce(F.col("has_variants"), F.lit(False)).alias("toponimo_flag"),
        F.col("lat_canonical").alias("lat"),
        F.col("lon_canonical").alias("lon"),
        F.when(has_pair, F.lit(COORD_STATION_CANONICAL)).otherwise(F.lit(COORD_UNRESOLVED)).alias("coord_source"),
        F.col("first_row.anio").alias("anio"),
        F.col("first_row.semestre").alias("semestre"),
        F.col("first_row.laboratorio").alias("laboratorio"),
        F.col("first_row.criterio").alias("criterio"),
    )
    return out.select(*CLEAN_COLUMNS)
