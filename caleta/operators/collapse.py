"""Collapse of replicate readings to one clean row per key, and its reports.

The whole collapse is one ``groupBy(KEY).agg(...)``: every aggregate used
(count, avg, min, max, min_by, max_by) has a partial form, so replicates are
combined map-side before the single shuffle on the key. "First" and "last"
always mean ``line_no`` order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.config import CONFLICT_MARKER, COORD_UNRESOLVED, PUBLISH_BODIES, READING_KEY
from caleta.functions.parsing import digits_to_int
from caleta.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast

METHODS = ("mean", "latest")

CLEAN_COLUMNS = (
    "body",
    "matrix",
    "station",
    "parameter",
    "sample_date",
    "valor",
    "unidad",
    "n_source_rows",
    "value_range",
    "toponimo",
    "toponimo_flag",
    "lat",
    "lon",
    "coord_source",
    "anio",
    "semestre",
    "laboratorio",
    "criterio",
)


def key_is_complete(key=READING_KEY):
    """True when no key part is null; rows failing it form no group."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def _first_non_null(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("line_no")))


def collapse_groups(enriched: DataFrame, method: str = "mean", key=READING_KEY) -> DataFrame:
    """Aggregate each complete key group; adds ``unit_conflict`` beside the clean columns.

    ``enriched`` is typed readings with ``canonical_name``, ``name_flag``,
    ``lat_final``, ``lon_final`` and ``coord_source``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown collapse method {method!r}; use one of {METHODS}")
    value = F.avg("value") if method == "mean" else F.max_by(F.col("value"), F.col("line_no"))
    first_row = F.min_by(
        F.struct(
            F.col("canonical_name").alias("toponimo"),
            F.col("name_flag").alias("toponimo_flag"),
            F.col("coord_source"),
            digits_to_int("year").alias("anio"),
            F.col("semester").alias("semestre"),
            F.col("lab").alias("laboratorio"),
            F.col("criterion").alias("criterio"),
        ),
        F.col("line_no"),
    )
    # Groups with a null key part are formed and then dropped on an aggregate
    # flag: a filter on the parsed key columns would be pushed below the
    # parsing and repeat it.
    grouped = (
        enriched.groupBy(*key)
        .agg(
            F.min(key_is_complete(key)).alias("_complete"),
            value.alias("valor"),
            F.count(F.lit(1)).alias("n_source_rows"),
            F.max("value").alias("_vmax"),
            F.min("value").alias("_vmin"),
            F.min("unit").alias("_umin"),
            F.max("unit").alias("_umax"),
            F.max(F.col("unit").isNull()).alias("_unull"),
            first_row.alias("_first"),
            _first_non_null("lat_final").alias("lat"),
            _first_non_null("lon_final").alias("lon"),
        )
        .where(F.col("_complete"))
    )
    # More than one distinct unit, a missing unit counting as a unit of its own.
    conflict = F.coalesce(
        (F.col("_umin") != F.col("_umax")) | (F.col("_unull") & F.col("_umin").isNotNull()), F.lit(False)
    )
    return grouped.select(
        *key,
        "valor",
        F.when(conflict, F.lit(CONFLICT_MARKER)).otherwise(F.col("_umin")).alias("unidad"),
        "n_source_rows",
        F.when(F.col("n_source_rows") == 1, F.lit(0.0))
        .otherwise(F.col("_vmax") - F.col("_vmin"))
        .alias("value_range"),
        F.col("_first.toponimo").alias("toponimo"),
        F.col("_first.toponimo_flag").alias("toponimo_flag"),
        "lat",
        "lon",
        F.col("_first.coord_source").alias("coord_source"),
        F.col("_first.anio").alias("anio"),
        F.col("_first.semestre").alias("semestre"),
        F.col("_first.laboratorio").alias("laboratorio"),
        F.col("_first.criterio").alias("criterio"),
        conflict.alias("unit_conflict"),
    )


def collapse_replicates(enriched: DataFrame, method: str = "mean", null_on_conflict: bool = False,
                        drop_unparsed: bool = False, key=READING_KEY) -> DataFrame:
    """One clean row per key.

    ``method="mean"`` averages non-null values (conflicting units are still
    averaged, as the published data always has been); ``"latest"`` keeps the
    value of the group's last line, even a null one. ``null_on_conflict``
    leaves the value null where units conflict; ``drop_unparsed`` removes
    readings whose value did not parse before grouping (the name and position
    votes, computed earlier, still saw them).
    """
    rows = enriched.where(F.col("value").isNotNull()) if drop_unparsed else enriched
    groups = collapse_groups(rows, method, key)
    if null_on_conflict:
        groups = groups.withColumn("valor", F.when(~F.col("unit_conflict"), F.col("valor")))
    return groups.select(*CLEAN_COLUMNS, *[k for k in key if k not in CLEAN_COLUMNS])


def unit_conflict_groups(typed: DataFrame, key=READING_KEY) -> DataFrame:
    """Key groups with more than one distinct unit, a missing unit counting as one.

    ``units`` lists the distinct non-null units by code point.
    """
    return (
        typed.groupBy(*key)
        .agg(
            F.min(key_is_complete(key)).alias("_complete"),
            F.array_sort(F.collect_set("unit")).alias("units"),
            F.max(F.col("unit").isNull()).alias("_unull"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .withColumn("n_units", (F.size("units") + F.col("_unull").cast("int")).cast("int"))
        .where(F.col("_complete") & (F.col("n_units") > 1))
        .select(*key, "n_units", "n_rows", "units")
    )


UNIT_CONFLICT_ROW_COLUMNS = (
    "line_no",
    "body",
    "matrix",
    "station",
    "parameter",
    "sample_date",
    "place_name",
    "value_raw",
    "value",
    "unit",
    "lat_final",
    "lon_final",
    "coord_source",
    "year",
    "semester",
    "lab",
    "criterion",
)


def unit_conflict_rows(resolved: DataFrame, conflicts: DataFrame, key=READING_KEY,
                       max_broadcast_rows: int | None = None) -> DataFrame:
    """Every source reading of a conflicting group, key columns included."""
    keys, _ = checked_broadcast(conflicts.select(*key), max_broadcast_rows or DEFAULT_MAX_BROADCAST_ROWS)
    return resolved.join(keys, list(key), "left_semi").select(*UNIT_CONFLICT_ROW_COLUMNS)


RUN_COUNTS = (
    "rows_read",
    "n_bodies",
    "bad_values",
    "bad_dates",
    "n_stations",
    "stations_with_variants",
    "stations_without_name",
    "unresolved_rows",
    "unresolved_stations",
    "outlier_stations",
    "null_key_rows",
    "clean_rows",
    "replicate_groups",
    "conflict_rows",
    "published_rows",
)


def collapse_stats(typed: DataFrame, key=READING_KEY) -> DataFrame:
    """One row: rows in, rows with a null key part, clean rows, replicate groups, rows in unit conflict.

    The rows are grouped once; ``rows_in`` is ``rows_null_key`` plus the rows of all complete keys.
    """
    groups = typed.groupBy(*key).agg(
        F.min(key_is_complete(key)).alias("complete"),
        F.count(F.lit(1)).alias("n"),
        F.min("unit").alias("low"),
        F.max("unit").alias("high"),
        F.max(F.col("unit").isNull()).alias("none"),
    )
    conflict = (F.col("low") != F.col("high")) | (F.col("none") & F.col("low").isNotNull())
    sums = {
        "rows_in": F.sum("n"),
        "rows_null_key": F.sum(F.when(~F.col("complete"), F.col("n"))),
        "rows_out": F.count_if("complete"),
        "groups_with_replicates": F.count_if(F.col("complete") & (F.col("n") > 1)),
        "rows_in_conflict": F.sum(F.when(F.col("complete") & conflict, F.col("n"))),
    }
    return groups.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in sums.items()])


def run_counts(resolved: DataFrame, names: DataFrame, outliers: DataFrame, key=READING_KEY,
               bodies=PUBLISH_BODIES) -> DataFrame:
    """One row: what a run read, could not parse or locate, collapsed, found in conflict and can publish.

    ``resolved`` are the readings with their final position, ``names`` the canonical station names. The readings are
    grouped by key, those groups by published key and then by station, so each step reads fewer rows.
    """
    groups = resolved.groupBy(*key).agg(
        F.min(key_is_complete(key)).alias("complete"),
        F.count(F.lit(1)).alias("n"),
        F.min("unit").alias("low"),
        F.max("unit").alias("high"),
        F.max(F.col("unit").isNull()).alias("none"),
        F.count_if(F.col("value").isNull()).alias("bad_values"),
        F.count_if(F.col("coord_source") == COORD_UNRESOLVED).alias("unresolved_rows"),
    )
    complete = F.col("complete")
    conflict = (F.col("low") != F.col("high")) | (F.col("none") & F.col("low").isNotNull())
    counts = {
        "rows_read": F.sum("n"),
        "bad_values": F.sum("bad_values"),
        "bad_dates": F.sum(F.when(F.col("sample_date").isNull(), F.col("n"))),
        "unresolved_rows": F.sum("unresolved_rows"),
        "null_key_rows": F.sum(F.when(~complete, F.col("n"))),
        "clean_rows": F.count_if(complete),
        "replicate_groups": F.count_if(complete & (F.col("n") > 1)),
        "conflict_rows": F.sum(F.when(complete & conflict, F.col("n"))),
        "published_rows": F.max((complete & F.upper("body").isin(list(bodies))).cast("int")),
    }
    published = groups.groupBy("body", "station", "parameter", "sample_date").agg(*[c.alias(n) for n, c in counts.items()])
    stations = published.groupBy("body", "station").agg(*[F.sum(n).alias(n) for n in counts])
    parts = [
        stations.agg(
            *[F.sum(n).alias(n) for n in counts],
            F.count_distinct("body").alias("n_bodies"),
            F.count_distinct(F.when(F.col("unresolved_rows") > 0, F.col("station"))).alias("unresolved_stations"),
        ),
        names.agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.count_if("has_variants").alias("stations_with_variants"),
            F.count_if(F.col("canonical_name").isNull()).alias("stations_without_name"),
        ),
        outliers.agg(F.count(F.lit(1)).alias("outlier_stations")),
    ]
    row = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return row.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in RUN_COUNTS])
