"""Community reports grouped into incidents: chains of reports close in place and time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.functions.parsing import in_bounds
from caleta.operators.community import normalized_report_type
from caleta.operators.components import connected_components
from caleta.operators.nearest import distance_km
from caleta.session import materialize

MAX_MICROS = 3 * 3_600_000_000
MAX_KM = 2.0

# Reports of one cell are near each other wherever it lies in the country: its diagonal is under 2 km.
CELL_DEGREES = 0.0126
# How many cells away a near report can be, in time, latitude and longitude (cells are narrowest in the far south).
REACH = (1, 2, 3)


def _near(one: Column, other: Column) -> Column:
    close = F.abs(one["at"] - other["at"]) <= MAX_MICROS
    return close & (distance_km(one["lat"], one["lon"], other["lat"], other["lon"]) <= MAX_KM)


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs of cells that may hold near reports, each once, with the outermost reports of both."""
    steps = [s for s in product(*[range(-r, r + 1) for r in REACH]) if s > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("txy", s)]) for s in steps])
    moved = cells.select(F.col("cell").alias("a"), F.col("edge").alias("edge_a"), F.explode(offsets).alias("s")) \
        .withColumn("b", F.struct(*[(F.col(f"a.{n}") + F.col(f"s.{n}")).alias(n) for n in "txy"]))
    return moved.join(cells.select(F.col("cell").alias("b"), F.col("edge").alias("edge_b")), "b") \
        .select("a", "b", "edge_a", "edge_b")


def _labelled(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``cell`` and the ``incident`` that it belongs to by the given links."""
    found = connected_components(links).select(F.col("node").alias("cell"), F.col("component").alias("incident"))
    return cells.select("cell").join(found, "cell", "left").withColumn("incident", F.coalesce("incident", "cell"))


def report_incidents(submissions: DataFrame) -> DataFrame:
    """One row per incident: when it began and ended, its reports, their mean position and their types.

    Reports at most 3 hours and 2 km apart belong together, and so do chains of them. Repeated rows count once;
    reports without a time or a position in the country are left out.

    Reports are dealt into cells so small that all reports of one are near each other. Neighbouring cells are linked
    by their outermost reports. All reports are compared only between neighbours that are then still in different
    incidents, so the reports of a busy incident are not all compared with each other.
    """
    cell = F.struct(F.floor(F.col("report.at") / MAX_MICROS).alias("t"), F.floor(F.col("report.lat") / CELL_DEGREES).alias("x"),
                    F.floor(F.col("report.lon") / CELL_DEGREES).alias("y"))
    reports = materialize(
        submissions.distinct().where(F.col("happened_at").isNotNull() & in_bounds("lat", "lon"))
        .select("happened_at", normalized_report_type().alias("type"),
                F.struct(F.unix_micros("happened_at").alias("at"), "lat", "lon").alias("report"))
        .withColumn("cell", cell))
    outermost = [pick("report", F.struct(f"report.{c}", "report")) for c in ("at", "lat", "lon") for pick in (F.min_by, F.max_by)]
    cells = materialize(reports.groupBy("cell").agg(F.array_distinct(F.array(*outermost)).alias("edge")))
    pairs = materialize(_neighbours(cells).select("a", "b", F.exists(
        "edge_a", lambda one: F.exists("edge_b", lambda other: _near(one, other))).alias("linked")))
    links = pairs.where("linked").select("a", "b")

    known = materialize(_labelled(cells, links))
    apart = (
        pairs.where("not linked")
        .join(known.select(F.col("cell").alias("a"), F.col("incident").alias("incident_a")), "a")
        .join(known.select(F.col("cell").alias("b"), F.col("incident").alias("incident_b")), "b")
        .where("incident_a != incident_b").select("a", "b")
    )
    places = reports.select("cell", "report").distinct()
    late = (
        apart.join(places.select(F.col("cell").alias("a"), F.col("report").alias("one")), "a")
        .join(places.select(F.col("cell").alias("b"), F.col("report").alias("other")), "b")
        .where(_near(F.col("one"), F.col("other"))).select("a", "b").distinct()
    )
    return reports.join(_labelled(cells, links.union(late)), "cell").groupBy("incident").agg(
        F.min("happened_at").alias("first_at"),
        F.max("happened_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("report.lat").alias("lat"),
        F.avg("report.lon").alias("lon"),
        F.array_sort(F.collect_set("type")).alias("report_types"),
    ).drop("incident")
