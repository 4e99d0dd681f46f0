"""The monitoring station nearest to each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caleta.functions.parsing import in_bounds
from caleta.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast, join_dimension
from caleta.session import materialize

EARTH_RADIUS_KM = 6371.0
TIE_KM = 1e-6

# Cell sizes in degrees, from five metres up. Each is six times the one before, and one cell of the last holds the whole
# country.
GRIDS = tuple(0.01 * 6.0 ** k for k in range(-3, 6))


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance of two points given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(lat: str, lon: str) -> Column:
    """The cell of a point in every grid."""
    return F.array(*[
        F.struct(F.lit(i).alias("grid"), F.floor(F.col(lat) / size).alias("x"), F.floor(F.col(lon) / size).alias("y"))
        for i, size in enumerate(GRIDS)
    ])


def nearest_station(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places`` with ``body``, ``station`` and ``distance_km`` of the nearest of ``stations``.

    Both have ``lat`` and ``lon``; a place outside the country's box gets nulls. Stations within a millimetre of the
    smallest distance tie, and the smaller body, then station, wins.

    Each place looks only at stations in its own and the adjoining cells. The finest grid with a station there bounds
    the distance to the nearest one by 2.9 cells, less than one cell of the next grid even where meridians are closest,
    so the next grid's adjoining cells hold the nearest station for certain. The grids are fine enough for that to be
    few stations, however many a bay has. The pairs are never stored or shuffled: they are made once for the smallest
    distance of each place, and once more to find who is that near.
    """
    # Of stations in one spot only the first by name can win.
    spots = stations.groupBy(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")).agg(
        F.min(F.struct("body", "station")).alias("s"))
    spots, small = checked_broadcast(spots, DEFAULT_MAX_BROADCAST_ROWS // (9 * len(GRIDS)))
    step = F.sequence(F.lit(-1), F.lit(1))
    around = (
        spots.select("s", "s_lat", "s_lon", F.explode(_cells("s_lat", "s_lon")).alias("c"))
        .withColumn("dx", F.explode(step)).withColumn("dy", F.explode(step))
        .select("s", "s_lat", "s_lon", "c.grid", (F.col("c.x") + F.col("dx")).alias("x"), (F.col("c.y") + F.col("dy")).alias("y"))
    )
    cell = ["grid", "x", "y"]
    taken = around.select(*cell).distinct()
    if small:
        around, taken = F.broadcast(around), F.broadcast(taken)
    points = places.where(in_bounds("lat", "lon")).select("lat", "lon").distinct()
    finest = (
        points.select("lat", "lon", F.inline(_cells("lat", "lon"))).join(taken, cell, "left_semi")
        .groupBy("lat", "lon").agg(F.min("grid").alias("grid"))
    )
    searched = F.element_at(_cells("lat", "lon"), F.least(F.col("grid") + 2, F.lit(len(GRIDS))))
    distance = distance_km("lat", "lon", "s_lat", "s_lon")
    least = materialize(
        finest.select("lat", "lon", searched.alias("c")).select("lat", "lon", "c.*").join(around, cell)
        .groupBy("lat", "lon", *cell).agg(F.min(distance).alias("least"))
    )
    chosen = (
        least.join(around, cell).withColumn("distance_km", distance).where(F.col("distance_km") <= F.col("least") + TIE_KM)
        .groupBy("lat", "lon").agg(F.min(F.struct("s.body", "s.station", "distance_km")).alias("s"))
        .select("lat", "lon", "s.*")
    )
    return join_dimension(places, chosen, ["lat", "lon"]).select(*places.columns, "body", "station", "distance_km")
