"""Stations that moved, told from scattered errors in their coordinates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.functions.parsing import round_half_even
from caleta.operators.stations import ensure_in_bounds

# What a move must be worth: a period begins only if it explains this many more days than the places before and after it.
MOVE_COST = 10

PERIOD = ("body string, station string, first_date date, last_date date, lat double, lon double, "
          "n_days bigint, n_stray_days bigint")
# A plan's days off its places, its periods and the start of its second period stand in one whole number, so that
# the smallest number is the best plan.
FIELD = 20
NEXT = (1 << FIELD) - 1


def period_starts(places: np.ndarray, move_cost: int = MOVE_COST) -> list[int]:
    """Where the cheapest periods of a series of places (numbered from 0) begin.

    A period costs ``move_cost``, but the first, and each day away from its period's place costs 1. Of equally cheap
    plans the one with fewest periods holds, then that whose second period begins first, then the third, and so on.
    """
    count = len(places)
    stray, period = 1 << 2 * FIELD, 1 << FIELD
    # the best plan from a day on, for each place that the running period may have
    plans = np.full(places.max() + 1, period, np.int64)
    best = np.zeros(count, np.int64)
    for day in range(count - 1, -1, -1):
        if day < count - 1:
            moved = (best[day + 1] & ~NEXT) + move_cost * stray + period + day + 1
            np.minimum(plans, moved, out=plans)
        plans += stray
        plans[places[day]] -= stray
        best[day] = plans.min()
    starts = [0]
    while following := int(best[starts[-1]]) & NEXT:
        starts.append(following)
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("sample_date", ignore_index=True)
    # numbered by latitude, then longitude, so the smallest of the most frequent numbers wins a tie
    pairs, places = np.unique(days[["lat", "lon"]].to_numpy(), axis=0, return_inverse=True)
    places = places.reshape(-1)
    starts = period_starts(places)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(days)]):
        seen = np.bincount(places[start:end])
        place = int(seen.argmax())
        rows.append((days.body[0], days.station[0], days.sample_date[start], days.sample_date[end - 1], *pairs[place],
                     end - start, end - start - int(seen[place])))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in PERIOD.split(", ")])


def station_position_periods(typed: DataFrame) -> DataFrame:
    """The periods that each station spent in one place, by its dated readings within bounds.

    A day counts once, with its most frequent position; ties go to the smallest latitude, then longitude. Readings
    without a body, a station, a date or a position within bounds are left out. ``n_stray_days`` counts the days away
    from the period's position. Days are counted before a station's are brought together, so a task holds no more
    than a station's calendar, however many readings it has.
    """
    # the position is made null rather than filtered, which would repeat the parsing
    inside = F.col("in_bounds") & F.col("sample_date").isNotNull()
    votes = ensure_in_bounds(typed).select(
        "body", "station", "sample_date", F.when(inside, round_half_even("lat")).alias("lat"),
        F.when(inside, round_half_even("lon")).alias("lon")).groupBy("body", "station", "sample_date", "lat", "lon").agg(
        F.count(F.lit(1)).alias("n"))
    days = votes.where("body is not null and station is not null").groupBy("body", "station", "sample_date") \
        .agg(F.min(F.when(F.col("lat").isNotNull(), F.struct(-F.col("n"), "lat", "lon"))).alias("place")) \
        .where("place is not null")
    return days.select("body", "station", "sample_date", "place.lat", "place.lon") \
        .groupBy("body", "station").applyInPandas(_periods, PERIOD)
