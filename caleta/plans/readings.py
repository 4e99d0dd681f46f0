"""Readings queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``ReadingsStages`` builds the shared stages once per call: the scan, the
typed rows, the two station dimensions (materialized, size-checked before
they are broadcast) and the enriched rows that feed the collapse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caleta.config import LOCATION_KEYWORDS, READING_KEY
from caleta.operators import collapse as C
from caleta.operators import insights as I
from caleta.operators import publish as P
from caleta.operators import readings as R
from caleta.operators import series as Q
from caleta.operators import stations as S
from caleta.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, checked_broadcast
from caleta.operators.incidents import report_incidents as group_reports
from caleta.operators.nearest import nearest_station
from caleta.operators.place_names import similar_place_names as find_similar_names
from caleta.session import materialize
from caleta.sources.raw_readings import read_raw_readings
from caleta.sources.tables import read_table


# What the stages after parsing read.
TYPED_COLUMNS = ("line_no", *READING_KEY, "place_name", "value_raw", "value", "unit", "lat", "lon", "in_bounds",
                 "year", "semester", "lab", "criterion")


class ReadingsStages:
    """The stages of the readings job over one scanned input, each built at most once."""

    def __init__(self, scanned: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 typed_folder: str | None = None):
        """``typed_folder``: when given, the parsed rows are written there once as Parquet and every
        later stage reads them back (column-pruned) instead of re-parsing the raw text; a job with
        several outputs uses it, a single query does not need it."""
        self.scanned = scanned
        self.max_broadcast_rows = max_broadcast_rows
        self.typed_folder = typed_folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, keyword_scope: bool = False,
                    keywords=LOCATION_KEYWORDS) -> "ReadingsStages":
        scanned = read_raw_readings(spark, folder)
        if keyword_scope:
            scanned = R.filter_location(scanned, keywords)
        return cls(scanned)

    @cached_property
    def typed(self) -> DataFrame:
        typed = R.flag_in_bounds(R.typed_readings(self.scanned))
        if self.typed_folder is None:
            return typed
        # In key order, neighbours have most texts in common, which makes the files and every later shuffle small.
        typed.select(*TYPED_COLUMNS).sortWithinPartitions(*READING_KEY).write.mode("errorifexists").parquet(self.typed_folder)
        return self.scanned.sparkSession.read.parquet(self.typed_folder)

    @cached_property
    def names(self) -> DataFrame:
        dim, _ = checked_broadcast(S.station_canonical_names(self.typed), self.max_broadcast_rows)
        return dim

    @cached_property
    def coords(self) -> DataFrame:
        dim, _ = checked_broadcast(S.station_canonical_coordinates(self.typed), self.max_broadcast_rows)
        return dim

    @cached_property
    def medians(self) -> DataFrame:
        return S.body_median_position(self.coords)

    @cached_property
    def outliers(self) -> DataFrame:
        return S.coordinate_outliers(self.coords, self.medians)

    @cached_property
    def resolved(self) -> DataFrame:
        return S.resolve_coordinates(self.typed, self.coords, max_broadcast_rows=self.max_broadcast_rows)

    @cached_property
    def enriched(self) -> DataFrame:
        return S.attach_station_names(self.resolved, self.names, self.max_broadcast_rows)

    def within(self, keywords=LOCATION_KEYWORDS) -> "ReadingsStages":
        """The stages over the readings of some places alone.

        They are not parsed again, and their unit conflicts are not sought again, since no key spans several bodies.
        """
        scope = ReadingsStages(R.filter_location(self.scanned, keywords), self.max_broadcast_rows)
        scope.typed = R.filter_location(self.typed, keywords)
        self.unit_conflicts = materialize(self.unit_conflicts)
        scope.unit_conflicts = R.filter_location(self.unit_conflicts, keywords)
        return scope

    def clean(self, method: str = "mean", null_on_conflict: bool = False, drop_unparsed: bool = False) -> DataFrame:
        """The clean table. Names and positions belong to stations, so they join the clean rows, not every reading."""
        clean = C.collapse_replicates(S.without_description(self.typed), method, null_on_conflict, drop_unparsed)
        return S.describe_stations(clean, self.names, self.coords)

    def clean_in_order(self, method: str = "mean", by_year: bool = False) -> DataFrame:
        """The clean table in key order, or with ``by_year`` in that of ``sample_year`` and key.

        The readings are dealt into ranges of that order before they are collapsed, so they are shuffled once for both.
        Needs a ``typed_folder``, since the bounds of the ranges are found in a pass of their own.
        """
        order = ("sample_year", *READING_KEY) if by_year else READING_KEY
        rows = self.typed.where(C.key_is_complete()).withColumn("sample_year", F.year("sample_date"))
        # Replicates are averaged in file order, so every run gives the same last digit.
        ranged = S.without_description(rows).repartitionByRange(*order).sortWithinPartitions(*order, "line_no")
        clean = C.collapse_replicates(ranged, method, key=order)
        return S.describe_stations(clean, self.names, self.coords).orderBy(*order)

    @cached_property
    def unit_conflicts(self) -> DataFrame:
        return C.unit_conflict_groups(self.typed)

    @cached_property
    def unit_conflict_rows(self) -> DataFrame:
        return C.unit_conflict_rows(self.resolved, self.unit_conflicts, READING_KEY, self.max_broadcast_rows)

    @cached_property
    def unresolved(self) -> DataFrame:
        return S.unresolved_stations(self.resolved)

    @cached_property
    def run_counts(self) -> DataFrame:
        return C.run_counts(self.resolved, self.names, self.outliers)

    @cached_property
    def coordinate_issues(self) -> DataFrame:
        return S.coordinate_issue_report(self.outliers, self.unresolved)


def _stages(spark: SparkSession, folder: str) -> ReadingsStages:
    return ReadingsStages.from_folder(spark, folder)


# ------------------------------------------------------------------ scan, typing


def scan_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lab lines with null tokens as null, in file order by ``line_no``."""
    return read_raw_readings(spark, folder)


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines plus parsed ``value``, ``lat``, ``lon`` and ``sample_date``."""
    return R.typed_readings(read_raw_readings(spark, folder))


def parse_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with an unparsed value, rows with an unparsed date."""
    return R.parse_failure_counts(R.typed_readings(read_raw_readings(spark, folder)))


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading whose value did not parse, for manual review."""
    return R.parse_failure_report(R.typed_readings(read_raw_readings(spark, folder)))


def water_body_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, sorted distinct water bodies, and whether the national watch word appears."""
    return R.water_body_profile(read_raw_readings(spark, folder))


def filter_location_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the bay's places (narrow scope), with the scoped watch-word flag."""
    return R.filter_location_with_watch_word(read_raw_readings(spark, folder))


def flag_in_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: parsed coordinates and whether they fall inside the country's box."""
    return R.flag_in_bounds(R.typed_readings(read_raw_readings(spark, folder))).select(
        "line_no", "lat", "lon", "in_bounds"
    )


# ------------------------------------------------------------------ stations


def station_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical place name per station code by majority vote, and the drift flag."""
    return S.station_canonical_names(read_raw_readings(spark, folder))


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose place name drifts, each name with its row count."""
    return S.station_name_variants(read_raw_readings(spark, folder))


def station_name_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations, how many drift, and which have no name at all."""
    return S.station_name_profile(S.station_canonical_names(read_raw_readings(spark, folder)))


def readings_with_canonical_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed reading with its station's canonical name and drift flag."""
    st = _stages(spark, folder)
    typed = R.typed_readings(st.scanned)
    return S.attach_station_names(typed, st.names, st.max_broadcast_rows)


def station_canonical_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent in-bounds coordinate pair per (body, station) and its count of valid readings."""
    return S.station_canonical_coordinates(R.typed_readings(read_raw_readings(spark, folder)))


def body_median_position(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median station position per water body."""
    return _stages(spark, folder).medians


def approx_body_median_position(spark: SparkSession, folder: str) -> DataFrame:
    """Median station position per water body from a quantile sketch."""
    return S.approx_body_median_position(_stages(spark, folder).coords)


def approx_distinct_stations_per_body(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and sketch estimates of distinct stations, parameters and dates per body."""
    return I.approx_distinct_per_body(R.typed_readings(read_raw_readings(spark, folder)))


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stations far from their water body's median position."""
    return _stages(spark, folder).outliers


def resolve_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Final position and its source for every reading."""
    return _stages(spark, folder).resolved.select("line_no", "lat_final", "lon_final", "coord_source")


def unresolved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with no usable coordinate and the distinct station codes among them."""
    return S.unresolved_counts(_stages(spark, folder).resolved)


def unresolved_stations(spark: SparkSession, folder: str) -> DataFrame:
    """(body, station) pairs with no valid coordinate anywhere."""
    return _stages(spark, folder).unresolved


def coordinate_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier stations and unresolved stations in one review report."""
    return _stages(spark, folder).coordinate_issues


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (body, station) with name, position, position status and reading count."""
    st = _stages(spark, folder)
    return S.station_dimension(st.scanned, st.names, st.coords, st.outliers)


# ------------------------------------------------------------------ collapse


def collapse_replicates_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table: one row per key, replicates averaged, unit conflicts marked."""
    return _stages(spark, folder).clean("mean")


def collapse_replicates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table keeping each group's last value in file order."""
    return _stages(spark, folder).clean("latest")


def collapse_null_on_conflict(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table with a null value where units conflict."""
    return _stages(spark, folder).clean("mean", null_on_conflict=True)


def collapse_drop_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table over readings whose value parsed."""
    return _stages(spark, folder).clean("mean", drop_unparsed=True)


def unit_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate groups that disagree on the unit."""
    return C.unit_conflict_groups(R.typed_readings(read_raw_readings(spark, folder)))


def unit_conflict_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every source reading of a group with conflicting units."""
    return _stages(spark, folder).unit_conflict_rows


def collapse_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of the collapse, replicate groups, conflicting rows, rows lost to null keys."""
    return C.collapse_stats(_stages(spark, folder).typed)


def readings_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What a national run reads, cannot parse or locate, collapses, finds in conflict and publishes."""
    return _stages(spark, folder).run_counts


def ambiguous_decimal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose dot may group thousands, with their series' history, to find values wrong by a factor of 1000."""
    return R.ambiguous_decimals(R.typed_readings(read_raw_readings(spark, folder)))


# ------------------------------------------------------------------ published and dashboard views


def report_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each community report with the nearest station whose position is known and plausible."""
    st = _stages(spark, folder)
    stations = st.coords.join(st.outliers, ["body", "station"], "left_anti").select(
        "body", "station", F.col("lat_canonical").alias("lat"), F.col("lon_canonical").alias("lon"))
    reports = read_table(spark, folder, "report_submissions").distinct()
    return nearest_station(reports.select("id", "happened_at", "report_type", "lat", "lon"), stations)


def published_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the published bodies, shaped to the published table."""
    return P.published_readings(_stages(spark, folder).clean("mean"))


def duplicate_publish_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Published keys that more than one row holds."""
    return P.duplicate_publish_keys(published_readings(spark, folder))


def latest_reading_per_station_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent clean reading per station and parameter."""
    return I.latest_reading_per_station_parameter(_stages(spark, folder).clean("mean"))


def yearly_parameter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings summarised per body, medium, parameter, unit and year."""
    return I.yearly_parameter_summary(_stages(spark, folder).clean("mean"))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling history per station."""
    return I.station_coverage(_stages(spark, folder).clean("mean"))


def replicate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate groups whose values disagree by more than half their mean."""
    return I.replicate_spread(_stages(spark, folder).clean("mean"))


def station_parameter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly median per station, medium, parameter and unit, with its change from the previous sampled year."""
    return I.station_parameter_trend(_stages(spark, folder).clean("mean"))


def published_readings_by_body(spark: SparkSession, folder: str) -> DataFrame:
    """What the stored published table holds per body, medium and parameter."""
    return I.published_readings_by_body(read_table(spark, folder, "stored_readings"))


def parameter_limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above their regulatory limit, per station and month, for the dashboard's alerts."""
    return I.parameter_limit_exceedances(_stages(spark, folder).clean("mean"), read_table(spark, folder, "regulatory_limits"))


def sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Half-years in which a station's parameter went unsampled, to show where monitoring lapsed."""
    return I.sampling_gaps(_stages(spark, folder).clean("mean"))


# ------------------------------------------------------------------ reviews


def similar_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of one water body that are at most two typing errors apart: misspellings, or one place under two codes."""
    return find_similar_names(read_raw_readings(spark, folder))


def below_detection_range(spark: SparkSession, folder: str) -> DataFrame:
    """How far yearly means may be off because readings below the detection limit are no numbers."""
    return Q.below_detection_range(R.typed_readings(read_raw_readings(spark, folder)))


def reading_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings far outside the history of their series: slips in the file, or real pollution."""
    return Q.value_outliers(_stages(spark, folder).clean("mean"))


def bay_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The bay's yearly level of each parameter beside that of the comparison sites."""
    return Q.bay_comparison(published_readings(spark, folder))


def split_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series broken up by spelling, and the clean rows that the dashboard misses for it."""
    return Q.split_series(_stages(spark, folder).clean("mean"))


def unsupported_published_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Published readings that the current file no longer supports; merges never delete them."""
    return Q.unsupported_published_readings(read_table(spark, folder, "stored_readings"), _stages(spark, folder).clean("mean"))


def report_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Community reports close in place and time, grouped into incidents for the public map."""
    return group_reports(read_table(spark, folder, "report_submissions"))
