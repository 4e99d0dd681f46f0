"""Compliance queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caleta.operators import compliance as C
from caleta.sources.tables import read_table


class ComplianceStages:
    """Listing and detail stages of the compliance job over one folder, each built at most once."""

    def __init__(self, result_pages: DataFrame, detail_pages: DataFrame, parsed_folder: str | None = None):
        """``parsed_folder``: when given, the matched facilities and their parsed pages are written there once, for
        a job with several outputs."""
        self.result_pages = result_pages
        self.detail_pages = detail_pages
        self.parsed_folder = parsed_folder

    def _parsed_once(self, rows: DataFrame, name: str) -> DataFrame:
        if self.parsed_folder is None:
            return rows
        path = f"{self.parsed_folder}/{name}"
        rows.write.mode("errorifexists").parquet(path)
        return rows.sparkSession.read.parquet(path)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ComplianceStages":
        return cls(read_table(spark, folder, "result_pages"), read_table(spark, folder, "detail_pages"))

    @cached_property
    def listing(self) -> DataFrame:
        return C.listing_rows(self.result_pages)

    @cached_property
    def scoped(self) -> DataFrame:
        return C.listing_region_comuna(self.listing)

    @cached_property
    def targets(self) -> DataFrame:
        return C.target_facilities(self.scoped)

    @cached_property
    def linked_targets(self) -> DataFrame:
        return self._parsed_once(C.absolute_links(self.targets), "facilities")

    @cached_property
    def joined(self) -> DataFrame:
        return C.listing_detail_join(self.linked_targets, self.detail_pages)

    @cached_property
    def missing(self) -> DataFrame:
        return C.missing_detail_pages(self.linked_targets, self.detail_pages)

    @cached_property
    def details(self) -> DataFrame:
        return C.facility_details(self.detail_pages)

    @cached_property
    def pulled(self) -> DataFrame:
        """Detail records of the joined facilities only; other pages are never parsed for the job."""
        keys = self.joined.select("detail_url", "page_retrieved_at")
        pages = self.detail_pages.join(
            keys, (self.detail_pages["url"] == keys["detail_url"]) & (self.detail_pages["retrieved_at"] == keys["page_retrieved_at"]),
            "left_semi",
        )
        return self._parsed_once(C.facility_details(pages), "details")

    @cached_property
    def facility_rows(self) -> DataFrame:
        return C.facility_rows(self.joined)

    @cached_property
    def events(self) -> DataFrame:
        return C.event_rows(self.pulled).drop("retrieved_at")


def _stages(spark: SparkSession, folder: str) -> ComplianceStages:
    return ComplianceStages.from_folder(spark, folder)


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Facility rows of every stored search-result page."""
    return _stages(spark, folder).listing


def listing_region_comuna(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the bay's region and municipalities."""
    return _stages(spark, folder).scoped


def target_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Listed facilities of the target companies."""
    return _stages(spark, folder).targets


def absolute_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row's link as an absolute detail-page URL."""
    return C.absolute_links(_stages(spark, folder).listing).select(
        "url", "retrieved_at", "position", "href", "detail_url"
    )


def listing_detail_join(spark: SparkSession, folder: str) -> DataFrame:
    """Matched facilities paired with their latest stored detail page."""
    return _stages(spark, folder).joined


def missing_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Matched facilities without a link or without a stored page."""
    return _stages(spark, folder).missing


def section_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The eight named sections of every stored detail page."""
    return C.section_tables(read_table(spark, folder, "detail_pages"))


def facility_details(spark: SparkSession, folder: str) -> DataFrame:
    """One detail record per stored detail page."""
    return _stages(spark, folder).details


def facility_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Facility-table rows of the matched facilities with a page."""
    return _stages(spark, folder).facility_rows


def event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Undated event rows of the matched facilities' pages."""
    return _stages(spark, folder).events


def sanction_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One line per sanction procedure of each stored page."""
    return C.summaries(_stages(spark, folder).details).select("detail_url", "retrieved_at", "sanction_lines")


def monitoring_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring-report summary line of each stored page."""
    return C.summaries(_stages(spark, folder).details).select("detail_url", "retrieved_at", "monitoring_line")


def permit_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Applicable-permit summary line of each stored page."""
    return C.summaries(_stages(spark, folder).details).select("detail_url", "retrieved_at", "permit_line")


def plain_language_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered plain-language summary of each stored page."""
    return C.summaries(_stages(spark, folder).details).select("detail_url", "retrieved_at", "lines")
