"""Compliance job operators: listing rows to target facilities, detail pages to events and summaries.

Page structure comes from ``caleta.sources.html_pages`` (one Python pass per
page); everything here is native column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.config import (
    DETAIL_SOURCE,
    EVENT_SECTIONS,
    LISTING_COMUNAS,
    LISTING_REGION,
    SECTION_NOT_FOUND,
    SECTIONS,
    SITE_ORIGIN,
    TARGET_FACILITIES,
)
from caleta.functions.maps import lookup_or, value_or_fallback, zip_headers_to_map
from caleta.functions.text import absolute_url, collapse_whitespace, html_cell_text, split_multivalue
from caleta.sources.html_pages import detail_structure, listing_structure, section_labels

LISTING_KEY = ("url", "retrieved_at", "position")

SECTION_VALUE_TYPE = T.StructType(
    [
        T.StructField("rows", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("note", T.StringType()),
    ]
)

# ------------------------------------------------------------------ listing


def listing_rows(result_pages: DataFrame) -> DataFrame:
    """Rows of the search-result table with at least 7 cells, numbered per page.

    A page stored twice yields its rows twice; the footer and header rows are skipped.
    """
    pages = listing_structure(result_pages.select("url", "retrieved_at", "html"))
    kept = pages.select("url", "retrieved_at", F.filter("cells", lambda r: F.size(r) >= 7).alias("cells"))
    rows = kept.select("url", "retrieved_at", F.posexplode("cells").alias("pos", "cell"))

    def text(i):
        return collapse_whitespace(F.col("cell")[i]["text"])

    return rows.select(
        "url",
        "retrieved_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        text(1).alias("unidad_fiscalizable"),
        text(2).alias("razon_social"),
        text(3).alias("region"),
        text(5).alias("comuna"),
        F.col("cell")[6]["href"].alias("href"),
    )


def listing_region_comuna(listing: DataFrame, region: str = LISTING_REGION, comunas=LISTING_COMUNAS) -> DataFrame:
    """Rows of one region and a set of municipalities (exact text)."""
    return listing.where((F.col("region") == region) & F.col("comuna").isin(list(comunas)))


def target_facilities(listing: DataFrame, targets=TARGET_FACILITIES) -> DataFrame:
    """Rows whose name, a space and legal name contain a target (case-insensitive substring).

    ``matched_target`` is the first target, in the given order, that matches.
    """
    haystack = F.lower(F.concat_ws(" ", F.coalesce("unidad_fiscalizable", F.lit("")), F.coalesce("razon_social", F.lit(""))))
    matched = None
    for t in targets:
        hit = haystack.contains(t.lower())
        matched = F.when(hit, F.lit(t)) if matched is None else matched.when(hit, F.lit(t))
    return listing.withColumn("matched_target", matched).where(F.col("matched_target").isNotNull())


def absolute_links(listing: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Listing rows with ``detail_url``: absolute links kept, relative ones prefixed with ``origin``."""
    return listing.withColumn("detail_url", absolute_url("href", origin))


def latest_listing_per_link(linked: DataFrame) -> DataFrame:
    """Per non-null detail link, the listing row of the latest page (ties: smallest page url, then position)."""
    order = F.struct(-F.unix_micros("retrieved_at"), F.col("url"), F.col("position"))
    row = F.struct("unidad_fiscalizable", "razon_social", "comuna", "retrieved_at")
    return (
        linked.where(F.col("detail_url").isNotNull())
        .groupBy("detail_url")
        .agg(F.min_by(row, order).alias("_r"))
        .select(
            "detail_url",
            F.col("_r.unidad_fiscalizable").alias("unidad_fiscalizable"),
            F.col("_r.razon_social").alias("razon_social"),
            F.col("_r.comuna").alias("comuna"),
        )
    )


def latest_fetch_per_url(detail_pages: DataFrame) -> DataFrame:
    """Greatest retrieval time per stored detail-page url."""
    return detail_pages.groupBy("url").agg(F.max("retrieved_at").alias("page_retrieved_at"))


def listing_detail_join(linked_targets: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Each matched facility link with a stored page of exactly that url, and the page's latest fetch time."""
    listing = latest_listing_per_link(linked_targets)
    fetches = latest_fetch_per_url(detail_pages.select("url", "retrieved_at"))
    return listing.join(fetches, listing["detail_url"] == fetches["url"], "inner").select(
        "detail_url", "unidad_fiscalizable", "razon_social", "comuna", "page_retrieved_at"
    )


def missing_detail_pages(linked_targets: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Matched facilities whose link is null (``no_link``) or has no stored page (``no_page``)."""
    facilities = linked_targets.select("unidad_fiscalizable", "razon_social", "detail_url").distinct()
    urls = detail_pages.select(F.col("url").alias("detail_url")).distinct()
    no_link = facilities.where(F.col("detail_url").isNull()).withColumn("problem", F.lit("no_link"))
    no_page = (
        facilities.where(F.col("detail_url").isNotNull())
        .join(urls, "detail_url", "left_anti")
        .withColumn("problem", F.lit("no_page"))
    )
    return no_link.unionByName(no_page)


# ------------------------------------------------------------------ detail pages


def _clean_parts(parts: str = "parts") -> F.Column:
    """Parsed section records with the text of every header and cell cleaned, once each."""
    return F.transform(
        parts,
        lambda p: p.withField("headers", F.transform(p["headers"], html_cell_text)).withField(
            "rows", F.transform(p["rows"], lambda cells: F.transform(cells, html_cell_text))
        ),
    )


def _section_value(part) -> F.Column:
    """(rows, note) of one cleaned section record."""
    rows = F.transform(part["rows"], lambda cells: zip_headers_to_map(part["headers"], cells))
    empty = F.array().cast(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    note = (
        F.when(~part["found"], F.lit(SECTION_NOT_FOUND))
        .when(~part["has_table"], collapse_whitespace(part["text"]))
        .otherwise(F.lit(None).cast("string"))
    )
    return F.struct(F.when(part["has_table"], rows).otherwise(empty).alias("rows"), note.alias("note"))


def section_tables(detail_pages: DataFrame, sections=SECTIONS, header_names=None) -> DataFrame:
    """One row per stored page and section id: header-keyed rows, or a note when there is no table.

    ``header_names`` takes a table's headers (an array column) and returns the names to use instead.
    """
    parsed = detail_structure(detail_pages.select("url", "retrieved_at", "html"), sections)
    labels = section_labels(sections)
    exploded = parsed.select("url", "retrieved_at", F.explode(_clean_parts()).alias("part"))
    if header_names is not None:
        exploded = exploded.withColumn("part", F.col("part").withField("headers", header_names(F.col("part.headers"))))
    value = _section_value(F.col("part"))
    return exploded.select(
        "url",
        "retrieved_at",
        F.col("part.section_id").alias("section_id"),
        labels[F.col("part.section_id")].alias("label"),
        value["rows"].alias("rows"),
        value["note"].alias("note"),
    )


def facility_details(detail_pages: DataFrame, sections=SECTIONS) -> DataFrame:
    """One detail record per stored page: url, heading, retrieval time, source and every section by label."""
    parsed = detail_structure(detail_pages.select("url", "retrieved_at", "html"), sections)
    labels = section_labels(sections)
    entries = F.transform(_clean_parts(), lambda p: F.struct(labels[p["section_id"]].alias("key"), _section_value(p).alias("value")))
    return parsed.select(
        F.col("url").alias("detail_url"),
        F.col("heading").alias("facility_name"),
        "retrieved_at",
        F.lit(DETAIL_SOURCE).alias("source"),
        F.map_from_entries(entries).alias("sections"),
    )


def facility_rows(joined: DataFrame) -> DataFrame:
    """Facility-table rows: the page url as id and link, listing names, page fetch time."""
    return joined.select(
        F.col("detail_url").alias("id"),
        "razon_social",
        "comuna",
        "detail_url",
        F.col("page_retrieved_at").alias("last_scraped_at"),
    )


def event_rows(details: DataFrame, event_sections=EVENT_SECTIONS) -> DataFrame:
    """One undated event per row of the event sections, in section then row order, keeping the raw row."""
    sections = F.array(
        *[
            F.struct(F.lit(i).alias("order"), F.lit(label).alias("section"), F.col("sections")[label]["rows"].alias("rows"))
            for i, label in enumerate(event_sections)
        ]
    )
    per_section = details.select("detail_url", "retrieved_at", F.explode(sections).alias("s"))
    rows = per_section.select(
        "detail_url",
        "retrieved_at",
        F.col("s.order").alias("section_order"),
        F.col("s.section").alias("section"),
        F.posexplode(F.coalesce(F.col("s.rows"), F.array())).alias("pos", "row"),
    )
    return rows.select(
        F.col("detail_url").alias("facility_id"),
        "section",
        (F.col("pos") + 1).cast("int").alias("position"),
        value_or_fallback("row", "Rol", "Expediente").alias("rol_or_expediente"),
        F.lit(None).cast("date").alias("fecha"),
        F.try_element_at("row", F.lit("Estado")).alias("estado"),
        F.to_json("row").alias("raw"),
        "retrieved_at",
    )


# ------------------------------------------------------------------ summaries


def sanction_lines(sections: F.Column | str = "sections", label: str = "Procedimientos Sancionatorios") -> F.Column:
    """One line per sanction procedure, or the section's note when it has no rows."""
    sec = (F.col(sections) if isinstance(sections, str) else sections)[label]
    rows = F.coalesce(sec["rows"], F.array())
    lines = F.transform(
        rows,
        lambda r: F.format_string(
            "Sanction procedure %s (started %s): %s",
            lookup_or(r, "Rol", "?"),
            lookup_or(r, "Fecha Inicio", "?"),
            lookup_or(r, "Estado", "?"),
        ),
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    note = sec["note"]
    return (
        F.when(F.size(rows) > 0, lines)
        .when(note.isNotNull() & (note != F.lit("")), F.array(note))
        .otherwise(empty)
    )


def monitoring_line(sections: F.Column | str = "sections", label: str = "Seguimiento Ambiental",
                    header: str = "SubComponente Ambiental") -> F.Column:
    """Report count and the sorted distinct subcomponents covered; null when there are no rows."""
    sec = (F.col(sections) if isinstance(sections, str) else sections)[label]
    rows = F.coalesce(sec["rows"], F.array())
    parts = F.flatten(F.transform(rows, lambda r: split_multivalue(F.coalesce(F.try_element_at(r, F.lit(header)), F.lit("")))))
    covered = F.array_join(F.array_sort(F.array_distinct(parts)), ", ")
    return F.when(
        F.size(rows) > 0,
        F.concat(F.size(rows).cast("string"), F.lit(" monitoring reports on file, covering: "), covered),
    )


def permit_line(sections: F.Column | str = "sections", label: str = "Instrumentos Aplicables",
                header: str = "Nombre", shown: int = 3) -> F.Column:
    """Permit count and the first ``shown`` non-empty names; null when there are no rows."""
    sec = (F.col(sections) if isinstance(sections, str) else sections)[label]
    rows = F.coalesce(sec["rows"], F.array())
    names = F.filter(
        F.transform(rows, lambda r: F.try_element_at(r, F.lit(header))),
        lambda n: n.isNotNull() & (n != F.lit("")),
    )
    more = F.when(F.size(names) > shown, F.lit("...")).otherwise(F.lit(""))
    return F.when(
        F.size(rows) > 0,
        F.concat(
            F.size(rows).cast("string"),
            F.lit(" applicable permits/RCAs on file, including: "),
            F.array_join(F.slice(names, 1, shown), "; "),
            more,
        ),
    )


def plain_language(sections: F.Column | str = "sections") -> F.Column:
    """Sanction lines, then the monitoring line, then the permit line; possibly empty, never null."""
    optional = F.filter(F.array(monitoring_line(sections), permit_line(sections)), lambda x: x.isNotNull())
    return F.concat(sanction_lines(sections), optional)


def summaries(details: DataFrame) -> DataFrame:
    """All summary columns of each detail record."""
    return details.select(
        "detail_url",
        "retrieved_at",
        sanction_lines().alias("sanction_lines"),
        monitoring_line().alias("monitoring_line"),
        permit_line().alias("permit_line"),
        plain_language().alias("lines"),
    )
