"""Keyed merges, appends and constraint checks for the published tables.

The published tables are plain Parquet, so the database's guarantees are
expressed as DataFrame operations: an upsert is one full outer join on the
key, a cascade is an anti-join, a unique key is a grouped count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.config import PUBLISH_KEY
from caleta.session import materialize
from caleta.sinks.versioned import ADDED, CHANGE, CHANGED, FILE, ROW, VersionedTable

RELATIVE_TOLERANCE = 1e-9

READINGS_SENT = (
    "cuerpo_de_agua",
    "matriz",
    "estacion_poal",
    "parametro",
    "fecha",
    "valor",
    "unidad",
    "lat",
    "lon",
    "coord_source",
    "anio",
    "semestre",
    "laboratorio",
    "n_source_rows",
)

STORED_READINGS_COLUMNS = ("id",) + READINGS_SENT + ("synced_at",)

FACILITY_SENT = ("razon_social", "comuna", "detail_url", "last_scraped_at")
FACILITY_COLUMNS = ("id", "razon_social", "comuna", "detail_url", "lat", "lon", "last_scraped_at")

EVENT_COLUMNS = ("id", "facility_id", "section", "rol_or_expediente", "fecha", "estado", "raw", "scraped_at")


def numbered(rows: DataFrame, order, stored: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` that continues from the largest id of ``stored``, in the order of ``order``.

    The rows are sorted into ranges, and each range is numbered from the count of the rows before it, so no task
    sees more than its range. Rows that differ in ``order`` get the same ids whenever the same rows are numbered.
    """
    ranged = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    # one row per range
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    last = stored.agg(F.max("id")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(starts), "_range").select(
        (F.lit(last).cast("long") + F.col("_start") + place).alias("id"), *rows.columns)


def merge_by_key(stored: DataFrame, batch: DataFrame, key, sent) -> DataFrame:
    """Keyed upsert: new keys are inserted, matched rows take every sent column (nulls included).

    Columns the batch does not send keep their stored value on a match and are
    null in new rows. Stored rows without a match are unchanged. Keys with a
    null part never match. The batch must hold each key at most once.
    """
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns], F.lit(True).alias("_b_hit"))
    cond = reduce(lambda x, y: x & y, [stored[k] == b[f"_b_{k}"] for k in key])
    joined = stored.join(b, cond, "full")
    in_batch = F.coalesce(F.col("_b_hit"), F.lit(False))
    out = []
    for c in stored.columns:
        if c in sent:
            out.append(F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def differs(old: Column, new: Column, kind: T.DataType) -> Column:
    """Whether two values differ: null equals null, and doubles within a relative 1e-9 are equal."""
    if isinstance(kind, T.DoubleType):
        near = F.abs(old - new) <= RELATIVE_TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return ~(F.coalesce(near, F.lit(False)) | old.eqNullSafe(new))
    return ~old.eqNullSafe(new)


# ------------------------------------------------------------------ readings


def readings_changes(stored: DataFrame, batch: DataFrame, run_ts, key=PUBLISH_KEY) -> DataFrame:
    """What merging ``batch`` by its four-column key adds to or changes in the published readings.

    ``stored`` has the place of every row, as ``VersionedTable.read(places=True)`` gives it. New rows get the ids after
    the largest stored one, in key order, and ``synced_at`` = ``run_ts``. Matched rows take every sent column, nulls
    included, and keep their id and ``synced_at``; those that would stay the same are left out. Keys with a null part
    never match. ``batch`` must hold each key once.
    """
    own = ["id", "synced_at", FILE, ROW]
    old = stored.select(*own, *(F.col(c).alias(f"_old_{c}") for c in READINGS_SENT))
    matches = reduce(lambda x, y: x & y, [F.col(k) == F.col(f"_old_{k}") for k in key])
    changed = reduce(lambda x, y: x | y, [
        differs(F.col(f"_old_{c}"), F.col(c), batch.schema[c].dataType) for c in READINGS_SENT if c not in key])
    change = F.when(F.col(FILE).isNull(), ADDED).when(changed, CHANGED)
    compared = materialize(batch.select(*READINGS_SENT).join(old, matches, "left").withColumn(CHANGE, change)
                           .where(F.col(CHANGE).isNotNull()).select(CHANGE, *own, *READINGS_SENT))
    added = numbered(compared.where(F.col(CHANGE) == ADDED).drop("id"), key, stored)
    return compared.where(F.col(CHANGE) == CHANGED).unionByName(
        added.withColumn("synced_at", F.lit(run_ts).cast("timestamp")))


def publish_readings(table: VersionedTable, batch: DataFrame, run_ts, hook=lambda rows: rows) -> str | None:
    """Merge ``batch`` into the published readings, rewriting only the files that change.

    The new version keeps a record of the rows it added or changed; a batch that changes nothing makes none.
    """
    return table.merge(readings_changes(table.read(places=True), batch, run_ts), ("id",), PUBLISH_KEY, hook=hook)


def rows_with_history(table: VersionedTable) -> DataFrame:
    """The published rows with the versions that inserted and last changed each (``added_by``, ``changed_by``).

    0 stands for rows that were there before the first version, or were never changed since they were inserted.
    """
    changes = table.changes()
    if changes is None:
        return table.read().withColumns({"added_by": F.lit(0), "changed_by": F.lit(0)})
    last = [F.max(F.when(F.col(CHANGE) == kind, F.col("version"))).alias(name)
            for kind, name in ((ADDED, "added_by"), (CHANGED, "changed_by"))]
    return table.read().join(changes.groupBy("id").agg(*last), "id", "left").fillna(0, ["added_by", "changed_by"])


def readings_delta(stored: DataFrame, batch: DataFrame, key=PUBLISH_KEY, sent=READINGS_SENT) -> DataFrame:
    """Per batch key: ``new``, ``changed`` (with the number of differing sent columns) or ``unchanged``.

    Null against a value differs, null against null is equal, doubles compare exactly.
    """
    compared = [c for c in sent if c not in key]
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns], F.lit(True).alias("_s_hit"))
    cond = reduce(lambda x, y: x & y, [F.col(k) == F.col(f"_s_{k}") for k in key])
    joined = batch.join(s, cond, "left")
    diffs = [(~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).cast("int") for c in compared]
    n_diff = reduce(lambda x, y: x + y, diffs)
    found = F.coalesce(F.col("_s_hit"), F.lit(False))
    return joined.select(
        *key,
        F.when(~found, F.lit("new")).when(n_diff > 0, F.lit("changed")).otherwise(F.lit("unchanged")).alias("change"),
        F.when(found, n_diff).otherwise(F.lit(0)).cast("int").alias("n_changed_columns"),
    )


# ------------------------------------------------------------------ facilities and events


def facilities_upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole new facility table: batch rows merged by id, hand-filled ``lat``/``lon`` kept."""
    return merge_by_key(
        stored.select(*FACILITY_COLUMNS),
        batch.select("id", *FACILITY_SENT),
        ("id",),
        ("id",) + FACILITY_SENT,
    )


def event_identity(raw_col: str = "raw") -> Column:
    """Canonical text of the map a raw JSON event row parses to (key order does not matter)."""
    parsed = F.from_json(F.col(raw_col), "map<string,string>")
    return F.to_json(F.array_sort(F.map_entries(parsed)))


EVENT_IDENTITY = ("facility_id", "section", "rol_or_expediente", "estado", "_raw_identity")


def events_to_append(batch: DataFrame, stored: DataFrame, run_ts) -> DataFrame:
    """Batch event rows with ``scraped_at`` = ``run_ts`` and the ids after the largest stored one.

    Ids follow facility, section and position.
    """
    return numbered(batch, ("facility_id", "section", "position"), stored).select(
        "id",
        "facility_id",
        "section",
        "rol_or_expediente",
        F.col("fecha").cast("date").alias("fecha"),
        "estado",
        "raw",
        F.lit(run_ts).cast("timestamp").alias("scraped_at"),
    )


def events_not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch events whose identity no stored event has (null equal to null); identical batch rows once."""
    b = batch.withColumn("_raw_identity", event_identity())
    s = stored.select(*EVENT_IDENTITY[:-1], event_identity().alias("_raw_identity")).distinct()
    s = s.select(*[F.col(c).alias(f"_s_{c}") for c in EVENT_IDENTITY])
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in EVENT_IDENTITY])
    fresh = b.join(s, cond, "left_anti")
    first = F.min_by(F.struct(*[c for c in batch.columns]), F.col("position"))
    return (
        fresh.groupBy(*[F.col(c) for c in EVENT_IDENTITY])
        .agg(first.alias("_e"))
        .select(*[F.col(f"_e.{c}").alias(c) for c in batch.columns])
    )


def orphan_events(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Stored events whose non-null facility reference names no stored facility."""
    ids = facilities.select(F.col("id").alias("facility_id"))
    return (
        events.where(F.col("facility_id").isNotNull())
        .join(ids, "facility_id", "left_anti")
        .select("id", "facility_id", "section", "rol_or_expediente")
    )


def retired_facilities(facilities: DataFrame, linked_listing: DataFrame) -> DataFrame:
    """Stored facilities that no stored listing row links to any more."""
    linked = linked_listing.where(F.col("detail_url").isNotNull()).select(F.col("detail_url").alias("id")).distinct()
    return facilities.join(linked, "id", "left_anti")


def cascade_counts(retired: DataFrame, events: DataFrame) -> DataFrame:
    """Per retired facility id, the stored events its removal removes."""
    counts = events.groupBy(F.col("facility_id").alias("id")).agg(F.count(F.lit(1)).alias("n_events_removed"))
    return retired.select("id").join(counts, "id", "left").select(
        "id", F.coalesce(F.col("n_events_removed"), F.lit(0)).cast("long").alias("n_events_removed")
    )


def without_retired(facilities: DataFrame, events: DataFrame, retired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facility and event tables with the retired facilities and exactly their events removed."""
    ids = retired.select("id")
    kept_facilities = facilities.join(ids, "id", "left_anti")
    kept_events = events.join(ids.select(F.col("id").alias("facility_id")), "facility_id", "left_anti")
    # the anti-join keeps events with a null facility_id, as a foreign key would
    return kept_facilities, kept_events.select(*events.columns)


# ------------------------------------------------------------------ constraints


def duplicate_keys(df: DataFrame, key, table_name: str, key_text: Column, exempt_nulls: bool = True) -> DataFrame:
    """Keys held by more than one row, as (table_name, key_text, n_rows)."""
    rows = df
    if exempt_nulls:
        rows = rows.where(reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in key]))
    return (
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text.alias("key_text"), "n_rows")
    )


def stored_key_check(readings: DataFrame, facilities: DataFrame, events: DataFrame) -> DataFrame:
    """Unique-key violations of the three stored tables; empty when they are consistent."""
    readings_key = F.concat_ws(
        "|", "cuerpo_de_agua", "estacion_poal", "parametro", F.date_format("fecha", "yyyy-MM-dd")
    )
    return (
        duplicate_keys(readings, PUBLISH_KEY, "stored_readings", readings_key)
        .unionByName(duplicate_keys(facilities, ("id",), "stored_facilities", F.col("id").cast("string"), False))
        .unionByName(duplicate_keys(events, ("id",), "stored_events", F.col("id").cast("string"), False))
    )
