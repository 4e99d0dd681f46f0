"""Raw lab lines from a folder of ZIP archives, each holding a semicolon-separated Latin-1 CSV.

An archive is not splittable, so each archive is one task: its first member
whose name ends in ``.csv`` (any case) is streamed and parsed on the
executor, line by line, without unpacking to disk. Archives scale out with
their number; a single huge archive should be unpacked to storage once and
read with ``caleta.sources.delimited`` instead. Line numbers are global:
archives in name order, lines in file order.
"""

from __future__ import annotations

import csv
import io
import sys
import warnings
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.config import RAW_FILE_HEADERS, RAW_READING_COLUMNS, REQUIRED_READING_COLUMNS
from caleta.operators.joins import checked_broadcast
from caleta.session import store_rows
from caleta.sources.raw_readings import scan_raw_readings

# Archive parsing runs inside Python workers; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 8192


class NoCsvMemberError(RuntimeError):
    """An archive holds no CSV member."""


def csv_members(names) -> list[str]:
    """Member names ending in ``.csv`` (any case), in archive order."""
    return [n for n in names if n.lower().endswith(".csv")]


def _rows_of_archives(columns, encoding, sep):
    """Per archive: one manifest row (``member_row`` -1, the CSV member names), then its data lines."""
    names = ["path", "member_row", "csv_members"] + list(columns)

    def emit(path, rows, members=None):
        arrays = [
            pa.array([path] * len(rows), pa.string()),
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([members] * len(rows), pa.list_(pa.string())),
        ]
        for i in range(len(columns)):
            arrays.append(pa.array([r[1][i] for r in rows], pa.string()))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = csv_members(zf.namelist())
                    if not members:
                        raise NoCsvMemberError(f"{path}: no CSV member")
                    yield emit(path, [(-1, [None] * len(columns))], members)
                    with zf.open(members[0]) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding=encoding, newline=""), delimiter=sep)
                        header = next(reader, None) or []
                        header = [RAW_FILE_HEADERS.get(h.strip(), h.strip()) for h in header]
                        missing = [c for c in REQUIRED_READING_COLUMNS if c not in header]
                        if missing:
                            raise ValueError(f"{path}: required columns are missing: {missing}")
                        index = {h: i for i, h in enumerate(header)}
                        picks = [index.get(c) for c in columns]
                        pending = []
                        for n, fields in enumerate(reader):
                            if len(fields) > len(header):
                                raise ValueError(f"{path}: line {n + 2} has {len(fields)} fields for {len(header)} columns")
                            values = [fields[i] if i is not None and i < len(fields) else None for i in picks]
                            pending.append((n, values))
                            if len(pending) >= _BATCH_ROWS:
                                yield emit(path, pending)
                                pending = []
                        if pending:
                            yield emit(path, pending)

    return run


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP archives of ``folder`` with their bytes (one row per archive)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path", "content")


def warn_on_several_members(manifest: DataFrame) -> None:
    """Warn, naming the archive, when an archive holds several CSV members (the first one is read).

    Only member names reach the driver: one short row per archive.
    """
    for row in manifest.where(F.size("csv_members") > 1).select("path", "csv_members").collect():
        warnings.warn(
            f"{row['path']}: several CSV members {row['csv_members']}, reading {row['csv_members'][0]}",
            RuntimeWarning,
            stacklevel=3,
        )


def scan_zip_csv(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """Raw lab lines of every archive in ``folder``, scanned, with global ``line_no`` in file order."""
    archives = list_archives(spark, folder)
    columns = list(RAW_READING_COLUMNS)
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("member_row", T.LongType()),
            T.StructField("csv_members", T.ArrayType(T.StringType())),
        ]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    # Each archive is read once; an archive without a CSV member fails the job
    # there. The parsed rows are stored because the warnings, the line
    # counts and the numbering below all read them.
    parsed = store_rows(archives.mapInArrow(_rows_of_archives(columns, encoding, sep), schema))
    warn_on_several_members(parsed.where(F.col("member_row") < 0))
    rows = parsed.where(F.col("member_row") >= 0)
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    # one row per archive: the running line count is a window over a small table
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets, _ = checked_broadcast(offsets.select("path", "_offset"))
    numbered = rows.join(offsets, "path").select(
        (F.col("_offset") + F.col("member_row") + 1).alias("line_no"), *columns
    )
    return scan_raw_readings(numbered)
