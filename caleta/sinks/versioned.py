"""Atomic table versions on plain Parquet.

A table is a folder of numbered segments. Each segment is written by one
Spark job into its own new directory, and Spark's file committer writes the
``_SUCCESS`` marker only when the whole job has committed, so a segment without
the marker is invisible: a failed or stopped write never leaves a half-applied
table behind, and the previous version stays readable.

* a ``base`` segment replaces the table's content;
* an ``append`` segment adds rows to the latest base;
* a ``merge`` segment rewrites only the files that hold changed rows, names the
  files it stands for, and keeps a record of the changes.

The current content is the newest base plus every later segment, without the
files that a merge has rewritten. Nothing is ever overwritten in place, so a
plan may read the current version while it writes the next one. A single writer
per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caleta.session import materialize

_SEGMENT = re.compile(r"^(\d{6})-(base|append|merge)$")
# What names a data file within its table, wherever that lies: the folders of its partition and its own name.
_FILE_NAME = r"((?:[^/=]+=[^/]*/)*[^/]+)$"
# Where a stored row stands, and what becomes of it.
FILE, ROW, CHANGE = "_file", "_row", "change"
ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself and no longer needs."""
    fs, folder, _ = _fs(spark, path)
    fs.delete(folder, True)


def _data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Path of every Parquet file under ``path``, which may be a file itself, by its name."""
    fs, root, _ = _fs(spark, path)
    files, found = fs.listFiles(root, True), {}
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(".parquet"):
            found[re.search(_FILE_NAME, file.toUri().getRawPath())[1]] = file.toString()
    return found


class VersionedTable:
    """A folder of committed Parquet segments, optionally on top of an existing table as version zero."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path

    # ---------------------------------------------------------------- listing

    def _listing(self) -> list[tuple[int, str, str, bool]]:
        """Every segment directory as (number, kind, path, committed)."""
        fs, root, jvm = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _SEGMENT.match(status.getPath().getName())
            if not m or not status.isDirectory():
                continue
            marker = "rows/_SUCCESS" if m.group(2) == "merge" else "_SUCCESS"
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker))
            out.append((int(m.group(1)), m.group(2), status.getPath().toString(), committed))
        return sorted(out)

    def segments(self) -> list[tuple[int, str, str]]:
        """Committed segments as (number, kind, path), oldest first."""
        return [(n, kind, path) for n, kind, path, ok in self._listing() if ok]

    def _current(self) -> list[tuple[str, str]]:
        """Kind and path of the segments that make up the current content, version zero included."""
        segs = self.segments()
        bases = [i for i, (_, kind, _) in enumerate(segs) if kind == "base"]
        head = [("base", self.base_path)] if self.base_path and not bases else []
        return head + [(kind, path) for _, kind, path in segs[bases[-1] if bases else 0:]]

    def current_paths(self) -> list[str]:
        """Parquet folders, or single files of a folder that was rewritten in part, whose union is the current content."""
        return [path for _, paths in self._parts() for path in paths]

    def _parts(self, only: set[str] | None = None) -> list[tuple[str, list[str]]]:
        """Per segment, its folder and what of it is still current: the folder itself, or the files left.

        ``only`` restricts this to files of these names.
        """
        current = self._current()
        merges = [f"{path}/rewritten" for kind, path in current if kind == "merge"]
        gone = {row[0] for row in self.spark.read.parquet(*merges).collect()} if merges else set()  # names of files
        parts = []
        for kind, path in current:
            folder = f"{path}/rows" if kind == "merge" else path
            files = _data_files(self.spark, folder) if gone or only is not None else {}
            left = [file for name, file in files.items() if name not in gone and (only is None or name in only)]
            if len(left) == len(files):
                parts.append((folder, [folder]))
            elif left:
                parts.append((folder, left))
        return parts

    def version(self) -> int:
        segs = self.segments()
        return segs[-1][0] if segs else 0

    def exists(self) -> bool:
        return bool(self._current())

    def read(self, places: bool = False, only: set[str] | None = None) -> DataFrame:
        """The current content, or the ``only`` files named.

        With ``places``, also the file of every row and its number there (``_file``, ``_row``).
        """
        parts = self._parts(only)
        if not parts:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        frames = []
        for folder, paths in parts:
            reader = self.spark.read if paths == [folder] else self.spark.read.option("basePath", folder)
            frame = reader.parquet(*paths)
            if places:
                # All files of a folder lie equally deep; a pattern would search the whole path of every row.
                levels = next((name.count("/") for name in _data_files(self.spark, folder)), 0)
                name = F.substring_index("_metadata.file_path", "/", -levels - 1)
                frame = frame.select("*", name.alias(FILE), F.col("_metadata.row_index").alias(ROW))
            frames.append(frame)
        return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames)

    def changes(self) -> DataFrame | None:
        """The records of all merges, each with the ``version`` that it made; None if there was none."""
        frames = [self.spark.read.parquet(f"{path}/changes").withColumn("version", F.lit(number))
                  for number, kind, path in self.segments() if kind == "merge"]
        return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames) if frames else None

    # ---------------------------------------------------------------- writing

    def _next_path(self, kind: str) -> str:
        # numbers of abandoned (uncommitted) writes are never reused
        listing = self._listing()
        last = listing[-1][0] if listing else 0
        return f"{self.root}/{last + 1:06d}-{kind}"

    def replace(self, df: DataFrame, partition_by=None) -> str:
        """Commit ``df`` as the table's whole new content; returns the new segment's path."""
        path = self._next_path("base")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame) -> str:
        """Commit ``df`` as rows added to the current content; returns the new segment's path."""
        path = self._next_path("append")
        df.write.mode("errorifexists").parquet(path)
        return path

    def merge(self, changes: DataFrame, record: tuple[str, ...], order: tuple[str, ...], partition_by: tuple[str, ...] = (),
              hook: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str | None:
        """Commit changed rows, and write again only the files that held them; returns the new segment's path.

        ``changes`` has ``change`` (added, changed or removed), the new content of the row, and for stored rows their
        place as ``read(places=True)`` tells it. The columns ``record`` of it are kept as the record of this version.
        The rows are written in ranges of ``order``, so that changes of near keys touch few files next time.
        Without any change no version is made. ``hook`` may replace the rows about to be written.
        """
        changes = materialize(changes)
        if changes.isEmpty():
            return None
        path = self._next_path("merge")
        changes.select(CHANGE, *record).write.parquet(f"{path}/changes")
        old = changes.where(F.col(FILE).isNotNull()).select(FILE, ROW)
        names = old.select(FILE).distinct()
        names.write.parquet(f"{path}/rewritten")
        rows = changes.where(F.col(CHANGE) != REMOVED)
        touched = {row[0] for row in names.collect()}  # names of files
        if touched:
            stored = self.read(places=True, only=touched)
            columns = [c for c in stored.columns if c not in (FILE, ROW)]
            rows = stored.join(old, [FILE, ROW], "left_anti").select(*columns).unionByName(rows.select(*columns))
        else:
            rows = rows.select(*self.read().columns)
        rows = hook(rows).repartitionByRange(*order).sortWithinPartitions(*order)
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(f"{path}/rows")
        return path
