"""Files that hold more, or less, than their header says are refused, and texts come back as they were written."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from pathlib import Path

import pytest

from caleta.config import RAW_FILE_HEADERS, REQUIRED_READING_COLUMNS
from caleta.sources.html_pages import parse_detail_html
from caleta.sources.zip_csv import scan_zip_csv

HEADERS = [next((raw for raw, ours in RAW_FILE_HEADERS.items() if ours == c), c) for c in REQUIRED_READING_COLUMNS]


def lines(*rows: list[str]) -> str:
    return "".join(";".join(row) + "\n" for row in rows)


def archive(folder: Path, text: str) -> str:
    folder.mkdir()
    with zipfile.ZipFile(folder / "part.zip", "w") as file:
        file.writestr("part.csv", text.encode("ISO-8859-1"))
    return str(folder)


def written(path: Path, rows: list[list[str]], sep: str = ";", encoding: str = "ISO-8859-1") -> str:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=sep).writerows(rows)
    return str(path)


def test_archive_without_a_required_column_fails(spark, tmp_path):
    text = lines(HEADERS[:-1], ["x"] * (len(HEADERS) - 1))
    with pytest.raises(Exception, match="required columns are missing"):
        scan_zip_csv(spark, archive(tmp_path / "narrow", text)).collect()


def test_json_keeps_microseconds(spark, scratch):
    from caleta.sinks.snapshot import TIMESTAMP_FORMAT

    moment = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    frame = spark.createDataFrame([(moment,)], "at timestamp")
    frame.write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{scratch}/moment")
    back = spark.read.schema("at timestamp").option("timestampFormat", TIMESTAMP_FORMAT).json(f"{scratch}/moment")
    assert back.exceptAll(frame).count() == 0


def test_ampersand_stays_as_written():
    page = ('<h1>R&D abierto</h1><div id="titular"><div id="sanciones"><table><tr><th>A&B</th></tr>'
            "<tr><td>R&D abierto &amp; m&aacute;s</td></tr></table></div></div>")
    record = parse_detail_html(page, ["titular", "sanciones"])
    assert "R&D abierto" in str(record) and "R&D;" not in str(record)
    assert str(record).count("R&D abierto &amp; m&aacute;s") == 2  # the outer section has the table too
