"""File sources on small files the test writes: archives, two dialects, failures, accents and file order.

All rows are made up for the test.
"""

from __future__ import annotations

import os
import warnings
import zipfile
from pathlib import Path

import pytest

from caleta.config import RAW_READING_COLUMNS
from caleta.sources.zip_csv import scan_zip_csv


def _line(i: int) -> list[str]:
    values = {c: "" for c in RAW_READING_COLUMNS}
    values.update(
        body="QUINTERO" if i % 2 else "CONCÓN",
        matrix="AGUA",
        station=f"{i:03d}-A-Qu",
        place_name="Caleta Ñandú; sur" if i % 3 == 0 else 'Punta "Norte"',
        parameter="Temperatura",
        date_raw="5-3-2020",
        value_raw=f"{i},5",
        unit="°C" if i % 2 else "µg/L",
        lat_raw="-32,75",
        lon_raw="-71,49",
        year="2020",
        semester="1",
        lab="NA" if i == 4 else "Lab A",
        criterion="NADA",
    )
    return [values[c] for c in RAW_READING_COLUMNS]


def _csv(rows, sep: str) -> str:
    import csv
    import io

    buf = io.StringIO()
    w = csv.writer(buf, delimiter=sep, lineterminator="\n")
    w.writerow(RAW_READING_COLUMNS)
    w.writerows(rows)
    return buf.getvalue()


def test_zip_archives_in_order(spark, scratch):
    lines = [_line(i) for i in range(1, 11)]
    with zipfile.ZipFile(os.path.join(scratch, "b.zip"), "w") as zf:
        zf.writestr("notas.txt", "x")
        zf.writestr("parte2.CSV", _csv(lines[6:], ";").encode("ISO-8859-1"))
        zf.writestr("vieja.csv", _csv(lines[:1], ";").encode("ISO-8859-1"))
    with zipfile.ZipFile(os.path.join(scratch, "a.zip"), "w") as zf:
        zf.writestr("parte1.csv", _csv(lines[:6], ";").encode("ISO-8859-1"))
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        rows = scan_zip_csv(spark, scratch).orderBy("line_no").collect()
    assert any("b.zip" in str(w.message) and "several CSV members" in str(w.message) for w in caught)
    assert [r["line_no"] for r in rows] == list(range(1, 11))
    assert [r["station"] for r in rows] == [f"{i:03d}-A-Qu" for i in range(1, 11)]
    assert rows[2]["place_name"] == "Caleta Ñandú; sur" and rows[0]["unit"] == "°C" and rows[1]["unit"] == "µg/L"
    assert rows[3]["lab"] is None and rows[0]["region"] is None


def test_archive_without_csv_fails(spark, scratch):
    with zipfile.ZipFile(os.path.join(scratch, "c.zip"), "w") as zf:
        zf.writestr("solo.txt", "x")
    with pytest.raises(Exception, match="no CSV member"):
        scan_zip_csv(spark, scratch).count()
