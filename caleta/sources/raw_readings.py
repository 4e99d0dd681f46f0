"""Scan of the raw lab lines.

Every text column is read as text; pandas-style null tokens become null;
``line_no`` carries file order, so "first" and "last" always mean line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.config import NULL_TOKENS, RAW_READING_COLUMNS, REQUIRED_READING_COLUMNS
from caleta.functions.parsing import null_if_token
from caleta.sources.tables import read_table, spread_narrow_scan


class MissingColumnError(ValueError):
    """A required raw column is absent; the job stops before writing anything."""


def check_required_columns(df: DataFrame, required=REQUIRED_READING_COLUMNS) -> None:
    """Fail, naming the column, when ``df`` lacks a required raw column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"raw readings lack required column(s): {', '.join(missing)}")


def scan_raw_readings(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Null tokens to null in every text column, after checking the required columns.

    Columns keep their names, order and types; repeated lines stay separate rows.
    """
    check_required_columns(raw)
    out = []
    for field in raw.schema.fields:
        if isinstance(field.dataType, T.StringType):
            out.append(null_if_token(F.col(field.name), tokens).alias(field.name))
        else:
            out.append(F.col(field.name))
    return raw.select(*out)


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw lab lines of ``folder``, scanned, spread over at least the cluster's cores."""
    return scan_raw_readings(spread_narrow_scan(read_table(spark, folder, "raw_readings")))


def raw_text_schema(with_line_no: bool = True) -> T.StructType:
    """All-text schema of the raw lab lines, optionally led by ``line_no``."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_READING_COLUMNS]
    if with_line_no:
        fields.insert(0, T.StructField("line_no", T.LongType(), False))
    return T.StructType(fields)
