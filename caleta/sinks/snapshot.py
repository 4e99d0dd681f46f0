"""The compliance run's snapshot: every pulled facility detail as JSON lines, plus a manifest.

Written before any table so a run can be inspected or replayed; reading it
back needs nothing but the snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caleta.operators.compliance import SECTION_VALUE_TYPE

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("detail_url", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("sections", T.MapType(T.StringType(), SECTION_VALUE_TYPE)),
        T.StructField("plain_language", T.ArrayType(T.StringType())),
        T.StructField("razon_social", T.StringType()),
        T.StructField("comuna", T.StringType()),
    ]
)

# Timestamps keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("comunas", T.ArrayType(T.StringType())),
        T.StructField("facilities_targeted", T.ArrayType(T.StringType())),
        T.StructField("excludes", T.StringType()),
    ]
)


def write_snapshot(facilities: DataFrame, manifest: dict, folder: str) -> str:
    """Write the facility records (nulls kept, non-ASCII as is) and a one-row manifest under ``folder``."""
    spark = facilities.sparkSession
    facilities.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]).write.mode("errorifexists").option(
        "ignoreNullFields", False
    ).option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/facilities")
    row = tuple(manifest[f.name] for f in MANIFEST_SCHEMA.fields)
    spark.createDataFrame([row], MANIFEST_SCHEMA).write.mode("errorifexists").option(
        "ignoreNullFields", False
    ).option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/manifest")
    return folder


def read_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The snapshot's facility records and manifest, read with their fixed schemas."""
    facilities = spark.read.schema(SNAPSHOT_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/facilities")
    manifest = spark.read.schema(MANIFEST_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/manifest")
    return facilities, manifest
