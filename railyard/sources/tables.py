"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema.

    A missing path raises, so nothing is ever silently generated in its place.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(root, name))
    if fmt == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}", name)
    raise ValueError(f"unsupported format {fmt!r}")


# CSV options shared by the writer and the readers: a header row, empty fields
# for nulls, text quoted when needed and timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# Quoted empty fields ("") are read as this private-use character and turned
# back into empty strings, because unquoted empty fields already mean null.
_EMPTY_MARK = "\ue000"


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV folder written by ``write_table`` with table ``name``'s schema.

    Empty fields read as null and quoted empty fields as empty strings.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    fixed = {
        f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixed)


def read_departures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed departures CSV export into a typed departures table."""
    return read_csv(spark, path, "departures")


def read_platform_daily(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a written platform_daily rollup back with its declared schema."""
    if fmt == "csv":
        return read_csv(spark, path, "platform_daily")
    return spark.read.schema(SCHEMAS["platform_daily"]).parquet(path)


def read_delays(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read written delay records back with their declared schema."""
    if fmt == "csv":
        return read_csv(spark, path, "delays")
    return spark.read.schema(SCHEMAS["delays"]).parquet(path)
