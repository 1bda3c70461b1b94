"""Typing raw position reports, and quarantining the rows typing drops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aistrail.functions.parse import (
    is_integer_text,
    month_folder,
    parse_double,
    parse_mmsi,
    parse_report_time,
)
from aistrail.schema import ATTRIBUTE_FIELDS, MOTION_FIELDS, RAW_REPORT_FIELDS


def typed_report_columns(source: Mapping[str, Column] | None = None) -> list[Column]:
    """Expressions that type the 17 report fields.

    ``source`` maps each raw field name (``mmsi``, ``base_date_time``, ...) to
    the Column holding its text; by default the column of the same name.
    """
    src = {name: F.col(name) for name in RAW_REPORT_FIELDS}
    if source:
        src.update(source)
    return [
        parse_mmsi(src["mmsi"]).alias("mmsi"),
        parse_report_time(src["base_date_time"]).alias("ts"),
        *[parse_double(src[c]).alias(c) for c in MOTION_FIELDS],
        *[src[c].cast("string").alias(c) for c in ATTRIBUTE_FIELDS],
    ]


def normalize_positions(
    raw: DataFrame,
    passthrough: Sequence[str] = ("source_file", "line_no"),
    source: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Type raw report text into the position schema.

    Rows whose vessel id is not an integer or whose time does not parse are
    dropped.  Coordinates and motion fields become doubles (null when not a
    number, NaN included); the ten attribute fields are copied unchanged.
    Columns named in ``passthrough`` are kept in front.
    """
    typed = raw.select(*[F.col(c) for c in passthrough], *typed_report_columns(source))
    return typed.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())


def with_year_month(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``year_month``: the six-digit folder holding each row's file."""
    return df.withColumn("year_month", month_folder(F.col(path_col)))


def invalid_mmsi_rows(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Rows whose vessel id is null or not an integer, with the id text unchanged."""
    return raw.where(~is_integer_text(F.col("mmsi"))).select(*keep, "mmsi")


def parse_timestamps(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Every row with its parsed time ``ts`` and ``ok`` (false when it did not parse)."""
    ts = parse_report_time(F.col("base_date_time"))
    return raw.select(*keep, "base_date_time", ts.alias("ts")).withColumn(
        "ok", F.col("ts").isNotNull()
    )


def bad_timestamp_rows(raw: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Rows whose report time is null or does not parse, time text unchanged."""
    return raw.where(parse_report_time(F.col("base_date_time")).isNull()).select(
        *keep, "base_date_time"
    )


def clean_coordinates(
    raw: DataFrame,
    lon_col: str = "lon",
    lat_col: str = "lat",
    keep: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Parse two coordinate columns and keep rows where both are numbers.

    No range check and no other column is required.
    """
    parsed = raw.select(
        *keep,
        parse_double(F.col(lat_col)).alias(lat_col),
        parse_double(F.col(lon_col)).alias(lon_col),
    )
    return parsed.where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull())


def finite_coordinates(df: DataFrame, lon_col: str = "lon", lat_col: str = "lat") -> DataFrame:
    """Keep rows whose longitude and latitude are finite numbers."""
    def finite(c: str) -> Column:
        # NaN sorts above infinity in Spark, so one comparison excludes null, NaN and both infinities
        return F.abs(F.col(c)) <= F.lit(1.7976931348623157e308)

    return df.where(finite(lon_col) & finite(lat_col))
