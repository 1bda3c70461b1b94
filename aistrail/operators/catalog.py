"""The archive catalogue: names, months, holdings and download plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.functions.names import (
    archive_month,
    archive_scheme,
    archive_year,
    is_archive_name,
)
from aistrail.functions.parse import parent_folder


def classify_archives(files: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``scheme``, ``year``, ``month`` and ``year_month`` derived from each name.

    All four are null when the name matches no scheme.
    """
    name = F.col(name_col)
    return files.select(
        "*",
        archive_scheme(name).alias("scheme"),
        archive_year(name).alias("year"),
        archive_month(name).alias("month"),
    ).withColumn("year_month", F.concat("year", "month"))


def organize_plan(files: DataFrame) -> DataFrame:
    """For each candidate archive (.zip or .zst): its month folder and target path.

    ``target`` is ``<folder of path>/<year_month>/<name>``; both are null when
    the name matches no scheme.
    """
    cands = classify_archives(files.where(is_archive_name(F.col("name"))))
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    return cands.select(
        "path", "name", "year_month",
        F.when(F.col("year_month").isNotNull(),
               F.concat_ws("/", folder, F.col("year_month"), F.col("name"))).alias("target"),
    )


def month_grid(start_year: int, end_year: int, start_month: int, end_month: int) -> list[str]:
    """``yyyymm`` values of the same month span in every year; empty when start > end month."""
    if start_month > end_month:
        return []
    return [f"{y:04d}{m:02d}" for y in range(start_year, end_year + 1)
            for m in range(start_month, end_month + 1)]


def month_grid_frame(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """The grid as a one-column DataFrame (at most 12 rows per year)."""
    return spark.createDataFrame([(m,) for m in months], "year_month string")


def select_month_range(df: DataFrame, start: str | None, end: str | None,
                       month_col: str = "year_month") -> DataFrame:
    """Keep six-digit months in one inclusive text range; a null end is open."""
    for v in (start, end):
        if v is not None and not (len(v) == 6 and v.isdigit()):
            raise ValueError(f"month bounds must be six digits, got {v!r}")
    m = F.col(month_col)
    cond = m.rlike(r"^[0-9]{6}$")
    if start is not None:
        cond = cond & (m >= F.lit(start))
    if end is not None:
        cond = cond & (m <= F.lit(end))
    return df.where(cond)


def folder_months(blobs: DataFrame) -> DataFrame:
    """``path`` and ``year_month``: the folder before each file's name."""
    return blobs.select("path", parent_folder(F.col("path")).alias("year_month"))


def held_partial_downloads(files: DataFrame) -> DataFrame:
    """Empty archive files (size 0), and whether the same name is held non-empty elsewhere."""
    archives = files.where(is_archive_name(F.col("name"), (".zip", ".csv.zst")))
    held = files.where(F.col("size") > 0).select("name").distinct().withColumn("held_elsewhere", F.lit(True))
    empty = archives.where(F.col("size") == 0).select("path", "name")
    return empty.join(held, "name", "left").select(
        "path", "name", F.coalesce("held_elsewhere", F.lit(False)).alias("held_elsewhere")
    )


def pending_downloads(links: DataFrame, files: DataFrame, start_year: int, end_year: int,
                      skip_existing: bool = True) -> DataFrame:
    """Archives listed on the index pages of a year range and not yet held non-empty.

    ``links`` has ``url, year, position, link``.  Target file names are
    ``<year>_<link basename>``; a repeated target is fetched once, from its
    first link.
    """
    in_range = links.where(F.col("year").between(start_year, end_year))
    base = F.regexp_extract(F.col("url"), r"^(.*/)[^/]*$", 1)
    targets = in_range.select(
        "year",
        F.concat(F.col("year").cast("string"), F.lit("_"), F.substring_index(F.col("link"), "/", -1)).alias("target"),
        "link",
        F.concat(base, F.col("link")).alias("url"),
        "position",
    )
    first = targets.groupBy("year", "target").agg(
        F.min(F.struct("position", "link", "url")).alias("f")
    ).select("year", "target", "f.link", "f.url")
    if not skip_existing:
        return first
    held = files.where(F.col("size") > 0).select(F.col("name").alias("target")).distinct()
    return first.join(held, "target", "left_anti").select("year", "target", "link", "url")
