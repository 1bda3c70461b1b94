"""The box filter over CSV text files, with its per-file counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aistrail.functions.csvtext import field_by_name
from aistrail.functions.parse import month_folder, parse_double
from aistrail.operators.bbox import BBox
from aistrail.operators.csvlines import body_with_header


def classify_box_rows(lines: DataFrame, box: BBox, lon_name: str = "LON", lat_name: str = "LAT",
                      keys: Sequence[str] = ("file_path",)) -> DataFrame:
    """Body rows the filter reads, each marked ``kept`` or ``skipped``; ``keys`` identify a file.

    Rows read are non-empty lines after the header that are not longer than
    the header.  A row is kept when both coordinates are numbers inside the
    box; skipped when either is not a usable number (every row of a file
    whose header lacks either column).  Rows outside the box are neither.
    """
    b = body_with_header(lines, keys=keys).where(F.size("fields") <= F.col("header_count"))
    lon = parse_double(field_by_name(F.col("fields"), F.col("header_names"), lon_name))
    lat = parse_double(field_by_name(F.col("fields"), F.col("header_names"), lat_name))
    return b.select(
        *keys, "line_no", "line",
        (lon.isNotNull() & lat.isNotNull() & box.contains(lon, lat)).alias("kept"),
        (lon.isNull() | lat.isNull()).alias("skipped"),
    )


def lines_in_months(lines: DataFrame, months: list[str]) -> DataFrame:
    """Lines of files whose six-digit folder is one of ``months``, with ``year_month``."""
    return lines.withColumn("year_month", month_folder(F.col("file_path"))).where(
        F.col("year_month").isin(months)
    )


def filter_box_lines(lines: DataFrame, box: BBox, months: list[str]) -> DataFrame:
    """Kept lines, unchanged, of files in the grid months."""
    in_grid = lines_in_months(lines, months)
    marked = classify_box_rows(in_grid, box)
    return marked.where("kept").select(
        month_folder(F.col("file_path")).alias("year_month"), "file_path", "line_no", "line"
    )


def filter_report(lines: DataFrame, box: BBox, months: list[str]) -> DataFrame:
    """Rows processed, kept and skipped per file, per month and in total.

    The grid months are the filter's months; ``filter_box_lines`` keeps the
    same rows this report counts as kept.

    Files with no rows appear with zeros; month rows have a null file_path,
    the total row a null year_month too.
    """
    in_grid = lines_in_months(lines, months)
    marked = classify_box_rows(in_grid, box)
    per_file = marked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if("kept").alias("rows_kept"),
        F.count_if("skipped").alias("rows_skipped"),
    )
    files = in_grid.where(F.col("line_no") == 1).select("year_month", "file_path")
    full = files.join(per_file, "file_path", "left").select(
        "year_month", "file_path",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_processed", "rows_kept", "rows_skipped")],
    )
    return full.rollup("year_month", "file_path").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_processed", "rows_kept", "rows_skipped")]
    )
