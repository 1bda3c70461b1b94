"""CSV output per input file, in parts that several tasks write and that each start with the header.

A file's folder is named by its whole path, so equal names in different folders stay apart.  Reading the folder, or any
part of it, with ``header=True`` gives the rows back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_LINES = 1_000_000
MOST_NAME_CHARS = 120


def output_name(path: Column) -> Column:
    """A folder name for a file: its whole path, or a digest and the path's end where that would be too long."""
    short = F.concat(F.substring(F.sha2(path, 256), 1, 32), F.lit("-"), F.right(path, F.lit(MOST_NAME_CHARS // 2)))
    return F.when(F.octet_length(path) <= MOST_NAME_CHARS, path).otherwise(short)


def write_headed_lines(body: DataFrame, headers: DataFrame, root: str, part_lines: int = PART_LINES) -> None:
    """Write text lines as ``<root>/file=<path>/part=<n>/``, replacing all of ``root``.

    ``body`` has ``file_path``, ``line_no`` and ``line``; ``headers`` has the first line of each file that must have an
    output, if only a header.  Parts cover ranges of line numbers, so a large file is sorted and written by many tasks.
    """
    part = F.floor((F.col("line_no") - 2) / part_lines)
    body = body.select("file_path", part.alias("part"), "line_no", "line")
    parts = body.select("file_path", "part").union(headers.select("file_path", F.lit(0).cast("long"))).distinct()
    tops = parts.join(headers.select("file_path", "line"), "file_path").select("file_path", "part", F.lit(1).cast("long").alias("line_no"), "line")
    rows = body.union(tops).withColumn("file", output_name(F.col("file_path")))
    (
        rows.repartitionByRange("file", "part").sortWithinPartitions("file", "part", "line_no")
        .select("file", "part", "line").write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("file", "part").text(root)
    )


def write_headed_months(body: DataFrame, headers: DataFrame, root: str, months: Iterable[str],
                        part_lines: int = PART_LINES) -> None:
    """``write_headed_lines`` for each month into ``<root>/year_month=<month>``; both inputs have ``year_month``.

    Every given month is replaced as a whole, so output of files that no longer keep anything goes without a list of
    files.  Other months stay.
    """
    for month in months:
        in_month = F.col("year_month") == month
        write_headed_lines(body.where(in_month), headers.where(in_month), f"{root}/year_month={month}", part_lines)
