"""Removing repeated rows and repeated text lines.

Repeats are found with a hash aggregate keyed on the compared values.  Spark
combines map-side first, so even a group of copies holding a large share of
all rows shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aistrail.functions.parse import strip_ws


def dedupe_rows(
    df: DataFrame,
    scope: Sequence[str],
    fields: Sequence[str],
    order: str = "line_no",
) -> DataFrame:
    """Per ``scope`` and equal ``fields`` (nulls equal nulls), the row with the smallest ``order``.

    The compared fields are the group keys, so the result already holds the
    whole surviving row (``scope..., fields..., order``) and needs no join back.
    """
    return df.groupBy(*scope, *fields).agg(F.min(order).alias(order))


def first_of_repeats(df: DataFrame, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per group of equal ``fields`` across the whole table: the first row by ``order``
    and ``dup_count``, the group's size."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("first")
    grouped = df.groupBy(*fields).agg(first, F.count(F.lit(1)).alias("dup_count"))
    return grouped.select(*[F.col(f"first.{c}").alias(c) for c in order], "dup_count")


def dedupe_lines(
    lines: DataFrame,
    path_col: str = "file_path",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Keep the header (line 1) and the first occurrence of each later line per file.

    Lines compare by their text with outer Unicode white space removed; lines
    that are empty after stripping are dropped; the survivor keeps its
    original text.  A repeated header in the body is compared like data.
    """
    body = lines.where(F.col(line_no_col) > 1).withColumn("_key", strip_ws(F.col(line_col)))
    first = (
        body.where(F.col("_key") != "")
        .groupBy(path_col, "_key")
        .agg(F.min(F.struct(F.col(line_no_col), F.col(line_col))).alias("_first"))
        .select(path_col, F.col(f"_first.{line_no_col}").alias(line_no_col),
                F.col(f"_first.{line_col}").alias(line_col))
    )
    header = lines.where(F.col(line_no_col) == 1).select(path_col, line_no_col, line_col)
    return header.unionByName(first)


def dedupe_report(
    lines: DataFrame,
    path_col: str = "file_path",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Lines read, written and removed per file, plus a total row with a null path.

    ``rows_read`` counts every line after the header, blank ones included;
    ``rows_written`` counts the survivors of ``dedupe_lines`` after the header.
    """
    body = lines.where(F.col(line_no_col) > 1).select(path_col, strip_ws(F.col(line_col)).alias("_key"))
    written = (
        body.where(F.col("_key") != "").groupBy(path_col, "_key").agg(F.lit(1).alias("_one"))
        .groupBy(path_col).agg(F.count(F.lit(1)).alias("rows_written"))
    )
    read = lines.groupBy(path_col).agg(F.count_if(F.col(line_no_col) > 1).alias("rows_read"))
    per_file = read.join(written, path_col, "left").select(
        path_col, "rows_read", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")
    )
    totals = per_file.rollup(path_col).agg(
        F.sum("rows_read").cast("long").alias("rows_read"),
        F.sum("rows_written").cast("long").alias("rows_written"),
    )
    return totals.withColumn("duplicates_removed", F.col("rows_read") - F.col("rows_written"))
