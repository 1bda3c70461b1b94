"""Gapless numbers for rows in order, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aistrail.operators.joins import join_small
from aistrail.sources.tables import stored


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column has that name; like Spark, this ignores case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def number_rows(rows: DataFrame, order: Sequence[str], name: str, groups: Sequence[str] = (),
                total: str | None = None, first: int = 0) -> DataFrame:
    """The rows with ``name``: ``first`` and on without gaps, by ``order`` within each group.

    Rows are sorted across tasks by range and written once.  Each task's rows of a group are then counted, and the
    counts of the tasks before it are added to a row's place in its task; so a group of any size stays spread out.
    ``total`` names a column for the size of the group.  Group columns must not be null; nulls in ``order`` come
    first, and rows equal in all of ``order`` are numbered in any order.
    """
    keys, part, place = [*groups, *order], unused_name(rows, "part"), unused_name(rows, "place")
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = in_order.select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(place))
    placed = stored(placed, "numbered-rows")

    size, start, before = (unused_name(rows, wanted) for wanted in ("rows", "start", "before"))
    parts = placed.groupBy(*groups, part).agg(F.count(F.lit(1)).alias(size), F.min(place).alias(start))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn(before, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    if total:
        parts = parts.withColumn(total, F.sum(size).over(group))
    numbered = join_small(placed, parts.drop(size), [*groups, part])
    number = F.col(before) + F.col(place) - F.col(start) + first
    return numbered.select(*rows.columns, number.alias(name), *([total] if total else []))
