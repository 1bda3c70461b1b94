"""Text files on storage as numbered lines: ``file_path, line_no, line``.

This is the entry point for CSV files as they arrive (plain, or compressed
with a codec Spark reads natively such as Zstandard or gzip).  The result
has the shape every CSV operator in ``aistrail.operators.csvlines`` takes.

Spark's text scan has no row index, so line numbers are rebuilt from the
scan itself: inside one file split rows arrive in order and
``monotonically_increasing_id`` is consecutive, so a row's rank in its split
is its id minus the split's smallest id; a window over the per-split counts
(one row per split, far fewer than lines) gives each split's offset in its
file.  Large files stay split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aistrail.config import path_exists
from aistrail.operators.joins import join_small
from aistrail.sources.archives import archive_records
from aistrail.sources.tables import stored


def read_lines(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None,
               recursive: bool = False) -> DataFrame:
    """Every line of the text files under ``paths`` with its 1-based number in its file.

    Lines end at \\n, \\r\\n or \\r; blank lines are kept.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(paths if isinstance(paths, str) else list(paths))
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = scanned.groupBy("file_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = join_small(scanned, offsets, ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The lines of all files that can be read, and ``file_path`` and ``error`` of those that cannot.

    A missing file or a damaged Zstandard file (``.csv.zst``) is an error of its own and gives no lines; the others are
    read all the same.
    """
    found = [path for path in paths if path_exists(spark, path)]
    errors = [(path, "file not found") for path in paths if path not in found]
    packed = [path for path in found if path.endswith(".csv.zst")]
    plain = [path for path in found if path not in packed]
    unreadable = spark.createDataFrame(errors, "file_path string, error string")
    lines = spark.createDataFrame([], "file_path string, line_no long, line string")
    if plain:
        lines = lines.union(read_lines(spark, plain))
    if packed:
        records = archive_records(spark.read.format("binaryFile").load(packed)).withColumnRenamed("path", "file_path")
        records = stored(records, "unpacked-files")
        lines = lines.union(records.where("line_no IS NOT NULL").select("file_path", "line_no", "line"))
        unreadable = unreadable.union(records.where("status = 'failed'").select("file_path", "error"))
    return lines, unreadable
