"""Taking in new files once each, across stops and restarts.

Both jobs read a folder as a file stream.  Spark's file source records the
files of every micro-batch in the checkpoint, so a restarted job resumes
where it stopped and a run with no new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aistrail.config import path_exists, remove_scratch, scratch_path
from aistrail.functions.parse import parent_folder
from aistrail.operators.bbox import BBox, filter_bbox
from aistrail.operators.joins import join_small
from aistrail.operators.positions import normalize_positions
from aistrail.schema import RAW_REPORT_FIELDS
from aistrail.sources import archives as arc

RAW_POSITION_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_REPORT_FIELDS]
)
BLOB_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
LEDGER_SCHEMA = "path string, modification_time timestamp, batch long"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def position_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Raw position rows of Parquet files arriving in ``folder`` or its subfolders."""
    reader = (
        spark.readStream.schema(RAW_POSITION_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ingest_positions(stream: DataFrame, box: BBox, output_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Type and box-filter a raw position stream, appending to a Parquet table.

    The Parquet sink and the checkpoint together give exactly-once output:
    each source row appears once however often the job stops and restarts.
    Returns the started query.
    """
    typed = filter_bbox(normalize_positions(stream), box)
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def archive_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   files_per_batch: int | None = None, binary_files: bool = False) -> DataFrame:
    """Archives arriving in ``folder``: ``path, modification_time, length, content``.

    With ``binary_files`` the folder holds the archives themselves (Spark's
    ``binaryFile`` source); otherwise Parquet files of such rows.  Spark's file
    streams take each file path once, so a changed archive is seen only when it
    arrives as a new row, not when its file is overwritten.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if binary_files:
        files = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
        return files.option("pathGlobFilter", glob).load(folder).withColumnRenamed("modificationTime", "modification_time")
    return (
        reader.schema(BLOB_SCHEMA).option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").parquet(folder)
    )


def ingest_archives(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Extract each newly arrived archive once: lines to ``lines``, outcomes to ``report``.

    Only archives in six-digit month folders are taken.  The report doubles as the ledger of what was taken in: an
    archive whose (path, modification_time) is already recorded is skipped, so a corrupt archive is not retried unless
    it changes.  A changed archive is taken in again, and ``ingested_lines`` then leaves out its old lines.  Each
    micro-batch writes into folders named after its batch id, so a replayed batch overwrites its own output.
    """
    out = output_dir.rstrip("/")
    lines_root, report_root = f"{out}/lines", f"{out}/report"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        archives = batch.where(
            parent_folder(F.col("path")).rlike(r"^[0-9]{6}$")
            & (F.col("path").endswith(".zip") | F.col("path").endswith(".csv.zst"))
        )
        # the ledger is joined with the archives' keys alone, so their contents are never shuffled for it
        new = archives.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
        if path_exists(spark, report_root):
            taken = spark.read.schema(LEDGER_SCHEMA).parquet(report_root)
            taken = taken.where(F.col("batch") != batch_id)  # a replayed batch redoes its own archives
            new = new.join(taken, ["path", "modification_time"], "left_anti")
        new = new.checkpoint()
        contents = join_small(archives, new, ["path", "modification_time"], "left_semi")
        # decode each archive once; lines first, then the report, so an
        # archive is recorded as taken in only after its lines are written
        staged = scratch_path(spark, "ingested")
        arc.archive_records(contents).write.parquet(staged)
        records = spark.read.parquet(staged)
        records.where(F.col("line_no").isNotNull()).select(
            parent_folder(F.col("path")).alias("year_month"), "path", "member", "line_no", "line"
        ).write.mode("overwrite").parquet(f"{lines_root}/batch={batch_id}")
        status = records.where(F.col("status").isNotNull()).select("path", "kind", "status", "members", "error")
        status.join(new, "path").write.mode("overwrite").parquet(f"{report_root}/batch={batch_id}")
        remove_scratch(spark, staged)

    writer = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines taken in so far, of each archive's newest version only."""
    out = output_dir.rstrip("/")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/report")
    newest = ledger.groupBy("path").agg(F.max_by("batch", F.struct("modification_time", "batch")).alias("batch"))
    lines = spark.read.parquet(f"{out}/lines")
    return join_small(lines, newest, ["path", "batch"], "left_semi").drop("batch")
