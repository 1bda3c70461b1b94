"""Incremental jobs over the tables folder, run to completion (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.config import scratch_path
from aistrail.plans.positions import EAST_COAST
from aistrail.schema import TYPED_FIELDS
from aistrail.streaming import ingest, latest


def _arriving(tables_dir: str, name: str) -> str:
    """Where files of a table arrive: beside ``<name>.parquet``, or in it when the table is a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def ingest_incremental(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Take in every position file not yet taken in, and return the whole appended table."""
    out = output_dir or scratch_path(spark, "ingested_positions")
    ckpt = checkpoint_dir or f"{out}_checkpoint"
    stream = ingest.position_stream(spark, _arriving(tables_dir, "position_reports"))
    ingest.ingest_positions(stream, EAST_COAST, out, ckpt).awaitTermination()
    return spark.read.parquet(out).select("source_file", "line_no", *TYPED_FIELDS)


def ingest_archives_incremental(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                checkpoint_dir: str | None = None) -> DataFrame:
    """Extract every archive not yet taken in, and return all extracted lines so far."""
    out = output_dir or scratch_path(spark, "ingested_archives")
    ckpt = checkpoint_dir or f"{out}_checkpoint"
    stream = ingest.archive_stream(spark, _arriving(tables_dir, "archive_blobs"))
    ingest.ingest_archives(stream, out, ckpt).awaitTermination()
    return ingest.ingested_lines(spark, out).select("year_month", "path", "member", "line_no", "line")


def latest_positions(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     checkpoint_dir: str | None = None) -> DataFrame:
    """Take in every position file not yet taken in, and return each vessel's latest position so far."""
    out = output_dir or scratch_path(spark, "latest_positions")
    stream = ingest.position_stream(spark, _arriving(tables_dir, "position_reports"))
    latest.keep_latest(stream, out, checkpoint_dir or f"{out}_checkpoint").awaitTermination()
    return latest.read_latest(spark, out)


def archive_ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Archives taken in so far and their outcome; failed ones are listed with their error."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/report").select(
        "path", "modification_time", "kind", "status", "members", "error"
    ).where(F.col("status").isNotNull())
