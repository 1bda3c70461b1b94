"""A table of every vessel's latest position, kept up to date while files arrive in any order.

The stream's state holds one row per vessel, and its checkpoint makes each source row count once across stops.  After
every batch of files the whole table is written to a folder of its own, so readers never meet a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.config import finished_outputs, remove_scratch
from aistrail.operators.positions import normalize_positions

REPORT_ORDER = ["ts", "source_file", "line_no"]
POSITION_FIELDS = ["lon", "lat", "sog", "cog", "heading", "status"]


def latest_reports(raw: DataFrame) -> DataFrame:
    """Per vessel its latest report on earth, and how many ``reports`` it sent; for a table or a stream."""
    reports = normalize_positions(raw).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    latest = F.max(F.struct(*REPORT_ORDER, *POSITION_FIELDS)).alias("latest")
    found = reports.groupBy("mmsi").agg(latest, F.count("*").alias("reports"))
    return found.select("mmsi", "latest.ts", *(f"latest.{name}" for name in POSITION_FIELDS),
                        "latest.source_file", "latest.line_no", "reports")


def keep_latest(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Take in a stream of raw reports and keep the table below ``output_dir`` current; returns the started query.

    ``output_dir`` and ``checkpoint_dir`` belong together.  A run keeps its last two versions of the table, so that
    readers of the older one can finish.
    """
    written: list[str] = []

    def replace(table: DataFrame, batch: int) -> None:
        path = f"{output_dir.rstrip('/')}/{batch:012d}-{uuid.uuid4().hex}"
        table.write.parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_scratch(table.sparkSession, written.pop(0))

    writer = latest_reports(stream).writeStream.outputMode("complete").foreachBatch(replace)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest finished version of the table."""
    root = output_dir.rstrip("/")
    return spark.read.parquet(f"{root}/{finished_outputs(spark, root)[-1]}")
