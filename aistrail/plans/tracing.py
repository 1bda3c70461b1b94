"""Following each month's data through all stages, to see where it got lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.functions.parse import month_folder
from aistrail.operators import catalog as cat
from aistrail.plans.archives import archive_blobs, extraction_status
from aistrail.plans.catalog import archive_files, extract_links
from aistrail.sources.tables import read_table

STAGES = ["published", "held", "organized", "extracted", "merged"]
COUNTS = ["published", "missing", "held", "organized", "damaged", "extracted", "merged"]
ALL_YEARS = -(2**31), 2**31 - 1


def listed_and_held(links: DataFrame, files: DataFrame) -> DataFrame:
    """Per month of their names: archives published on index pages, those of them not held, and archives held."""
    listed = cat.pending_downloads(links, files, *ALL_YEARS, skip_existing=False)
    names = listed.select(F.col("target").alias("name"), F.lit(1).alias("published"), F.lit(0).alias("held")).union(
        files.where("size > 0").select("name", F.lit(0), F.lit(1)))
    once = names.groupBy("name").agg(F.max("published").alias("published"), F.max("held").alias("held"))
    return cat.classify_archives(once).where("year_month IS NOT NULL").groupBy("year_month").agg(
        F.sum("published").alias("published"), F.count_if(F.expr("published > held")).alias("missing"), F.sum("held").alias("held"))


def files_by_month(rows: DataFrame, path: str, name: str) -> DataFrame:
    """How many different files lie in each six-digit folder."""
    files = rows.select(path).distinct().withColumn("year_month", month_folder(F.col(path)))
    return files.where("year_month IS NOT NULL").groupBy("year_month").agg(F.count("*").alias(name))


def trace_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month how many files reached each stage, and ``lost_at``, the first stage that none reached.

    Archives are decoded to find the damaged ones; a month appears if any stage knows it.
    """
    status = extraction_status(archive_blobs(spark, tables_dir), None, None)
    archives = status.groupBy("path").agg(F.max(F.col("status") == "failed").alias("failed"))
    organized = archives.groupBy(month_folder(F.col("path")).alias("year_month")).agg(
        F.count("*").alias("organized"), F.count_if("failed").alias("damaged"))
    parts = [
        listed_and_held(extract_links(spark, tables_dir), archive_files(spark, tables_dir)),
        organized,
        files_by_month(read_table(spark, tables_dir, "csv_lines"), "file_path", "extracted"),
        files_by_month(read_table(spark, tables_dir, "position_reports"), "source_file", "merged"),
    ]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    months = known.groupBy("year_month").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS))
    return months.withColumn("lost_at", F.coalesce(*(F.when(F.col(name) == 0, name) for name in STAGES)))
