"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aistrail.config import scratch_path


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than that.

    A large input already has at least one split per core and is returned
    untouched (no shuffle).  A small one, e.g. a single file with a single
    row group, would otherwise be typed by one task while the rest idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables: str | DataFrame, name: str, spread: bool = False) -> DataFrame:
    """Read ``<tables>/<name>.parquet``; a DataFrame given instead of a folder is the table itself.

    So every job also starts from files: from ``read_lines`` for CSV text, or ``read_archives`` for archives.
    Catalyst prunes columns and pushes filters of the caller's plan into the scan.  Where per-row work (typing,
    decoding) outweighs an exchange of the raw columns, callers pass ``spread``; it acts only in sessions that set
    ``spark.aistrail.spreadSmallScans`` to true, for tables of few files on one machine (see ``spread_input``).
    """
    if isinstance(tables, DataFrame):
        return tables
    df = spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
    wanted = spark.conf.get("spark.aistrail.spreadSmallScans", "false") == "true"
    return spread_input(df) if spread and wanted else df


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read again: computed once, and safe when executors are lost."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
