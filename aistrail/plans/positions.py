"""Jobs over raw position reports: typing, quarantine, box filter and dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aistrail.operators import positions as pos
from aistrail.operators.bbox import BBox, filter_bbox
from aistrail.operators.dedupe import dedupe_rows, first_of_repeats
from aistrail.operators.tracks import build_tracks as number_track_points
from aistrail.plans import duckdb_text as q
from aistrail.schema import RAW_REPORT_FIELDS
from aistrail.sinks.tables import write_partitioned
from aistrail.sources.tables import read_table

# The study area used by the filter jobs: the US East Coast, in degrees.
EAST_COAST = BBox(min_lon=-77.36, min_lat=36.02, max_lon=-57.62, max_lat=48.64)


def raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_reports", spread=True)


def typed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports typed into the 17-column schema (unusable rows dropped)."""
    return pos.normalize_positions(raw_reports(spark, tables_dir))


def normalize_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports, keeping source_file and line_no."""
    return typed_reports(spark, tables_dir)


NORMALIZE_POSITIONS_SQL = "WITH " + q.TYPED_CTE + " SELECT * FROM typed"


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with its parsed time and whether it parsed."""
    return pos.parse_timestamps(raw_reports(spark, tables_dir))


PARSE_TIMESTAMPS_SQL = (
    f"SELECT source_file, line_no, base_date_time, {q.ts('base_date_time')} AS ts, "
    f"{q.ts('base_date_time')} IS NOT NULL AS ok FROM position_reports"
)


def clean_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose latitude and longitude both parse, as doubles."""
    return pos.clean_coordinates(raw_reports(spark, tables_dir))


CLEAN_COORDINATES_SQL = (
    f"SELECT source_file, line_no, {q.num('lat')} AS lat, {q.num('lon')} AS lon "
    f"FROM position_reports WHERE {q.num('lat')} IS NOT NULL AND {q.num('lon')} IS NOT NULL"
)


def filter_bbox_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports inside the study box, edges included (box validated first)."""
    box = EAST_COAST
    return filter_bbox(typed_reports(spark, tables_dir), box)


FILTER_BBOX_SQL = (
    "WITH " + q.TYPED_CTE + " SELECT * FROM typed "
    "WHERE lon BETWEEN -77.36 AND -57.62 AND lat BETWEEN 36.02 AND 48.64"
)


def invalid_mmsi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose vessel id is not an integer, id text unchanged."""
    return pos.invalid_mmsi_rows(raw_reports(spark, tables_dir))


INVALID_MMSI_ROWS_SQL = (
    f"SELECT source_file, line_no, mmsi FROM position_reports WHERE NOT {q.is_int('mmsi')}"
)


def bad_timestamp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose time does not parse, time text unchanged."""
    return pos.bad_timestamp_rows(raw_reports(spark, tables_dir))


BAD_TIMESTAMP_ROWS_SQL = (
    f"SELECT source_file, line_no, base_date_time FROM position_reports "
    f"WHERE {q.ts('base_date_time')} IS NULL"
)


def quarantine_reports(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Write the rows typing drops to their own tables; returns the table paths."""
    out = output_dir.rstrip("/")
    paths = {"invalid_mmsi": f"{out}/invalid_mmsi", "bad_timestamp": f"{out}/bad_timestamp"}
    invalid_mmsi_rows(spark, tables_dir).write.mode("overwrite").parquet(paths["invalid_mmsi"])
    bad_timestamp_rows(spark, tables_dir).write.mode("overwrite").parquet(paths["bad_timestamp"])
    return paths


def build_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed report's position in its (source_file, mmsi) track."""
    return number_track_points(typed_reports(spark, tables_dir))


BUILD_TRACKS_SQL = (
    "WITH " + q.TYPED_CTE + " SELECT source_file, mmsi, "
    "row_number() OVER (PARTITION BY source_file, mmsi ORDER BY ts, line_no) - 1 AS point_index, "
    "count(*) OVER (PARTITION BY source_file, mmsi) AS n_points, line_no, ts, lon, lat FROM typed"
)


def dedupe_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each group of identical reports within a file."""
    raw = raw_reports(spark, tables_dir)
    return dedupe_rows(raw, scope=["source_file"], fields=RAW_REPORT_FIELDS, order="line_no").select(
        "source_file", "line_no"
    )


DEDUPE_POSITIONS_SQL = (
    "SELECT source_file, min(line_no) AS line_no FROM position_reports GROUP BY source_file, "
    + ", ".join(RAW_REPORT_FIELDS)
)


def dedupe_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first report (by file, then line) of each group of identical reports anywhere."""
    raw = raw_reports(spark, tables_dir)
    return first_of_repeats(raw, fields=RAW_REPORT_FIELDS, order=["source_file", "line_no"])


DEDUPE_GLOBAL_SQL = (
    "SELECT first.source_file AS source_file, first.line_no AS line_no, dup_count FROM ("
    "SELECT min({'source_file': source_file, 'line_no': line_no}) AS first, count(*) AS dup_count "
    "FROM position_reports GROUP BY " + ", ".join(RAW_REPORT_FIELDS) + ")"
)


def write_by_month(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed reports partitioned by their file's month folder and read the table back.

    Every month present in the input is replaced in full, also when none of
    its rows is usable any more; other months of an existing table are left
    alone.
    """
    from aistrail.config import scratch_path

    typed = pos.with_year_month(typed_reports(spark, tables_dir))
    months = pos.with_year_month(raw_reports(spark, tables_dir).select("source_file").distinct())
    requested = [tuple(row) for row in months.select("year_month").dropna().distinct().collect()]
    target = output_dir or scratch_path(spark, "positions_by_month")
    write_partitioned(typed, target, partition_cols=["year_month"], requested=requested)
    back = spark.read.schema(typed.schema).parquet(target)
    return back.select("year_month", *[c for c in typed.columns if c != "year_month"])


WRITE_BY_MONTH_SQL = (
    "WITH " + q.TYPED_CTE + " SELECT regexp_extract(source_file, '([0-9]{6})/[^/]*$', 1) AS year_month, * FROM typed"
)
