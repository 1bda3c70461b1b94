"""Jobs that cut a region straight out of archive files, decoding each archive once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aistrail.config import scratch_path
from aistrail.functions.csvtext import field_by_name, split_csv_line
from aistrail.functions.parse import parent_folder, strip_ws
from aistrail.operators import csvlines as csv
from aistrail.operators import positions as pos
from aistrail.operators.bbox import BBox, filter_bbox
from aistrail.operators.catalog import month_grid
from aistrail.operators.filtering import classify_box_rows
from aistrail.operators.simplify import DEFAULT_THRESHOLD, simplify_flags, validate
from aistrail.operators.tracks import track_points
from aistrail.plans.archives import MEMBER_KEYS, archive_blobs, extraction_candidates, write_months
from aistrail.plans.csv_files import FILTER_MONTHS, months_with_output
from aistrail.plans.positions import EAST_COAST
from aistrail.schema import CSV_HEADER_FIELDS, TYPED_FIELDS
from aistrail.sinks.csv_parts import write_headed_months
from aistrail.sources.archives import archive_records
from aistrail.sources.tables import stored

COUNTERS = ("rows_processed", "rows_kept", "rows_skipped")
LINE_KEYS = ("year_month", *MEMBER_KEYS, "line_no")


def decoded(archives: DataFrame) -> DataFrame:
    """Status and line rows of the archives, written once, with ``year_month`` from their folder."""
    return stored(archive_records(archives), "decoded-archives").withColumn("year_month", parent_folder(F.col("path")))


def filter_archives(blobs: DataFrame, box: BBox, months: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Body lines of archive members inside the box, the members' headers, and one report row per archive.

    The report has the filter's counters and ``error``, which only archives that could not be read have.
    """
    csv_archive = (F.col("path").endswith(".zip") & ~F.col("path").endswith(".gdb.zip")) | F.col("path").endswith(".csv.zst")
    records = decoded(blobs.where(csv_archive & parent_folder(F.col("path")).isin(months)))
    lines = records.where("line_no IS NOT NULL").select(*LINE_KEYS, "line")
    marked = classify_box_rows(lines, box, keys=("year_month", *MEMBER_KEYS))
    counts = marked.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows_processed"), F.count_if("kept").alias("rows_kept"),
        F.count_if("skipped").alias("rows_skipped"),
    )
    report = records.where("status IS NOT NULL").join(counts, "path", "left").select(
        "year_month", "path", *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNTERS), "error")
    return marked.where("kept").select(*LINE_KEYS, "line"), lines.where("line_no = 1"), report


def filter_archives_report(spark: SparkSession, tables_dir: str | DataFrame, box: BBox = EAST_COAST) -> DataFrame:
    """The filter's counters per archive file of 2023 and 2024, with the error of those that cannot be read."""
    return filter_archives(archive_blobs(spark, tables_dir), box, FILTER_MONTHS)[2]


def run_filter_archives_job(blobs: DataFrame, output_dir: str, box: BBox = EAST_COAST,
                            months: list[str] | None = None) -> dict[str, str]:
    """Write what the filter keeps of each archive member as headed CSV under its month, and the report.

    ``blobs`` are archive files as ``read_archives`` gives them.  A member that keeps nothing has no output, also if an
    earlier run left one.  A damaged archive is reported with its error, and the others go on.
    """
    months, out = months or FILTER_MONTHS, output_dir.rstrip("/")
    kept, headers, report = filter_archives(blobs, box, months)
    report.write.mode("overwrite").parquet(f"{out}/report")

    def as_files(lines: DataFrame) -> DataFrame:
        return lines.select("year_month", F.concat_ws("/", *MEMBER_KEYS).alias("file_path"), "line_no", "line")

    kept = stored(as_files(kept), "kept-lines")
    headers = as_files(headers).join(kept.select("file_path").distinct(), "file_path", "left_semi")
    write_headed_months(kept, headers, f"{out}/lines", months_with_output(kept, months, f"{out}/lines"))
    return {"lines": f"{out}/lines", "report": f"{out}/report"}


def without_repeats(reports: DataFrame) -> DataFrame:
    """Of the reports of one month with the same source text in every field, the first by path, member and line.

    White space at the ends of a line does not count, and an absent field equals an empty one.  Copies are merged before
    the shuffle.
    """
    fields = split_csv_line(strip_ws(F.col("line")))
    texts = F.array(*(F.coalesce(field_by_name(fields, F.col("header_names"), name), F.lit("")) for name in CSV_HEADER_FIELDS))
    text = F.sha2(F.to_json(texts), 256).alias("text")
    rows = reports.select("year_month", text, F.struct(*MEMBER_KEYS, "line_no", *TYPED_FIELDS).alias("report"))
    return rows.groupBy("year_month", "text").agg(F.min("report").alias("report")).select("year_month", "report.*")


@dataclass(frozen=True)
class RegionalTracks:
    """Kept reports as loaded, the outcome of each archive, counters of the rows, and the error of each failed month."""

    reports: DataFrame
    archives: DataFrame
    counters: dict[str, int]
    failed_months: dict[str, str]


def load_regional_tracks(blobs: DataFrame, target: str, box: BBox = EAST_COAST, start: str = "202401", end: str = "202412",
                         source: str = "ais", algorithm: str = "vw", threshold: float = DEFAULT_THRESHOLD) -> RegionalTracks:
    """From archive files to a table of simplified tracks: extract, keep a box, drop repeats, simplify, load by month.

    A track is a vessel's reports of one month across all archives.  Whole kept reports go to ``target`` by source and
    month; every month of the range is replaced.  Damaged archives are reported and do not stop the others.  The
    counters ``bad_coordinates`` (rows with an unusable one), ``in_box`` and ``repeats`` are taken as rows pass through.
    """
    validate(algorithm, threshold)
    records = decoded(extraction_candidates(blobs, start, end))
    lines = records.where("line_no IS NOT NULL").select(*LINE_KEYS, "line")
    fields = csv.report_fields(lines, aliases=csv.DAILY_HEADER_NAMES, strip_bom=False,
                               keys=("year_month", *MEMBER_KEYS), extra=("line", "header_names"))
    typed = pos.normalize_positions(fields, passthrough=(*LINE_KEYS, "line", "header_names"))
    read, kept = Observation("read"), Observation("kept")
    unusable = F.col("lon").isNull() | F.col("lat").isNull()
    typed = typed.observe(read, F.count_if(unusable).alias("bad_coordinates"), F.count_if(box.contains(F.col("lon"), F.col("lat"))).alias("in_box"))
    reports = without_repeats(filter_bbox(typed, box)).observe(kept, F.count(F.lit(1)).alias("reports"))
    reports = stored(reports, "regional-reports")
    counters = {name: read.get[name] or 0 for name in ("bad_coordinates", "in_box")}
    counters["repeats"] = counters["in_box"] - (kept.get["reports"] or 0)

    track, order = ("year_month", "mmsi"), ("ts", *MEMBER_KEYS, "line_no")
    flags = simplify_flags(track_points(reports, track, order), algorithm, threshold, track, order)
    simplified = reports.join(flags.where("keep").select(*LINE_KEYS), list(LINE_KEYS), "left_semi")
    simplified = simplified.select(*LINE_KEYS, *TYPED_FIELDS).withColumn("source", F.lit(source))
    months = [m for m in month_grid(int(start[:4]), int(end[:4]), 1, 12) if start <= m <= end]
    simplified = stored(simplified, "regional-tracks")
    errors = write_months(simplified, target, source, months)
    loaded = simplified.limit(0)
    if written := [month for month in months if month not in errors]:
        table = blobs.sparkSession.read.schema(simplified.schema).parquet(target)
        loaded = table.where((F.col("source") == source) & F.col("year_month").isin(written))
    archives = records.where("status IS NOT NULL").select("year_month", "path", "status", "error")
    return RegionalTracks(loaded, archives, counters, errors)


def regional_tracks(spark: SparkSession, tables_dir: str | DataFrame, output_dir: str | None = None) -> DataFrame:
    """The simplified tracks of 2024 inside the study box, read back from the table that they were loaded into."""
    target = output_dir or scratch_path(spark, "regional_tracks")
    reports = load_regional_tracks(archive_blobs(spark, tables_dir), target).reports
    return reports.select(*LINE_KEYS, "mmsi", "ts", "lon", "lat")
