"""Jobs over vessel tracks: point geometry, simplification and quality metrics.

Tracks are typed reports with finite coordinates, grouped by source file and
vessel and ordered by time, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.operators import positions as pos
from aistrail.operators import tracks as trk
from aistrail.operators.bbox import filter_bbox
from aistrail.operators.dedupe import dedupe_rows
from aistrail.operators.metrics import score_tracks
from aistrail.operators.simplify import ALGORITHMS, DEFAULT_SPAN_ROWS, simplify, simplify_flags
from aistrail.plans import duckdb_text as q
from aistrail.plans.positions import EAST_COAST, raw_reports, typed_reports
from aistrail.schema import RAW_REPORT_FIELDS

DEFAULT_THRESHOLD = 1e-6
POINT_COLUMNS = ["source_file", "mmsi", "line_no", "ts", "lon", "lat"]


def track_points(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Narrow points of every (source_file, mmsi) track."""
    return trk.track_points(typed_reports(spark, tables_dir), extra=extra)


def _per_point(spark: SparkSession, tables_dir: str, measure, name: str) -> DataFrame:
    pts = trk.with_neighbours(track_points(spark, tables_dir))
    return pts.select(*POINT_COLUMNS, measure().alias(name))


def triangle_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's triangle area with its original neighbours."""
    return _per_point(spark, tables_dir, trk.triangle_area_col, "area")


def line_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's distance to the line through its original neighbours."""
    return _per_point(spark, tables_dir, trk.line_distance_col, "distance")


def sync_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's distance from its neighbours' time-interpolated position."""
    return _per_point(spark, tables_dir, trk.sync_distance_col, "distance")


_NB = "WITH " + q.NEIGHBOURS_CTE + " SELECT source_file, mmsi, line_no, ts, lon, lat, "
TRIANGLE_AREAS_SQL = _NB + (
    "abs((lon - plon) * (nlat - plat) - (nlon - plon) * (lat - plat)) / 2 AS area FROM nb"
)
LINE_DISTANCES_SQL = _NB + (
    "CASE WHEN sqrt((nlon - plon) * (nlon - plon) + (nlat - plat) * (nlat - plat)) = 0 "
    "THEN sqrt((lon - plon) * (lon - plon) + (lat - plat) * (lat - plat)) "
    "ELSE abs((nlon - plon) * (plat - lat) - (nlat - plat) * (plon - lon)) / "
    "sqrt((nlon - plon) * (nlon - plon) + (nlat - plat) * (nlat - plat)) END AS distance FROM nb"
)
SYNC_DISTANCES_SQL = _NB + q.SYNC_DISTANCE + " AS distance FROM nb"


def _simplified(spark: SparkSession, tables_dir: str, algorithm: str,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    # Douglas-Peucker splits tracks longer than a million points across tasks
    span_rows = DEFAULT_SPAN_ROWS if algorithm == "rdp" else None
    return simplify(track_points(spark, tables_dir), algorithm, threshold, span_rows=span_rows).select(*POINT_COLUMNS)


def simplify_vw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visvalingam-Whyatt at area threshold 1e-6: surviving points."""
    return _simplified(spark, tables_dir, "vw")


def simplify_rdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Douglas-Peucker at tolerance 1e-6 degrees: kept points."""
    return _simplified(spark, tables_dir, "rdp")


def simplify_tdtr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-pass synchronised reduction at 1e-6 degrees: kept points."""
    return _simplified(spark, tables_dir, "tdtr")


SIMPLIFY_TDTR_SQL = (
    "WITH " + q.NEIGHBOURS_CTE + " SELECT source_file, mmsi, line_no, ts, lon, lat FROM nb "
    "WHERE coalesce((" + q.SYNC_DISTANCE + ") >= 1e-6, true)"
)


def path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and planar length of every track."""
    return trk.path_lengths(track_points(spark, tables_dir))


PATH_LENGTH_SQL = (
    "WITH " + q.NEIGHBOURS_CTE + " SELECT source_file, mmsi, count(*) AS points, "
    "coalesce(sum(sqrt((lon - plon) * (lon - plon) + (lat - plat) * (lat - plat))), 0) AS length "
    "FROM nb GROUP BY source_file, mmsi"
)


def ased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average synchronised Euclidean distance of every track."""
    return trk.average_sync_distance(track_points(spark, tables_dir))


ASED_SQL = (
    "WITH " + q.NEIGHBOURS_CTE + " SELECT source_file, mmsi, count(*) AS n, "
    "coalesce(sum(" + q.SYNC_DISTANCE + "), 0) / count(*) AS ased FROM nb GROUP BY source_file, mmsi"
)


def simplification_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each track's points removed by Visvalingam-Whyatt at 1e-6."""
    return score_tracks(track_points(spark, tables_dir), "vw", DEFAULT_THRESHOLD,
                        measures=("n", "kept", "sr"))


def length_loss_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each track's length lost by Visvalingam-Whyatt at 1e-6."""
    return score_tracks(track_points(spark, tables_dir), "vw", DEFAULT_THRESHOLD,
                        measures=("length_origin", "length_simple", "llr"))


def dtw_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact warping cost between each track and its Visvalingam-Whyatt form."""
    return score_tracks(track_points(spark, tables_dir), "vw", DEFAULT_THRESHOLD,
                        measures=("dtw_exact",)).withColumnRenamed("dtw_exact", "dtw")


def dtw_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FastDTW (radius 1) cost between each track and its Visvalingam-Whyatt form."""
    return score_tracks(track_points(spark, tables_dir), "vw", DEFAULT_THRESHOLD,
                        measures=("dtw",))


def frechet_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrete Fréchet distance between each track and its Visvalingam-Whyatt form."""
    return score_tracks(track_points(spark, tables_dir), "vw", DEFAULT_THRESHOLD,
                        measures=("frechet",))


EVALUATE_MEASURES = ("sr", "llr", "dtw", "frechet", "ased", "length_origin", "n", "ship_type")


def evaluate_tracks(spark: SparkSession, tables_dir: str, algorithm: str = "vw",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One quality row per simplified track."""
    pts = track_points(spark, tables_dir, extra=("vessel_type",))
    scored = score_tracks(pts, algorithm, threshold, measures=EVALUATE_MEASURES)
    return scored.select(
        "source_file", "mmsi", "sr", "llr", "dtw", "frechet", "ased", "length_origin",
        F.col("n").alias("point_origin"), "ship_type",
    )


def compare_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and algorithm: points kept, removal rate, length loss and Fréchet distance.

    All three algorithms run in one pass over each track.
    """
    scored = score_tracks(track_points(spark, tables_dir), ALGORITHMS, DEFAULT_THRESHOLD,
                          measures=("n", "kept", "sr", "llr", "frechet"))
    return scored.select("source_file", "mmsi", "algorithm", "n", "kept", "sr", "llr", "frechet")


SWEEP_THRESHOLDS = (1e-6, 1e-5, 1e-4, 1e-3)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removal rate of each algorithm at thresholds 1e-6 to 1e-3 (one pass per track)."""
    per_track = score_tracks(track_points(spark, tables_dir), ALGORITHMS, SWEEP_THRESHOLDS,
                             measures=("n", "kept"))
    return per_track.groupBy("algorithm", "threshold").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("n").cast("long").alias("points"),
        F.sum("kept").cast("long").alias("kept"),
    ).withColumn("rate", (F.col("points") - F.col("kept")) / F.col("points"))


def box_track_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track inside the study box: points, and points kept by synchronised reduction at 0.002."""
    inside = filter_bbox(typed_reports(spark, tables_dir), EAST_COAST)
    flagged = simplify_flags(trk.track_points(inside), "tdtr", 0.002)
    return flagged.groupBy("source_file", "mmsi").agg(
        F.count(F.lit(1)).alias("points"), F.count_if("keep").alias("kept")
    )


BOX_TRACK_SURVIVORS_SQL = (
    "WITH " + q.TYPED_CTE + ", pts AS (SELECT source_file, mmsi, line_no, ts, lon, lat, epoch(ts) AS t "
    "FROM typed WHERE lon BETWEEN -77.36 AND -57.62 AND lat BETWEEN 36.02 AND 48.64), "
    "nb AS (SELECT *, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat, lag(t) OVER w AS pt, "
    "lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat, lead(t) OVER w AS nt FROM pts "
    "WINDOW w AS (PARTITION BY source_file, mmsi ORDER BY ts, line_no)) "
    "SELECT source_file, mmsi, count(*) AS points, "
    "count(*) FILTER (WHERE coalesce((" + q.SYNC_DISTANCE + ") >= 0.002, true)) AS kept "
    "FROM nb GROUP BY source_file, mmsi"
)


def tracks_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and month folder across all feeds: points, time span and length."""
    return trk.track_month_summary(typed_reports(spark, tables_dir))


TRACKS_BY_MONTH_SQL = (
    "WITH " + q.TYPED_CTE + ", pts AS (SELECT regexp_extract(source_file, '/([0-9]{6})/[^/]*$', 1) AS year_month, "
    "mmsi, source_file, line_no, ts, lon, lat FROM typed WHERE " + q.FINITE + "), "
    "nb AS (SELECT *, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat FROM pts "
    "WINDOW w AS (PARTITION BY year_month, mmsi ORDER BY ts, source_file, line_no)) "
    "SELECT year_month, mmsi, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts, "
    "coalesce(sum(sqrt((lon - plon) * (lon - plon) + (lat - plat) * (lat - plat))), 0) AS length "
    "FROM nb GROUP BY year_month, mmsi"
)


GAP_SECONDS = 6 * 3600


def track_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than six hours inside each track, with the distance covered across them."""
    return trk.track_gaps(track_points(spark, tables_dir), min_gap_seconds)


TRACK_GAPS_SQL = (
    "WITH " + q.NEIGHBOURS_CTE + " SELECT source_file, mmsi, line_no, to_timestamp(pt) AS gap_start, ts AS gap_end, "
    "CAST(t - pt AS BIGINT) AS gap_seconds, "
    "sqrt((lon - plon) * (lon - plon) + (lat - plat) * (lat - plat)) AS distance FROM nb WHERE t - pt > 21600"
)


def vessel_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and month folder, across all feeds: reports, files, time span and bounding box.

    Reports with unusable coordinates count, but do not widen the box.
    """
    from aistrail.functions.parse import month_folder

    typed = typed_reports(spark, tables_dir)
    finite = F.abs(F.col("lon")) <= F.lit(1.7976931348623157e308)
    finite_lat = F.abs(F.col("lat")) <= F.lit(1.7976931348623157e308)
    ok = finite & finite_lat
    return typed.groupBy(month_folder(F.col("source_file")).alias("year_month"), "mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("source_file").alias("files"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.when(ok, F.col("lon"))).alias("min_lon"),
        F.max(F.when(ok, F.col("lon"))).alias("max_lon"),
        F.min(F.when(ok, F.col("lat"))).alias("min_lat"),
        F.max(F.when(ok, F.col("lat"))).alias("max_lat"),
    )


VESSEL_MONTH_ACTIVITY_SQL = (
    "WITH " + q.TYPED_CTE + " SELECT regexp_extract(source_file, '([0-9]{6})/[^/]*$', 1) AS year_month, mmsi, "
    "count(*) AS reports, count(DISTINCT source_file) AS files, min(ts) AS first_ts, max(ts) AS last_ts, "
    "min(lon) FILTER (WHERE " + q.FINITE + ") AS min_lon, max(lon) FILTER (WHERE " + q.FINITE + ") AS max_lon, "
    "min(lat) FILTER (WHERE " + q.FINITE + ") AS min_lat, max(lat) FILTER (WHERE " + q.FINITE + ") AS max_lat "
    "FROM typed GROUP BY ALL"
)


def bbox_dedup_simplify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box, remove repeated reports per file, simplify (VW 1e-6) and score each track."""
    raw = raw_reports(spark, tables_dir)
    unique = dedupe_rows(raw, scope=["source_file"], fields=RAW_REPORT_FIELDS, order="line_no")
    inside = filter_bbox(pos.normalize_positions(unique), EAST_COAST)
    scored = score_tracks(
        trk.track_points(inside), "vw", DEFAULT_THRESHOLD,
        measures=("n", "kept", "sr", "llr", "length_origin", "ased"),
    )
    return scored.select("source_file", "mmsi", "n", "kept", "sr", "llr", "length_origin", "ased")
