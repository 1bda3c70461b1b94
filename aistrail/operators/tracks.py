"""Tracks: one vessel's reports in time order, kept in long form.

A track is the set of rows sharing ``keys`` (by default ``source_file`` and
``mmsi``), ordered by ``order`` (by default ``ts`` then ``line_no``, so equal
times keep input order).  Tracks are never split at time gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aistrail.functions import geometry as geo
from aistrail.operators.positions import finite_coordinates
from aistrail.schema import DEFAULT_TRACK_KEYS, DEFAULT_TRACK_ORDER


def track_window(keys: Sequence[str] = DEFAULT_TRACK_KEYS, order: Sequence[str] = DEFAULT_TRACK_ORDER):
    """The window over one track in point order."""
    return Window.partitionBy(*keys).orderBy(*order)


def track_points(
    typed: DataFrame,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Narrow track points: keys, order columns, lon and lat, finite coordinates only.

    Selecting before any shuffle keeps wide attribute columns out of the
    exchange and out of Python kernels.
    """
    cols = list(dict.fromkeys([*keys, *order, "ts", "line_no", "lon", "lat", *extra]))
    return finite_coordinates(typed).select(*cols)


# Tracks are cut into time slices of this many seconds for the neighbour
# windows.  A vessel cannot report much more often than every few seconds,
# so a day of one track stays small however many rows the track has in all.
DEFAULT_SLICE_SECONDS = 86_400


def _slice_col(slice_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col("ts")) / F.lit(slice_seconds))


def with_neighbours(
    points: DataFrame,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    cols: Sequence[str] = ("lon", "lat", "t"),
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the same track's previous and next point.

    ``t`` (epoch seconds) is derived from ``ts`` when asked for.  With
    ``slice_seconds`` (the default), the window runs per track and time
    slice, so one busy vessel is spread over many tasks instead of one;
    the first and last point of each slice then take their missing
    neighbour from a second window over just those edge rows (two per
    slice), which is far smaller than the track.  ``order`` must start with
    ``ts``.  Without ``slice_seconds`` it is one window per whole track.
    """
    df = points
    if "t" in cols and "t" not in df.columns:
        df = df.withColumn("t", F.unix_seconds(F.col("ts")))
    if not slice_seconds:
        w = track_window(keys, order)
        return df.select(
            "*",
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
            *[F.lead(c).over(w).alias(f"next_{c}") for c in cols],
        )
    if list(order)[0] != "ts":
        raise ValueError("time slices need an order that starts with ts")
    base_cols = df.columns
    sliced = df.withColumn("_slice", _slice_col(slice_seconds))
    part = [*keys, "_slice"]
    w = Window.partitionBy(*part).orderBy(*order)
    values = F.struct(*[F.col(c) for c in cols])
    inner = sliced.select("*", F.lag(values).over(w).alias("_p"), F.lead(values).over(w).alias("_n"))
    # Rows inside a slice already know both neighbours.  Only each slice's
    # first and last rows need the neighbouring slice: lined up per track in
    # point order, a first row's predecessor is the previous slice's last row
    # and a last row's successor the next slice's first row.
    edge = F.col("_p").isNull() | F.col("_n").isNull()
    across = Window.partitionBy(*keys).orderBy(*order)
    edges = inner.where(edge).select(
        *base_cols,
        F.coalesce(F.col("_p"), F.lag(values).over(across)).alias("_p"),
        F.coalesce(F.col("_n"), F.lead(values).over(across)).alias("_n"),
    )
    # The columns get new names here because Spark would otherwise plan the two
    # parts of the union differently, and read and type the input for each.
    middle = inner.where(~edge).select(*[F.col(c).alias(c) for c in base_cols], "_p", "_n")
    return middle.unionByName(edges).select(
        *[F.col(c) for c in base_cols],
        *[F.col("_p").getField(c).alias(f"prev_{c}") for c in cols],
        *[F.col("_n").getField(c).alias(f"next_{c}") for c in cols],
    )


def _prev_next(name: str) -> tuple[Column, Column, Column]:
    return F.col(f"prev_{name}"), F.col(name), F.col(f"next_{name}")


def triangle_area_col() -> Column:
    """Area of the triangle with the original neighbours (null at the ends)."""
    xa, x, xb = _prev_next("lon")
    ya, y, yb = _prev_next("lat")
    return geo.triangle_area(xa, ya, x, y, xb, yb)


def line_distance_col() -> Column:
    """Distance to the infinite line through the original neighbours."""
    xa, x, xb = _prev_next("lon")
    ya, y, yb = _prev_next("lat")
    return geo.line_distance(xa, ya, x, y, xb, yb)


def sync_distance_col() -> Column:
    """Distance from the neighbours' time-interpolated position."""
    xa, x, xb = _prev_next("lon")
    ya, y, yb = _prev_next("lat")
    ta, t, tb = _prev_next("t")
    return geo.sync_distance(xa, ya, ta, x, y, t, xb, yb, tb)


def step_length_col() -> Column:
    """Distance from the previous point (null for a track's first point)."""
    xa, x, _ = _prev_next("lon")
    ya, y, _ = _prev_next("lat")
    return geo.segment_length(xa, ya, x, y)


def build_tracks(
    typed: DataFrame,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Number each report's position in its track: ``point_index`` and ``n_points``.

    All typed rows take part, null coordinates included.  With time slices
    a row's index is its rank in its slice plus the sizes of the track's
    earlier slices, taken from a per-slice count.
    """
    out_cols = [c for c in ("line_no", "ts", "lon", "lat") if c not in keys]
    if not slice_seconds:
        w = track_window(keys, order)
        whole = Window.partitionBy(*keys)
        return typed.select(
            *keys,
            (F.row_number().over(w) - 1).cast("long").alias("point_index"),
            F.count(F.lit(1)).over(whole).alias("n_points"),
            *out_cols,
        )
    numbered = with_point_index(typed.select(*keys, *dict.fromkeys([*order, *out_cols])), keys, order, slice_seconds)
    return numbered.select(*keys, "point_index", "n_points", *out_cols)


def with_point_index(
    points: DataFrame,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``point_index`` (0-based position in the track) and ``n_points``.

    A row's index is its rank in its time slice plus the sizes of the
    track's earlier slices, taken from a per-slice count, so no task ever
    holds a whole track.
    """
    base = points.columns
    part = [*keys, "_slice"]
    sliced = points.withColumn("_slice", _slice_col(slice_seconds))
    w = Window.partitionBy(*part).orderBy(*order)
    ranked = sliced.select("*", (F.row_number().over(w) - 1).alias("_rank"),
                           F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    sizes = ranked.where("_last").select(*part, (F.col("_rank") + 1).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *part,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("n_points"),
    )
    return ranked.join(offsets, part).select(
        *base,
        (F.col("_offset") + F.col("_rank")).cast("long").alias("point_index"),
        F.col("n_points").cast("long").alias("n_points"),
    )


def path_lengths(points: DataFrame, keys: Sequence[str] = DEFAULT_TRACK_KEYS,
                 order: Sequence[str] = DEFAULT_TRACK_ORDER) -> DataFrame:
    """Per track: ``points`` and ``length``, the sum of planar steps (0 for one point)."""
    steps = with_neighbours(points, keys, order, cols=("lon", "lat")).select(
        *keys, step_length_col().alias("step")
    )
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("length"),
    )


def average_sync_distance(points: DataFrame, keys: Sequence[str] = DEFAULT_TRACK_KEYS,
                          order: Sequence[str] = DEFAULT_TRACK_ORDER) -> DataFrame:
    """Per track: ``n`` and ``ased``, the sum of interior synchronised distances over n."""
    d = with_neighbours(points, keys, order).select(*keys, sync_distance_col().alias("d"))
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.coalesce(F.sum("d"), F.lit(0.0)) / F.count(F.lit(1))).alias("ased"),
    )


def track_month_summary(typed: DataFrame) -> DataFrame:
    """Per vessel and month folder, across all files: points, first/last time, length.

    Order inside the month track is ts, then source_file, then line_no.
    """
    from aistrail.functions.parse import month_folder

    pts = finite_coordinates(typed).select(
        month_folder(F.col("source_file")).alias("year_month"),
        "mmsi", "source_file", "line_no", "ts", "lon", "lat",
    )
    keys = ("year_month", "mmsi")
    steps = with_neighbours(pts, keys, ("ts", "source_file", "line_no"), cols=("lon", "lat"))
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(step_length_col()), F.lit(0.0)).alias("length"),
    )


def track_gaps(points: DataFrame, min_gap_seconds: int, keys: Sequence[str] = DEFAULT_TRACK_KEYS,
               order: Sequence[str] = DEFAULT_TRACK_ORDER) -> DataFrame:
    """Silences in each track: consecutive reports further apart in time than ``min_gap_seconds``.

    One row per gap: the line that ends it, when it started and ended, its
    length in seconds and the planar distance covered across it.
    """
    nb = with_neighbours(points, keys, order, cols=("lon", "lat", "t"))
    gap = F.col("t") - F.col("prev_t")
    return nb.where(gap > min_gap_seconds).select(
        *keys, "line_no",
        F.timestamp_seconds(F.col("prev_t")).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
        step_length_col().alias("distance"),
    )
