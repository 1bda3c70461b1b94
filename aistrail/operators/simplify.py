"""Trajectory simplification over tracks.

``tdtr`` (single-pass time-synchronised reduction) judges each point against
its original neighbours, so it is a window expression and stays in the JVM.
``vw`` (Visvalingam-Whyatt) and ``rdp`` (Douglas-Peucker) are sequential over
a whole track; Spark sorts whole tracks into tasks, where numpy kernels
(``aistrail.operators.kernels``) return their keep-masks through Arrow.
Only keys, order columns and coordinates cross into Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aistrail.operators import kernels
from aistrail.operators.tracks import sync_distance_col, with_neighbours
from aistrail.schema import DEFAULT_TRACK_KEYS, DEFAULT_TRACK_ORDER
from aistrail.sources.tables import stored

ALGORITHMS = ("vw", "rdp", "tdtr")
DEFAULT_THRESHOLD = 1e-6


def validate(algorithm: str, threshold: float) -> None:
    """Reject an unknown algorithm or a negative or non-finite threshold up front."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")
    if not isinstance(threshold, (int, float)) or not math.isfinite(threshold) or threshold < 0:
        raise ValueError(f"threshold must be a finite number >= 0, got {threshold!r}")


def masks_for(combos: Sequence[tuple[str, float]], x: np.ndarray, y: np.ndarray, t: np.ndarray,
              starts: np.ndarray) -> list[np.ndarray]:
    """Keep-masks of the tracks that begin at ``starts``, one per (algorithm, threshold); points in track order."""
    areas = [threshold for algorithm, threshold in combos if algorithm == "vw"]
    by_area = iter(())
    if areas:
        ends = np.append(starts[1:], len(x))
        parts = [kernels.visvalingam_whyatt_multi(x[a:b], y[a:b], areas) for a, b in zip(starts.tolist(), ends.tolist())]
        by_area = iter([np.concatenate(masks) for masks in zip(*parts)])
    return [
        next(by_area) if algorithm == "vw"
        else kernels.douglas_peucker(x, y, threshold, starts) if algorithm == "rdp"
        else kernels.time_synchronised(x, y, t, threshold, starts)
        for algorithm, threshold in combos
    ]


def track_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Numbers of the rows whose keys differ from those of the row before, the first row included."""
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for name in keys:
        column = rows.column(name).combine_chunks()
        here, before = column[1:], column[:-1]
        differ = pc.fill_null(pc.not_equal(here, before), False)
        new[1:] |= pc.or_(differ, pc.xor(here.is_null(), before.is_null())).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def whole_tracks(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of one or more whole tracks, from batches of sorted rows that may end inside a track."""
    held: list[pa.Table] = []  # the track that may go on in the next batch
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        before = held[-1][-1:] if held else rows[:0]
        starts = track_starts(pa.concat_tables([before, rows]), keys)[len(before):] - len(before)
        if len(starts):
            if held or starts[-1]:
                yield pa.concat_tables([*held, rows[: starts[-1]]])
            held, rows = [], rows[starts[-1]:]
        if rows.num_rows:
            held.append(rows)
    if held:
        yield pa.concat_tables(held)


def map_tracks(points: DataFrame, run: Callable[[pa.Table, np.ndarray], pa.Table], schema: T.StructType,
               keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """What ``run`` makes of every track; it gets rows of many whole tracks, in track order, and where each begins.

    Most tracks have few points, so handing them over one by one would cost more than the work on them.
    """
    keys = list(keys)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_tracks(batches, keys):
            yield from run(rows, track_starts(rows, keys)).combine_chunks().to_batches(max_chunksize=_OUT_ROWS)

    in_order = [F.col(c).asc_nulls_last() for c in order]
    return points.repartition(*keys).sortWithinPartitions(*keys, *in_order).mapInArrow(tables, schema)


_OUT_ROWS = 65_536


def sort_track(table: pa.Table, order: Sequence[str]) -> pa.Table:
    """Sort one group's rows into track order (the group arrives unordered)."""
    return table.sort_by([(c, "ascending") for c in order])


def gather_track(batches: Iterator[pa.RecordBatch], columns: Sequence[str], order: Sequence[str]) -> pa.Table:
    """One track's ``columns`` in track order, from the batches of its group.

    Only the named (narrow) columns are kept from each batch as it arrives,
    so the track key strings are never held for every point.
    """
    parts = [b.select(list(columns)) for b in batches]
    return sort_track(pa.Table.from_batches(parts), order)


def track_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coordinates and epoch seconds of a sorted track."""
    x = table.column("lon").to_numpy().astype(float)
    y = table.column("lat").to_numpy().astype(float)
    ts = table.column("ts").cast(pa.int64()).to_numpy()
    t = (ts // 1_000_000).astype(float)
    return x, y, t


def key_columns(key: tuple, keys: Sequence[str], n: int) -> dict[str, pa.Array]:
    """The group's key values repeated ``n`` times."""
    return {k: pa.repeat(key[i], n) for i, k in enumerate(keys)}


def simplify_flags(
    points: DataFrame,
    algorithm: str = "vw",
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    span_rows: int | None = None,
) -> DataFrame:
    """Every track point with ``keep``: whether the algorithm keeps it.

    End points and tracks under three points always survive.  ``points`` is
    the narrow output of ``track_points`` (keys, ts, line_no, lon, lat).
    With ``span_rows`` (Douglas-Peucker only), tracks longer than that are
    split across the cluster (``douglas_peucker_split``), so that a track of
    any length fits; without it every track goes to one task.  The points are
    then stored, as they are read twice: to find such tracks, and to simplify.
    """
    validate(algorithm, threshold)
    if algorithm == "rdp" and span_rows:
        points = stored(points, "track_points")
        long = points.groupBy(*keys).count().where(F.col("count") > span_rows).select(*keys).checkpoint(eager=True)
        if long.isEmpty():
            return simplify_flags(points, algorithm, threshold, keys, order)
        short = simplify_flags(points.join(long, [*keys], "left_anti"), algorithm, threshold, keys, order)
        split = douglas_peucker_split(points.join(long, [*keys], "left_semi"), threshold, keys, order, span_rows)
        return short.unionByName(split)
    if algorithm == "tdtr":
        d = with_neighbours(points, keys, order)
        keep = F.coalesce(sync_distance_col() >= F.lit(threshold), F.lit(True))
        return d.select(*points.columns, keep.alias("keep"))

    schema = T.StructType([*points.schema, T.StructField("keep", T.BooleanType(), False)])

    def run(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        mask, = masks_for([(algorithm, threshold)], *track_arrays(rows), starts)
        return rows.append_column("keep", pa.array(mask, type=pa.bool_()))

    return map_tracks(points, run, schema, keys, order)


def simplify(
    points: DataFrame,
    algorithm: str = "vw",
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    span_rows: int | None = None,
) -> DataFrame:
    """The kept points of each track (``simplify_flags`` then ``apply_mask``)."""
    return apply_mask(simplify_flags(points, algorithm, threshold, keys, order, span_rows))


def apply_mask(flagged: DataFrame, flag: str = "keep") -> DataFrame:
    """Keep flagged rows with all their columns, dropping the flag."""
    return flagged.where(F.col(flag)).drop(flag)


# The most points of one span that a task gets when tracks are split.
DEFAULT_SPAN_ROWS = 1_000_000


def _span_distance(ax, ay, x, y, bx, by):
    from aistrail.functions.geometry import line_distance

    return line_distance(ax, ay, x, y, bx, by)


def _bucketed(spans: DataFrame, width: int, last: str = "b") -> DataFrame:
    """Spans repeated once per index bucket ``idx div width`` they cover (from a to ``last``)."""
    return spans.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("a") / width), F.floor(F.col(last) / width)))
    )


def douglas_peucker_split(
    points: DataFrame,
    epsilon: float,
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
    span_rows: int = DEFAULT_SPAN_ROWS,
) -> DataFrame:
    """Douglas-Peucker keep flags for tracks of any length, never holding a long track in one task.

    Douglas-Peucker is top-down: a span's split point depends only on the
    span.  While a span has more than ``span_rows`` interior points, its
    farthest point is found as a grouped ``max_by`` over the points in it
    (points reach their span through an equi-join on index buckets), and the
    span is split there or, when nothing is farther than ``epsilon``, closed
    with all interior points dropped.  This goes on until every span fits;
    spans that fit go to the numpy kernel, one span per group.
    The result equals the whole-track kernel: same distances, same
    earliest-wins tie rule.
    """
    from aistrail.operators.tracks import with_point_index

    validate("rdp", epsilon)
    spark = points.sparkSession
    keys = list(keys)
    value_cols = [c for c in points.columns if c not in keys]
    numbered = with_point_index(points, keys, order).withColumnRenamed("point_index", "idx")
    numbered = numbered.withColumn("_bucket", F.floor(F.col("idx") / span_rows)).checkpoint(eager=True)
    pt = F.struct("idx", "lon", "lat")
    first = numbered.where(F.col("idx") == 0).select(*keys, pt.alias("_a"))
    last = numbered.where(F.col("idx") == F.col("n_points") - 1).select(*keys, pt.alias("_b"))
    spans = first.join(last, keys).select(
        *keys, F.col("_a.idx").alias("a"), F.col("_b.idx").alias("b"),
        F.col("_a.lon").alias("ax"), F.col("_a.lat").alias("ay"),
        F.col("_b.lon").alias("bx"), F.col("_b.lat").alias("by"),
    ).where(F.col("b") > F.col("a"))
    span_cols = [*keys, "a", "b", "ax", "ay", "bx", "by"]
    span_schema = spans.select(*span_cols).schema
    closed = []   # spans whose interior points are all dropped
    to_kernel = []
    while True:
        spans = spans.checkpoint(eager=True)
        large = spans.where(F.col("b") - F.col("a") - 1 > span_rows)
        to_kernel.append(spans.where(F.col("b") - F.col("a") - 1 <= span_rows))
        if large.isEmpty():
            break
        cand = numbered.join(_bucketed(large, span_rows), [*keys, "_bucket"]).where(
            (F.col("idx") > F.col("a")) & (F.col("idx") < F.col("b"))
        ).withColumn("_d", _span_distance(F.col("ax"), F.col("ay"), F.col("lon"), F.col("lat"),
                                          F.col("bx"), F.col("by")))
        best = cand.groupBy(*span_cols).agg(
            F.max_by(F.struct("idx", "lon", "lat"), F.struct(F.col("_d"), -F.col("idx"))).alias("_s"),
            F.max("_d").alias("_dmax"),
        )
        closed.append(best.where(F.col("_dmax") <= epsilon).select(*span_cols))
        split = best.where(F.col("_dmax") > epsilon)
        left = split.select(*keys, "a", F.col("_s.idx").alias("b"), "ax", "ay",
                            F.col("_s.lon").alias("bx"), F.col("_s.lat").alias("by"))
        right = split.select(*keys, F.col("_s.idx").alias("a"), "b", F.col("_s.lon").alias("ax"),
                             F.col("_s.lat").alias("ay"), "bx", "by")
        spans = left.unionByName(right)

    def union(frames):
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    empty = spark.createDataFrame([], span_schema)
    closed_spans = union(closed) if closed else empty
    kernel_spans = union(to_kernel)

    def members(spans_df: DataFrame) -> DataFrame:
        """Points with a <= idx < b of each span."""
        return numbered.join(_bucketed(spans_df.withColumn("_end", F.col("b") - 1), span_rows, "_end"),
                             [*keys, "_bucket"]).where((F.col("idx") >= F.col("a")) & (F.col("idx") < F.col("b")))

    out_cols = [*keys, *value_cols]
    dropped = members(closed_spans).select(*out_cols, (F.col("idx") == F.col("a")).alias("keep"))
    ends = numbered.where(F.col("idx") == F.col("n_points") - 1).select(*out_cols, F.lit(True).alias("keep"))

    schema = T.StructType([
        *[points.schema[c] for c in keys], *[points.schema[c] for c in value_cols],
        T.StructField("keep", T.BooleanType(), False),
    ])
    eps = float(epsilon)
    order = list(order)

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gather_track(batches, [*value_cols, "idx", "bx", "by"], ["idx"])
        x = np.append(table.column("lon").to_numpy().astype(float), table.column("bx")[0].as_py())
        y = np.append(table.column("lat").to_numpy().astype(float), table.column("by")[0].as_py())
        keep = kernels.douglas_peucker(x, y, eps)[:-1]
        cols = key_columns(key, keys, table.num_rows)
        cols.update({c: table.column(c).combine_chunks() for c in value_cols})
        cols["keep"] = pa.array(keep, type=pa.bool_())
        yield pa.RecordBatch.from_pydict(cols, schema=pa.schema([pa.field(f.name, cols[f.name].type)
                                                                   for f in schema.fields]))

    inner = members(kernel_spans).select(*keys, "a", *value_cols, "idx", "bx", "by")
    kept = inner.groupBy(*keys, "a").applyInArrow(run, schema)
    return union([kept.select(*out_cols, "keep"), dropped, ends])
