"""Track quality metrics: what simplification lost.

``score_tracks`` simplifies each track and measures it in the same grouped
pass, so a track crosses into Python once: removal rate, length loss, exact
or fast warping cost, discrete Fréchet distance and synchronised error.
Metrics that need no kernel (path length, ASED) also exist as window
expressions in ``aistrail.operators.tracks``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aistrail.operators import kernels
from aistrail.operators.simplify import (
    DEFAULT_THRESHOLD,
    map_tracks,
    masks_for,
    track_arrays,
    validate,
)
from aistrail.schema import DEFAULT_TRACK_KEYS, DEFAULT_TRACK_ORDER

MEASURES = ("n", "kept", "sr", "length_origin", "length_simple", "llr", "ased",
            "dtw", "dtw_exact", "frechet", "ship_type")
_DOUBLE_MEASURES = {"sr", "length_origin", "length_simple", "llr", "ased", "dtw", "dtw_exact", "frechet"}


def polyline_length(x: np.ndarray, y: np.ndarray) -> float:
    """Sum of planar steps; 0 for fewer than two points."""
    if len(x) < 2:
        return 0.0
    dx = np.diff(x)
    dy = np.diff(y)
    return float(np.sum(np.sqrt(dx * dx + dy * dy)))


def measure_track(x, y, t, keep, measures: Sequence[str]) -> dict:
    """All requested measures of one track and its keep-mask."""
    n = len(x)
    kept = int(keep.sum())
    out: dict = {"n": n, "kept": kept}
    need = set(measures)
    if "sr" in need:
        out["sr"] = (n - kept) / n if n else 0.0
    if need & {"length_origin", "length_simple", "llr"}:
        lo = polyline_length(x, y)
        ls = polyline_length(x[keep], y[keep])
        out["length_origin"] = lo
        out["length_simple"] = ls
        out["llr"] = max(0.0, (lo - ls) / lo) if lo else 0.0  # below zero is rounding
    if "ased" in need:
        d = kernels.sync_distances(x, y, t)
        out["ased"] = float(np.nansum(d)) / n if n else 0.0
    qx, qy = x[keep], y[keep]
    if "frechet" in need:
        out["frechet"] = 0.0 if kept == n else kernels.frechet_to_kept(x, y, keep)
    if "dtw_exact" in need:
        bound = 0.0 if kept == n else np.cumsum(kernels.matching_costs(x, y, keep))[-1]
        out["dtw_exact"] = 0.0 if kept == n else kernels.dtw_exact(x, y, qx, qy, bound)
    if "dtw" in need:
        out["dtw"] = 0.0 if kept == n else kernels.dtw_fast(x, y, qx, qy, radius=1)
    return out


def score_tracks(
    points: DataFrame,
    algorithm: str | Sequence[str] = "vw",
    threshold: float | Sequence[float] = DEFAULT_THRESHOLD,
    measures: Sequence[str] = ("n", "kept", "sr"),
    keys: Sequence[str] = DEFAULT_TRACK_KEYS,
    order: Sequence[str] = DEFAULT_TRACK_ORDER,
) -> DataFrame:
    """One row per track and (algorithm, threshold): its keys and the requested ``measures``.

    ``points`` holds keys, ts, line_no, lon and lat (plus ``vessel_type``
    when ``ship_type`` is asked for: the type of the track's first point).
    A warping or Fréchet cost is 0 when nothing was removed.  With several
    algorithms or thresholds, every combination is scored in the same pass
    over a track (one shuffle, one Python hop) and the output gains
    ``algorithm`` and ``threshold`` columns.
    """
    algorithms = [algorithm] if isinstance(algorithm, str) else list(algorithm)
    thresholds = [threshold] if isinstance(threshold, (int, float)) else list(threshold)
    for alg in algorithms:
        for th in thresholds:
            validate(alg, th)
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    combos = [(a, float(t)) for a in algorithms for t in thresholds]
    labelled = len(combos) > 1
    keys = list(keys)
    order = list(order)
    fields = [points.schema[k] for k in keys]
    if labelled:
        fields += [T.StructField("algorithm", T.StringType()), T.StructField("threshold", T.DoubleType())]
    for m in measures:
        if m in ("n", "kept"):
            fields.append(T.StructField(m, T.LongType()))
        elif m == "ship_type":
            fields.append(T.StructField(m, T.StringType()))
        else:
            fields.append(T.StructField(m, T.DoubleType()))
    schema = T.StructType(fields)
    measures = list(measures)

    needed = list(dict.fromkeys([*order, "ts", "lon", "lat", *(["vessel_type"] if "ship_type" in measures else [])]))

    def run(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        x, y, t = track_arrays(rows)
        masks = masks_for(combos, x, y, t, starts)
        scores = []
        for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(x)]):
            part = slice(first, end)
            scores += [measure_track(x[part], y[part], t[part], keep[part], measures) for keep in masks]
        out = rows.select(keys).take(np.repeat(starts, len(combos)))
        if labelled:
            out = out.append_column("algorithm", pa.array([a for a, _ in combos] * len(starts), type=pa.string()))
            out = out.append_column("threshold", pa.array([th for _, th in combos] * len(starts), type=pa.float64()))
        for m in measures:
            if m == "ship_type":
                values = rows.column("vessel_type").take(np.repeat(starts, len(combos)))
            else:
                values = pa.array([s[m] for s in scores], type=pa.int64() if m in ("n", "kept") else pa.float64())
            out = out.append_column(m, values)
        return out

    return map_tracks(points.select(*keys, *needed), run, schema, keys, order)
