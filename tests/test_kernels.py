"""Simplification kernels and distance measures against hand-worked cases and naive versions."""

import math

import numpy as np
import pytest
from hypothesis import strategies as st
from aistrail.operators.metrics import measure_track


def pts(*xy):
    a = np.array(xy, dtype=float)
    return a[:, 0].copy(), a[:, 1].copy()


def kept(mask):
    return [int(i) for i in np.flatnonzero(mask)]


# (points, threshold, expected kept indices), worked out by hand.
VW_CASES = [
    (((0, 0), (2, 1), (4, 0)), 2, [0, 2]),            # area equals threshold: removed
    (((0, 0), (1, 1), (2, 1), (3, 0)), 1, [0, 2, 3]),  # tie: earliest goes, then recompute
    (((0, 0), (5, 5)), 0.5, [0, 1]),
    (((1, 1),), 1.0, [0]),
    (((0, 0), (0, 0), (1, 1)), 0.0, [0, 2]),          # repeated point has area 0
]
RDP_CASES = [
    (((0, 0), (2, 1), (4, 0)), 1, [0, 2]),             # distance equals epsilon: dropped
    (((0, 0), (1, 1), (2, 1), (3, 0)), 0.5, [0, 1, 3]),  # tie for farthest: earliest splits
    (((0, 0), (9, 0), (4, 0)), 0.5, [0, 2]),           # overshoot along the chord: distance 0
    (((1, 1), (4, 5), (1, 1)), 4, [0, 1, 2]),          # closed loop: distance to the start, 5 > 4
]
TDTR_CASES = [
    (((0, 0), (2, 1), (4, 0)), (0, 10, 20), 1, [0, 1, 2]),   # equal to threshold stays
    (((0, 0), (2, 0), (4, 0)), (0, 15, 20), 0.5, [0, 1, 2]),  # straight line, uneven speed
    (((0, 0), (2, 0), (4, 0)), (5, 5, 5), 0.5, [0, 1, 2]),    # equal neighbour times stay
    (tuple((i, i * i / 8) for i in range(5)), (0, 1, 2, 3, 4), 0.2, [0, 4]),  # single pass
]


def naive_vw(x, y, threshold):
    """Rescan every survivor after each removal."""
    alive = list(range(len(x)))
    if len(alive) < 3:
        return alive
    while True:
        best = None
        for k in range(1, len(alive) - 1):
            a, i, b = alive[k - 1], alive[k], alive[k + 1]
            area = abs((x[i] - x[a]) * (y[b] - y[a]) - (x[b] - x[a]) * (y[i] - y[a])) / 2
            if best is None or area < best[0]:
                best = (area, k)
        if best is None or best[0] > threshold:
            return alive
        del alive[best[1]]


def height_over(x, y, a, p, b):
    base = math.sqrt((x[b] - x[a]) ** 2 + (y[b] - y[a]) ** 2)
    if base == 0:
        return math.sqrt((x[p] - x[a]) ** 2 + (y[p] - y[a]) ** 2)
    return abs((x[b] - x[a]) * (y[p] - y[a]) - (y[b] - y[a]) * (x[p] - x[a])) / base


def naive_rdp(x, y, eps, a, b, out):
    if b - a < 2:
        return
    dists = [height_over(x, y, a, p, b) for p in range(a + 1, b)]
    k = int(np.argmax(dists))
    if dists[k] > eps:
        out.add(a + 1 + k)
        naive_rdp(x, y, eps, a, a + 1 + k, out)
        naive_rdp(x, y, eps, a + 1 + k, b, out)


def naive_dtw(p, q):
    n, m = len(p), len(q)
    D = np.full((n + 1, m + 1), math.inf)
    D[0, 0] = 0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            c = math.dist(p[i - 1], q[j - 1])
            D[i, j] = c + min(D[i - 1, j], D[i, j - 1], D[i - 1, j - 1])
    return D[n, m]


def naive_frechet(p, q):
    n, m = len(p), len(q)
    C = np.full((n, m), math.inf)
    for i in range(n):
        for j in range(m):
            d = math.dist(p[i], q[j])
            if i == 0 and j == 0:
                C[i, j] = d
            else:
                prev = min(C[i - 1, j] if i else math.inf, C[i, j - 1] if j else math.inf,
                           C[i - 1, j - 1] if i and j else math.inf)
                C[i, j] = max(d, prev)
    return C[n - 1, m - 1]


coords = st.lists(
    st.tuples(st.integers(-64, 64), st.integers(-64, 64)), min_size=0, max_size=40
).map(lambda v: [(a / 16, b / 16) for a, b in v])


def test_metrics_of_a_three_point_track():
    # (0,0) (3,4) (6,0) at 0, 10, 20, reduced to its end points.
    x, y = pts((0, 0), (3, 4), (6, 0))
    t = np.array([0.0, 10.0, 20.0])
    keep = np.array([True, False, True])
    m = measure_track(x, y, t, keep, ["sr", "llr", "dtw_exact", "dtw", "frechet", "ased", "length_origin"])
    assert m["sr"] == pytest.approx(1 / 3)
    assert m["llr"] == pytest.approx(0.4)
    assert m["dtw_exact"] == pytest.approx(5)
    assert m["dtw"] == pytest.approx(5)
    assert m["frechet"] == pytest.approx(5)
    assert m["ased"] == pytest.approx(4 / 3)
    assert m["length_origin"] == pytest.approx(10)


def test_one_point_track_measures_zero():
    x, y = pts((1, 2))
    m = measure_track(x, y, np.array([0.0]), np.array([True]),
                      ["sr", "llr", "dtw", "frechet", "ased", "length_origin"])
    assert all(m[k] == 0 for k in ("sr", "llr", "dtw", "frechet", "ased", "length_origin"))


def test_many_tracks_are_handed_over_whole_and_together():
    import pyarrow as pa

    from aistrail.operators.simplify import track_starts, whole_tracks

    vessels = [1, 1, 2, 3, 3, 3, 3, None, None, 4]
    rows = pa.table({"mmsi": vessels, "line_no": list(range(10))})
    for size in (1, 2, 3, 5, 10):
        tables = list(whole_tracks(iter(rows.to_batches(max_chunksize=size)), ["mmsi"]))
        assert pa.concat_tables(tables) == rows
        assert sum(len(track_starts(t, ["mmsi"])) for t in tables) == 5
    assert len(tables) == 2  # nine rows of four tracks, and the last track


def test_masks_of_many_tracks_equal_those_of_each():
    from aistrail.operators.simplify import masks_for

    rng = np.random.default_rng(5)
    lengths = [1, 2, 3, 40, 1, 200]
    starts = np.cumsum([0, *lengths[:-1]])
    x, y = rng.normal(size=(2, sum(lengths))).round(2)
    t = np.arange(sum(lengths)) // 2 * 1.0
    combos = [(a, th) for a in ("vw", "rdp", "tdtr") for th in (0.01, 0.5)]
    together = masks_for(combos, x, y, t, starts)
    for first, n in zip(starts, lengths):
        part = slice(first, first + n)
        alone = masks_for(combos, x[part], y[part], t[part], np.array([0]))
        assert [list(m[part]) for m in together] == [list(m) for m in alone]
