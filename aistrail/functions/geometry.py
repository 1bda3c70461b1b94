"""Planar geometry on raw degrees (x = longitude, y = latitude), and distances on the sphere.

Each planar function is the same arithmetic, in the same operation order, as the
numpy kernels in ``aistrail.operators.kernels``, so a point's fate at a
threshold does not depend on which engine measured it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_length(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Euclidean distance between two points."""
    dx = x1 - x0
    dy = y1 - y0
    return F.sqrt(dx * dx + dy * dy)


def triangle_area(xa: Column, ya: Column, x: Column, y: Column, xb: Column, yb: Column) -> Column:
    """Area of the triangle a point spans with its previous (a) and next (b) point."""
    return F.abs((x - xa) * (yb - ya) - (xb - xa) * (y - ya)) / 2


def line_distance(xa: Column, ya: Column, x: Column, y: Column, xb: Column, yb: Column) -> Column:
    """Distance from a point to the infinite line through a and b: the height of their triangle.

    When a and b coincide it is the plain distance to a.
    """
    base = segment_length(xa, ya, xb, yb)
    height = 2 * triangle_area(xa, ya, x, y, xb, yb) / base
    return F.when(base == 0, segment_length(xa, ya, x, y)).otherwise(height)


def sync_distance(
    xa: Column, ya: Column, ta: Column,
    x: Column, y: Column, t: Column,
    xb: Column, yb: Column, tb: Column,
) -> Column:
    """Distance from a point to where its neighbours' timing places it.

    Times are epoch seconds.  With r = (t - ta) / (tb - ta) the predicted
    position is a + (b - a) * r.  Null when tb equals ta.
    """
    r = (t - ta).cast("double") / (tb - ta).cast("double")
    xs = xa + (xb - xa) * r
    ys = ya + (yb - ya) * r
    return F.when(tb != ta, segment_length(xs, ys, x, y))


def nautical_miles(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance on a sphere where one minute of arc is one nautical mile; 0 for the same place."""
    up, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    part = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    miles = 60 * F.degrees(2 * F.asin(F.least(F.lit(1.0), F.sqrt(part))))
    return F.when(miles > 1e-7, miles).otherwise(0.0)  # less is rounding, as between longitudes 180 and -180
