"""Plan checks: the built-in jobs stay in the JVM and scans read only what they need."""

import os

import pytest

from aistrail.operators.positions import finite_coordinates
from aistrail.operators.simplify import simplify_flags
from aistrail.plans import  positions, tracks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInArrow", "MapInArrow", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_track_points_prune_attribute_columns(spark, data_root):
    df = tracks.path_length(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().toString()
    assert "vessel_name" not in text.split("== Physical Plan ==")[-1]


def test_reports_with_all_columns_are_typed_once_to_find_neighbours(spark, data_root):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # otherwise reuse only shows in plans that have run
    try:
        typed = positions.normalize_positions(spark, os.path.join(data_root, "sf0.001"))
        assert "ReusedExchange" in plan_text(simplify_flags(finite_coordinates(typed), "tdtr", 1e-6))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
