"""Ports found from where vessels stopped, and the voyages between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aistrail.functions.geometry import nautical_miles
from aistrail.operators.components import components
from aistrail.operators.tracks import with_neighbours
from aistrail.sources.tables import stored

CELLS_PER_DEGREE = 16
AROUND = 360 * CELLS_PER_DEGREE
DAY = 86400


def port_cells(stops: DataFrame, least_stops: int = 2) -> DataFrame:
    """Grid cells with enough stops, each with the port it belongs to: ``cell``, ``west``, ``south``.

    ``stops`` has ``cell`` (see ``with_cell``).  Cells that touch, also at a corner or across longitude 180, form one
    port, named by the south-west corner of its westernmost cell.
    """
    cells = stored(stops.groupBy("cell").agg(F.count("*").alias("stops")).where(F.col("stops") >= least_stops), "port-cells")
    row, column = F.floor(F.col("cell") / AROUND), F.pmod("cell", F.lit(AROUND))
    beside = [(row + up) * AROUND + F.pmod(column + right, F.lit(AROUND)) for up, right in ((0, 1), (1, -1), (1, 0), (1, 1))]
    touching = cells.select("cell", F.explode(F.array(*beside)).alias("other"))
    touching = touching.join(cells.select(F.col("cell").alias("other")), "other", "left_semi").select("cell", "other")
    roots = components(touching).withColumnRenamed("node", "cell")
    ports = cells.join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    corner = F.struct((column / CELLS_PER_DEGREE - 180).alias("west"), (row / CELLS_PER_DEGREE).alias("south"))
    names = ports.groupBy("root").agg(F.min(corner).alias("port"))
    return ports.join(names, "root").select("cell", "port.west", "port.south")


def with_cell(stops: DataFrame) -> DataFrame:
    """Add ``cell``, the number of the grid cell that holds ``lon`` and ``lat``; longitude 180 counts as -180."""
    column = F.pmod(F.floor(F.col("lon") * CELLS_PER_DEGREE) + AROUND // 2, F.lit(AROUND))
    return stops.withColumn("cell", F.floor(F.col("lat") * CELLS_PER_DEGREE) * AROUND + column)


def stops_in_ports(stops: DataFrame) -> DataFrame:
    """The stops that lie in a port, with its name as ``west`` and ``south``."""
    placed = stored(with_cell(stops), "stops")
    return placed.join(port_cells(placed), "cell")


def find_voyages(reports: DataFrame, stops: DataFrame) -> DataFrame:
    """Voyages from each port call of a vessel to its next, with the way sailed.

    ``reports`` has ``mmsi, ts, source_file, line_no, lon, lat``; ``stops`` has ``mmsi``, ``lon``, ``lat`` and the structs
    ``first`` and ``last``, which hold ``ts, source_file, line_no`` of its first and last report.  Reports find their
    voyage by vessel and day, so a vessel with very many reports is measured by many tasks.
    """
    order = ["ts", "source_file", "line_no"]
    port = F.struct("west", "south")
    later = Window.partitionBy("mmsi").orderBy("first")
    calls = stops_in_ports(stops).select("mmsi", "first", "last", port.alias("port"))
    voyages = calls.select(
        "mmsi", "port", F.col("last").alias("depart"), F.lead("first").over(later).alias("arrive"),
        F.lead("port").over(later).alias("next_port"),
    ).where("next_port <> port")
    days = F.sequence(F.floor(F.unix_seconds("depart.ts") / DAY), F.floor(F.unix_seconds("arrive.ts") / DAY))
    voyages = voyages.withColumn("day", F.explode(days))

    steps = with_neighbours(reports.select("mmsi", *order, "lon", "lat"), ["mmsi"], order, cols=("lon", "lat"))
    steps = steps.where("prev_lon IS NOT NULL").select(
        "mmsi", F.struct(*order).alias("at"), F.floor(F.unix_seconds("ts") / DAY).alias("day"),
        nautical_miles(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat")).alias("miles"),
    )
    sailed = steps.join(voyages, ["mmsi", "day"]).where("at > depart AND at <= arrive")
    return sailed.groupBy("mmsi", "depart", "arrive", "port", "next_port").agg(F.sum("miles").alias("miles")).select(
        "mmsi", F.col("depart.ts").alias("depart_ts"), F.col("arrive.ts").alias("arrive_ts"),
        F.col("port.west").alias("from_west"), F.col("port.south").alias("from_south"),
        F.col("next_port.west").alias("to_west"), F.col("next_port.south").alias("to_south"), "miles",
    )
