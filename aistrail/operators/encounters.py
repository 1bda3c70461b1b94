"""Encounters: times when two vessels were close to each other.

Reports are joined on cells of a grid in space and time.  Each report has one cell of its own, and looks for others in
all cells that its reach touches; these follow from the sphere, so they wrap around longitude 180 and the poles.  A busy
cell is dealt into parts, each compared with everything in the cell, so a harbour's pairs are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aistrail.functions.geometry import nautical_miles
from aistrail.operators.joins import join_small
from aistrail.sources.tables import stored

PART_ROWS = 5_000
HOUR = 3600


def _columns_in(row: Column, cell_degrees: float) -> Column:
    """How many cells a row of the grid has around the earth, so that they stay about square."""
    middle = F.radians((row + 0.5) * cell_degrees)
    return F.greatest(F.floor(F.cos(middle) * 360 / cell_degrees), F.lit(1)).cast("long")


def _column_at(lon: Column, columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * columns)


def _cells_in_reach(miles: float, cell_degrees: float) -> Column:
    """All cells that hold a place within ``miles`` of a report, each once."""
    reach = miles / 60 * 1.000001  # degrees, with room for rounding
    lat, lon = F.col("lat"), F.col("lon")
    across = F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))))
    across = F.when(F.abs(lat) + reach < 90, across).otherwise(180.0)  # a pole is in reach, and so are all longitudes

    def cells_of(row: Column) -> Column:
        columns = _columns_in(row, cell_degrees)
        touched = F.sequence(_column_at(lon - across, columns), _column_at(lon + across, columns))
        wrapped = F.array_distinct(F.transform(touched, lambda column: F.pmod(column, columns)))
        return F.transform(wrapped, lambda column: F.struct(row.alias("row"), column.alias("column")))

    rows = F.sequence(F.floor((lat - reach) / cell_degrees), F.floor((lat + reach) / cell_degrees))
    return F.flatten(F.transform(rows, cells_of))


def contact_pairs(reports: DataFrame, miles: float, seconds: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Pairs of reports of different vessels that are this close in space and time.

    ``reports`` has ``mmsi``, ``ts``, ``lon`` and ``lat``.  Returns ``mmsi_a`` < ``mmsi_b``, ``at`` (the later time in
    epoch seconds) and ``miles``.
    """
    degrees, slot_seconds, cell = 2 * miles / 60, 2 * seconds, ["slot", "row", "column"]
    points = stored(reports.select("mmsi", F.unix_seconds("ts").alias("t"), "lon", "lat").distinct(), "encounter-reports")

    row = F.floor(F.col("lat") / degrees)
    columns = _columns_in(row, degrees)
    own = points.select(
        "*", F.floor(F.col("t") / slot_seconds).alias("slot"), row.alias("row"),
        F.pmod(_column_at(F.col("lon"), columns), columns).alias("column"),
    )
    slots = F.sequence(F.floor((F.col("t") - seconds) / slot_seconds), F.floor((F.col("t") + seconds) / slot_seconds))
    near = points.withColumn("slot", F.explode(slots)).withColumn("cell", F.explode(_cells_in_reach(miles, degrees)))
    near = near.select("slot", "cell.row", "cell.column", *(F.col(name).alias(f"{name}_b") for name in points.columns))

    busy = own.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts")).where("parts > 1")
    busy = stored(busy, "busy-cells")
    parts = F.coalesce("parts", F.lit(1))
    own = join_small(own, busy, cell, "left").withColumn("part", F.pmod(F.xxhash64("mmsi", "t"), parts)).drop("parts")
    near = join_small(near, busy, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))

    pairs = own.join(near.drop("parts"), [*cell, "part"]).where((F.col("mmsi") < F.col("mmsi_b")) & (F.abs(F.col("t") - F.col("t_b")) <= seconds))
    apart = nautical_miles(F.col("lon"), F.col("lat"), F.col("lon_b"), F.col("lat_b"))
    pairs = pairs.select(F.col("mmsi").alias("mmsi_a"), "mmsi_b", F.greatest("t", "t_b").alias("at"), apart.alias("miles"))
    return pairs.where(F.col("miles") <= miles)


def find_encounters(reports: DataFrame, miles: float = 2.0, seconds: int = 600) -> DataFrame:
    """One row per encounter: a run of contacts of two vessels, each at most an hour after the one before.

    Contacts within one clock hour always belong together, so they are merged before the shuffle; what is left to put
    in order is at most a row per pair and hour.
    """
    contacts = contact_pairs(reports, miles, seconds)
    pair = ["mmsi_a", "mmsi_b"]
    hours = contacts.groupBy(*pair, F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("miles").alias("miles"))
    in_order = Window.partitionBy(*pair).orderBy("hour")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > HOUR, F.lit(True))
    runs = hours.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    found = runs.groupBy(*pair, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("miles").alias("closest_nm"))
    return found.select(*pair, F.timestamp_seconds("first").alias("start_ts"), F.timestamp_seconds("last").alias("end_ts"), "closest_nm")
