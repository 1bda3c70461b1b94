"""Column names and schemas of position reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 report fields of a raw position table, in file order.
RAW_REPORT_FIELDS = [
    "mmsi", "base_date_time", "lat", "lon", "sog", "cog", "heading",
    "vessel_name", "imo", "call_sign", "vessel_type", "status",
    "length", "width", "draft", "cargo", "transceiver_class",
]

# Header names of the daily CSV layout, in the same order as RAW_REPORT_FIELDS.
CSV_HEADER_FIELDS = [
    "MMSI", "BaseDateTime", "LAT", "LON", "SOG", "COG", "Heading",
    "VesselName", "IMO", "CallSign", "VesselType", "Status",
    "Length", "Width", "Draft", "Cargo", "TransceiverClass",
]

# Numeric report fields, typed as doubles.
MOTION_FIELDS = ["lat", "lon", "sog", "cog", "heading"]

# Vessel attributes carried as text, unchanged.
ATTRIBUTE_FIELDS = [
    "vessel_name", "imo", "call_sign", "vessel_type", "status",
    "length", "width", "draft", "cargo", "transceiver_class",
]

# Typed report columns after normalisation, in output order.
TYPED_FIELDS = ["mmsi", "ts", *MOTION_FIELDS, *ATTRIBUTE_FIELDS]

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in MOTION_FIELDS],
        *[T.StructField(c, T.StringType()) for c in ATTRIBUTE_FIELDS],
    ]
)

# Default track scope: a vessel within one source file.
DEFAULT_TRACK_KEYS = ("source_file", "mmsi")
# Default point order inside a track: time, then input order.
DEFAULT_TRACK_ORDER = ("ts", "line_no")
