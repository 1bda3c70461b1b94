"""aistrail: Spark jobs for vessel position (AIS) archives.

The package turns raw AIS archives and CSV text into typed position reports,
filters them by area and month, removes repeats, builds per-vessel tracks,
simplifies those tracks (Visvalingam-Whyatt, Douglas-Peucker and a single-pass
time-synchronised reduction), scores what simplification lost, and writes the
results to month-partitioned tables or JDBC databases.

Every operator takes and returns a DataFrame; nothing collects row data on the
driver.  Sub-packages:

- ``functions``: Column expressions (parsing, CSV fields, geometry, names).
- ``sources``: table readers and archive decoders.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``sinks``: partitioned table, per-file CSV and JDBC writers.
- ``plans``: the jobs, composed from operators, one function per job.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Executors need not have this package installed: functions that run in
    # Python workers (grouped kernels, archive decoders) are pickled with
    # their code instead of by module reference.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
