"""Loading month batches into a database over JDBC.

Each month is written to a staging table by Spark's JDBC writer (one
connection per task), then swapped into the target in a single transaction:
delete that month and source, insert from staging.  A rerun or a retry of a
month therefore never leaves a row twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, sql: str, params=()) -> None:
    stmt = conn.prepareStatement(sql)
    try:
        for i, p in enumerate(params, start=1):
            stmt.setString(i, p)
        stmt.execute()
    finally:
        stmt.close()


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def replace_month(
    rows: DataFrame,
    url: str,
    table: str,
    source: str,
    year_month: str,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Replace one (source, year_month) slice of ``table`` with ``rows`` atomically.

    ``rows`` must carry ``source`` and ``year_month`` columns.  ``column_types``
    is passed to Spark as ``createTableColumnTypes`` when tables are created.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    writer = rows.write.mode("overwrite").option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=props)
    spark = rows.sparkSession
    conn = _connection(spark, url, props)
    try:
        if not _table_exists(conn, table):
            empty = rows.limit(0).write.mode("overwrite")
            if column_types:
                empty = empty.option("createTableColumnTypes", column_types)
            empty.jdbc(url, table, properties=props)
        q = conn.getMetaData().getIdentifierQuoteString().strip()  # Spark's writer quotes column names
        conn.setAutoCommit(False)
        _execute(conn, f"DELETE FROM {table} WHERE {q}source{q} = ? AND {q}year_month{q} = ?",
                 (source, year_month))
        _execute(conn, f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
