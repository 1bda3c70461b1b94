"""The jobs: each composes operators into one result over the tables in a folder.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame, reading only the Parquet tables under ``tables_dir``.
"""
