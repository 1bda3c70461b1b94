"""Writers: month-partitioned tables, headered CSV per input file, JDBC loads."""
