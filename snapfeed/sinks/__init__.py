"""Writers: CSV exports, atomically replaced Spark tables, JDBC tables."""
