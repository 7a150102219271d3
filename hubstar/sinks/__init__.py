"""Publishing tables: dated Parquet snapshots, catalog tables and JDBC databases."""
