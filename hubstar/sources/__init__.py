"""Reading exports: locations, JSON documents and lines, Parquet tables."""
