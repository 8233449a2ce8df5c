"""Reading and writing tables and reports: Parquet tables, CSV files, folders."""
