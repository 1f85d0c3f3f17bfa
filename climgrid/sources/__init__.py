"""Readers and writers: the landed tables, the Parquet lake, CSV, JDBC and NetCDF files."""
