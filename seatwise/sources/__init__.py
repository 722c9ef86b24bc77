"""Readers and writers: Parquet inputs, delimited text, result files, warehouse tables and JDBC databases."""
