"""Reading stored tables and the layered Parquet lake."""
