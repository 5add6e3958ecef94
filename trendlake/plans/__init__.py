"""Jobs over a folder of stored tables, writing to a lake; DuckDB statements for tests."""
