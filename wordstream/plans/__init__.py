"""Named queries over a folder of stored tables, each with a DuckDB statement where one can state it."""
