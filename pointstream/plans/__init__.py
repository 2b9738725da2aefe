"""The named jobs, each taking (spark, tables), and DuckDB reference SQL for those whose result SQL can state."""
