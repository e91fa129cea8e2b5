"""DataFrame-to-DataFrame logic, one module per area, with DuckDB reference statements beside it."""
