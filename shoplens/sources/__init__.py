"""Table layouts, ingestion and the CSV, JDBC and catalog sources and sinks."""
