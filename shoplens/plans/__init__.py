"""Jobs of the form run_<name>(spark, source_dir, ...) that read raw tables, run operators and write tables."""
