"""Column expressions shared by the jobs (blank to null, NumPy-style rounding, floored day counts)."""
