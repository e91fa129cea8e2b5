"""File-stream jobs and versioned tables for micro-batch upserts."""
