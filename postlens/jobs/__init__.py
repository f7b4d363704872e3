"""End-to-end jobs: each reads the input tables and writes the sink tables."""
