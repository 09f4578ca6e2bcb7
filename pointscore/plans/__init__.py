"""End-to-end jobs: validation, the full analysis run and one job per query."""
